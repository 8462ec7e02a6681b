"""Pieces the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.sources.workspace import temporary_table

#: A word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text, or of other binary values, that a task works on at once.
SLICE_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage is cut and
    the rows survive lost executors."""
    return temporary_table(df)


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batch: pa.RecordBatch, *columns: int) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose ``columns`` hold about ``SLICE_BYTES``, so that memory does not
    depend on how long the rows of a batch are.  A longer value comes alone."""
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                for c in columns)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)
