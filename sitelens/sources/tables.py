"""Typed access to the Parquet input tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Reading with the
declared schema binds columns by name, prunes everything else at the scan
and fails loudly on incompatible types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    NaN in double columns is turned into NULL so that comparisons such as
    ``x > 0.4`` never treat a missing value as a large one.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "double":
            c = F.when(~F.isnan(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)
