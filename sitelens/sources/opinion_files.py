"""Opinion files: one CSV file set per mining run and cohort.

Files carry a header and, first, the unnamed row index.  Sentences hold
commas, doubled quotes and newlines, so such fields are quoted and files
are read back with multi-line parsing, bound by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import schemas

# NULL is written as a lone NUL character, which no sentence holds; an empty text stays a quoted empty
# field, and blanks around a text are part of it.
_CSV = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_opinions(opinions: DataFrame, path: str) -> None:
    """Write rows under ``path/batch_id=B/cohort=C/``, replacing only those batches.

    Dynamic partition overwrite rewrites exactly the batches present in
    ``opinions``; other runs' files stay.  Rows are sorted by row index
    inside each file.
    """
    out = (opinions.select(F.col("row_idx").alias(""), "feature", "sentence", "sentiment",
                           "batch_id", "cohort")
           .repartition("batch_id", "cohort")
           .sortWithinPartitions("batch_id", "cohort", ""))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "cohort").options(**_CSV).csv(path))


def read_opinions(spark: SparkSession, path: str) -> DataFrame:
    """Read opinion files back with the declared types, by header name."""
    # Columns take their names from the header; the blank index header
    # becomes ``_c0``.  Values are read as text and cast by name.
    raw = spark.read.options(**_CSV).option("inferSchema", "false").csv(path)
    return raw.select(
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("cohort").cast("string").alias("cohort"),
        F.col("_c0").try_cast("long").alias("row_idx") if "_c0" in raw.columns
        else F.col("").try_cast("long").alias("row_idx"),
        F.col("feature"),
        F.col("sentence"),
        F.col("sentiment").try_cast("double").alias("sentiment"),
    )


def read_opinions_typed(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_opinions``, ordered like the saved-opinions table."""
    names = [f.name for f in schemas.SAVED_OPINIONS.fields]
    return read_opinions(spark, path).select(*names)
