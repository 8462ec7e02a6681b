"""Readers for other storage formats, all yielding the declared schemas.

CSV exports quote free text that holds commas, doubled quotes and line
breaks, so CSV is read with multi-line parsing and bound by header name,
then cast column by column (``try_cast``: a bad value becomes NULL instead
of failing the job).  JSON exports store ``attributes`` and ``hours`` as
objects; they are read as maps, which is the decoded form the loaders
produce from dict-literal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens import schemas

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "inferSchema": "false"}


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them; NaN becomes NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with a header, typed by the declared schema (extra columns ignored)."""
    return _typed(spark.read.options(**CSV_OPTIONS).csv(path), schema)


def read_business_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, schemas.BUSINESS)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, schemas.REVIEWS)


def read_tips_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, schemas.TIPS)


BUSINESS_JSON = T.StructType([
    f if f.name not in ("attributes", "hours")
    else T.StructField(f.name, T.MapType(T.StringType(), T.StringType()))
    for f in schemas.BUSINESS.fields
])


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    """Business objects, one per line, with ``attributes`` and ``hours`` as maps.

    Non-string members (nested objects, booleans) keep their JSON text.
    The result has the decoded business layout, with ``ratings``.
    """
    df = spark.read.schema(BUSINESS_JSON).json(path)
    return df.withColumn("ratings", F.col("stars") * F.col("review_count").cast("double"))


def read_catalog_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """A table of the session catalog, typed by the declared schema."""
    return _typed(spark.read.table(name), schema)


def feedback_of(feedback: DataFrame, business_ids: DataFrame) -> DataFrame:
    """Reviews or tips of the listed businesses (a semi-join, pushed to the scan side)."""
    return feedback.join(business_ids.select("business_id").distinct(), "business_id", "left_semi")
