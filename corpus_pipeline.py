"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the
columns of ``docs``; NULL and empty texts pass through each stage as defined by
its operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import jobs, mixing, secrets, shingle_join, toxicity
from sitelens.llm.common import read_corpus, stored

#: Documents with at least this toxicity go.
MAX_TOXICITY = 0.3


def _row() -> Column:
    """A document's columns as one, so that none clashes with what an operator adds."""
    return F.struct("*").alias("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scored = toxicity.score_toxicity(docs.select("text", _row()), jobs.toxicity_model(spark, data_dir))
    return scored.where(F.col("toxicity") < MAX_TOXICITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts; rows that repeat an id count once."""
    groups = shingle_join.link_similar_texts(docs)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    # Only rows that share an id are compared whole; the others are picked by id alone.
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every secret in a text gives way to a mark."""
    return secrets.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return docs.select("doc_id", _row()).join(taken, "doc_id").select("row", times).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts as token ids in sequences of 2048."""
    return jobs.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before it wrote."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
