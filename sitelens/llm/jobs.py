"""One job per operator: reads the corpus tables of a folder and returns a row per document or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (byte_pairs, mixing, packing, quality_rules, ranked_search, repeated_passages, secrets, sharding,
                          shingle_join, toxicity, vector_links)
from sitelens.llm.common import read_corpus

#: Shards of the sharding job, and the token that ends a document.
N_SHARDS, END_ID = 24, 1


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return quality_rules.score_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                    "n_repeat_words")), "base_failed", "kept", "quality")


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document along a Hilbert curve over source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    docs = sharding.with_rank(sharding.with_rank(docs, "source", "source_rank"), "lang", "lang_rank")
    dimensions = {"by_source": F.col("source_rank"), "by_lang": F.col("lang_rank"), "by_size": F.col("size")}
    return sharding.hilbert_shards(docs, "doc_id", dimensions, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of those, and all spans."""
    found = secrets.find_secrets(read_corpus(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.span_text("base"), 256)
                        .alias("base_sha256"), secrets.span_text("spans").alias("spans"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, copies counted."""
    return mixing.mix_sources(read_corpus(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Texts in sequences of 2048 tokens."""
    marks = packing.added_tokens(byte_pairs.vocabulary_path())
    return packing.pack_examples(docs, packing.vocabulary_path(), END_ID, marks=marks)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens."""
    return pack_texts(read_corpus(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


#: Documents that never train the toxicity model: a quarter of all, by their id.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model fitted on labelled documents outside the held-out quarter."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    return toxicity.fit_on_labels(docs, labels.where(f"not ({HELD_OUT})"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def vector_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_links.link_vectors(read_corpus(spark, data_dir, "embeddings"))


def shingle_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return shingle_join.link_similar_texts(read_corpus(spark, data_dir))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that the corpus has seen before."""
    return repeated_passages.remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_search.search_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def byte_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the text."""
    vocabulary = byte_pairs.vocabulary_path()
    encoded = byte_pairs.encode_texts(read_corpus(spark, data_dir), vocabulary)
    return byte_pairs.decode_texts(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
