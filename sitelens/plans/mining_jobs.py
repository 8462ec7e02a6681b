"""Opinion mining jobs: from cohort feedback to (feature, sentence, sentiment)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import text_mining as tm
from sitelens.plans.inputs import Inputs


class Mining:
    """The mining pipeline of one data folder, built lazily step by step.

    Steps named ``shared_...`` hold each distinct cohort once, under the first
    search that has it; the others give their rows to every search.
    """

    def __init__(self, spark: SparkSession, data_dir: str, negation: str = "carry"):
        self.inp = Inputs(spark, data_dir)
        self.negation = negation

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.inp.table("word_lexicon")

    @cached_property
    def documents(self) -> DataFrame:
        """Distinct feedback on cohort members; the rest never reaches a shuffle."""
        reviews, tips = (tm.of_members(self.inp.members, self.inp.table(t)) for t in ("reviews", "tips"))
        return self.inp.reusable(tm.feedback_documents(reviews, tips))

    @cached_property
    def doc_nouns(self) -> DataFrame:
        return tm.document_candidate_nouns(self.documents, self.lexicon)

    @cached_property
    def business_counts(self) -> DataFrame:
        return tm.business_noun_counts(self.doc_nouns)

    @cached_property
    def shared_frequencies(self) -> DataFrame:
        return tm.noun_frequencies(self.inp.distinct_members, self.business_counts)

    @cached_property
    def frequencies(self) -> DataFrame:
        return self.inp.to_searches(self.shared_frequencies)

    @cached_property
    def shared_features(self) -> DataFrame:
        return self.inp.reusable(tm.select_features(self.shared_frequencies))

    @cached_property
    def features(self) -> DataFrame:
        return self.inp.to_searches(self.shared_features)

    @cached_property
    def sentences(self) -> DataFrame:
        return _sentences_of(self.documents)

    @cached_property
    def annotated(self) -> DataFrame:
        return self.inp.reusable(tm.annotate_tokens(tm.tokenize(self.sentences), self.lexicon))

    @cached_property
    def sentiments(self) -> DataFrame:
        return self.inp.reusable(tm.sentence_sentiment(self.annotated, self.sentences))

    @cached_property
    def nouns(self) -> DataFrame:
        return self.inp.reusable(tm.scored_nouns(self.annotated, self.sentiments))

    @cached_property
    def shared_mentions(self) -> DataFrame:
        return tm.feature_mentions(self.inp.distinct_members, self.shared_features, self.nouns)

    @cached_property
    def mentions(self) -> DataFrame:
        return self.inp.to_searches(self.shared_mentions)

    @cached_property
    def shared_signed(self) -> DataFrame:
        return tm.negation_flip(self.shared_mentions, self.negation)

    @cached_property
    def signed(self) -> DataFrame:
        return self.inp.to_searches(self.shared_signed)

    @cached_property
    def shared_opinions(self) -> DataFrame:
        return tm.opinions(self.shared_signed, self.documents, self.sentiments)

    @cached_property
    def opinions(self) -> DataFrame:
        return self.inp.to_searches(self.shared_opinions)


def _corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return tm.feedback_documents(inp.table("reviews"), inp.table("tips"))


def _sentences_of(documents: DataFrame) -> DataFrame:
    """Sentences, with abbreviations as these documents use them."""
    return tm.split_sentences(documents, tm.find_abbreviations(documents))


def cohort_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return inp.to_searches(tm.cohort_feedback(inp.distinct_members, inp.table("reviews"), inp.table("tips")))


def split_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _corpus_documents(spark, data_dir)
    return (_sentences_of(docs)
            .join(docs.select("doc_key", "source", "doc_id", "copies"), "doc_key"))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.token_rows(tm.tokenize(_sentences_of(_corpus_documents(spark, data_dir))))


def annotate_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    toks = tm.tokenize(_sentences_of(_corpus_documents(spark, data_dir)))
    return tm.annotate_tokens(toks, inp.table("word_lexicon"))


def sentence_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    sents = _sentences_of(_corpus_documents(spark, data_dir))
    annotated = tm.annotate_tokens(tm.tokenize(sents), inp.table("word_lexicon"))
    return tm.sentence_sentiment(annotated, sents)


def candidate_nouns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Mining(spark, data_dir)
    return m.inp.to_searches(tm.candidate_nouns(m.inp.distinct_members, m.doc_nouns))


def noun_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mining(spark, data_dir).frequencies


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mining(spark, data_dir).features


def approx_noun_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Mining(spark, data_dir)
    return m.inp.to_searches(tm.approx_noun_frequencies(m.inp.distinct_members, m.business_counts))


def feature_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Mining(spark, data_dir)
    return m.inp.to_searches(
        m.shared_mentions.join(m.sentiments.drop("sentiment"), ["doc_key", "sent_idx"])
        .select("search_id", "cohort", "business_id", "doc_key", "sent_idx", "tok_idx",
                "feature", "sentence", "sentiment"))


def negation_flip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mining(spark, data_dir).signed.select(
        "search_id", "cohort", "business_id", "doc_key", "sent_idx", "tok_idx", "feature",
        "has_opinion_child", "has_negation_child", "flipped", "sentiment")


def mine_opinions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mining(spark, data_dir).opinions.drop("doc_key")


def search_keywords(opinion_rows: DataFrame, hi: float = 0.9, lo: float = -0.7,
                    min_count: int = 2) -> DataFrame:
    """Keyword tables of each search's own cohorts from freshly mined opinions.

    The saved-file keyword table is keyed by (batch, cohort); here the
    mined mentions of every search play the role of one batch, so each
    search gets keywords drawn from its own top and bottom businesses.
    The first mention of a feature is the one with the smallest place in the
    corpus, reviews before tips; places are compared, never sorted or numbered.
    """
    from sitelens.operators import opinions as op
    ordered = opinion_rows.select(
        F.col("search_id").alias("batch_id"), "cohort", "feature", "sentence", "sentiment",
        F.struct("source_rank", "doc_key", "sent_idx", "tok_idx", "_copy").alias("row_idx"))
    table = op.review_insights(ordered, hi, lo, min_count)
    return table.withColumnRenamed("batch_id", "search_id")


def cohort_positive_mentions(opinion_rows: DataFrame) -> DataFrame:
    """(search_id, cohort, mentions, positive): positive mentions score above 0.4 after rounding."""
    from sitelens.operators import opinions as op
    keyed = opinion_rows.select(F.struct("search_id", "cohort").alias("batch_id"), "sentiment")
    return op.positive_share(keyed).select("batch_id.*", "mentions", "positive")


def search_positive_share(mentions: DataFrame) -> DataFrame:
    """Per search: share of positive mentions, both cohorts together."""
    return mentions.groupBy("search_id").agg(
        F.try_divide(F.sum("positive") * 100.0, F.sum("mentions")).alias("positive_pct"))


def search_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Mining(spark, data_dir)
    return m.inp.to_searches(search_keywords(m.shared_opinions))


def search_success_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success score with the positive share mined from each search's own cohorts."""
    from sitelens.operators import aggregates
    m = Mining(spark, data_dir)
    inp = m.inp
    stats = inp.stats
    share = search_positive_share(inp.to_searches(cohort_positive_mentions(m.shared_opinions)))
    out = (inp.typed_searches.select("search_id")
           .join(stats.select("search_id", "open_pct", "stars_pct"), "search_id", "left")
           .join(share, "search_id", "left"))
    score = aggregates.success_score(F.col("open_pct"), F.col("stars_pct"), F.col("positive_pct"))
    return out.withColumn("score", score).withColumn("band", aggregates.score_band(F.col("score")))
