"""Quality filtering by weak supervision.

Simple rules look at each text and vote keep, vote drop or abstain.  How
reliable each rule is, is not set by hand: expectation-maximisation over the
votes of the whole corpus estimates it, and a document is kept when the
posterior probability of good quality is at least one half.

Everything that touches documents is native Spark.  The estimation reads only
the number of documents per combination of votes, of which there are at most
``3 ** len(RULES)`` whatever the size of the corpus.

Defined results: NULL and empty texts have no words and count as failing the
base rules; an empty table gives an empty table; extra columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import WORD, stored

SYMBOLS = "[#*$%&|<>]"
#: Fewest words of a document, and the largest share of repeated words in percent.
MIN_WORDS, MAX_REPEATED_PCT = 50, 50


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: name -> (measure, votes drop from this value on, votes keep up to this value); between them a rule abstains.
RULES = {
    "symbols": (lambda: _share("n_symbols", "n_words"), 0.10, 0.02),
    "no_letters": (lambda: 1 - _share("n_letters", "word_chars"), 0.20, 0.08),
    "capitals": (lambda: _share("n_capitals", "word_chars"), 0.40, 0.20),
    "repeated_words": (lambda: _share("n_repeat_words", "n_words"), 0.40, 0.20),
    "repeated_lines": (lambda: _share("n_dup_lines", "n_lines"), 0.30, 0.10),
    "word_length": (lambda: F.abs(_share("word_chars", "n_words") - 6.5), 5.5, 3.5),
    "bare_marks": (lambda: _share("n_bare_marks", "n_words"), 0.25, 0.05),
}


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the counts that the rules read.

    Words in three-word windows that occur twice or more are found by sorting
    the window hashes of a document next to their positions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda c, pattern: F.length(c) - F.length(F.regexp_replace(c, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        without(text, WORD).alias("word_chars"), without(text, SYMBOLS + "+").alias("n_symbols"),
        without(text, r"\p{Lu}+").alias("n_capitals"), without(text, r"\p{L}+").alias("n_letters"), lines.alias("lines"))
    n = F.size("words")
    window = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3)))
    counted = counted.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals", "n_letters", n.alias("n_words"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: ~w.rlike(r"[\p{L}\p{N}]"))).alias("n_bare_marks"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = counted.withColumn("placed", F.when(some, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    same = lambda x, i: F.get("placed", i)["h"].eqNullSafe(x["h"])
    twice = placed.withColumn("twice", F.sort_array(F.transform(
        F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))).drop("placed")
    covered = F.aggregate(
        "twice", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("twice")


def votes(measures: DataFrame) -> DataFrame:
    """Adds ``votes``: one character per rule, k (keep), d (drop) or - (abstains)."""
    one = [F.when(m() >= drop, "d").when(m() <= keep, "k").otherwise("-") for m, drop, keep in RULES.values()]
    return measures.withColumn("votes", F.concat(*one))


def fit_rules(counts: dict[str, int], rounds: int = 100) -> tuple[float, list[dict[str, float]]]:
    """Log-odds of good quality: of a document at large, and of each vote of each rule.

    ``counts`` has the number of documents per combination of votes.  Rules
    are taken as independent given the quality.  At the start a vote to drop
    weighs far more than one to keep, as each rule knows one kind of fault; no
    estimate may turn a rule's votes against what they say, and abstaining
    says nothing.
    """
    total = max(1, sum(counts.values()))
    prior = math.log(4)
    odds = [{"k": 0.2, "d": -4.0, "-": 0.0} for _ in RULES]
    for _ in range(rounds):
        good = {v: 1 / (1 + math.exp(-_clip(prior + sum(o[x] for o, x in zip(odds, v))))) for v in counts}
        n_good = sum(good[v] * n for v, n in counts.items())
        prior = math.log((n_good + 1) / (total - n_good + 1))
        before, odds = odds, []
        for k in range(len(RULES)):
            own = {}
            for x in "kd-":
                a = sum(good[v] * n for v, n in counts.items() if v[k] == x)
                b = sum((1 - good[v]) * n for v, n in counts.items() if v[k] == x)
                own[x] = math.log((a + 1) / (n_good + 3)) - math.log((b + 1) / (total - n_good + 3))
            odds.append({"k": max(0.0, own["k"]), "d": min(0.0, own["d"]), "-": 0.0})
        if max(abs(a[x] - b[x]) for a, b in zip(before, odds) for x in a) < 1e-6:
            break
    return prior, odds


def _clip(x: float) -> float:
    return max(-500.0, min(500.0, x))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes, ``quality`` (posterior probability), ``base_failed`` and ``kept`` per document."""
    voted = stored(votes(text_measures(docs, id_col, text_col)))
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    prior, odds = fit_rules(counts)
    total = F.lit(prior)
    for k, own in enumerate(odds):
        vote = F.substring("votes", k + 1, 1)
        total = total + F.when(vote == "k", own["k"]).when(vote == "d", own["d"]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return voted.withColumns({"quality": 1 / (1 + F.exp(-total)), "base_failed": failed}) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
