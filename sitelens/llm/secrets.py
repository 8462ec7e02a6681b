"""Secret scanning.

Three patterns find secrets by their form.  Two character Markov models, one
of random strings and one of ordinary text, add what has no telling form: a
token is reported when the models' log-likelihood ratio says that it is random.
The models are trained from labelled samples that the scan itself yields:
values of found secrets are random, all other words and identifiers of all
documents are ordinary.  Both models are counts over the whole corpus, at most
``len(ALPHABET) ** 2`` numbers each.

The models read identifiers as the words they are made of: separators and
capitals inside a name are gaps, as are the ends of a word.  UUIDs name things
and are not secrets.

Defined results: NULL and empty texts hold no secrets; an empty table gives an
empty table; other columns are ignored.  Positions are code points, end
exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import stored

#: kind -> (pattern, group that holds the secret's own text, its fewest characters), in the order they are listed.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: Words and identifiers, and those that are long enough for the character models to judge.
NAME = r"[A-Za-z0-9+/_=-]+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
#: Characters of the models: letters, 0 for numbers, - for gaps.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0-"
#: Share of evenly spread characters in the models: secrets come in forms that the patterns do not
#: know, and a pair that the corpus never had is no proof by itself.
EVEN_RANDOM, EVEN_ORDINARY = 0.5, 0.05
#: A token is reported from this log-likelihood ratio on.
THRESHOLD = 10.0


def _found(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _gaps(text: Column, pattern: str) -> Column:
    """Lengths of the pieces between the matches of a pattern."""
    return F.transform(F.split(text, pattern, -1), lambda p: F.length(p))


def _placed(gaps: Column, matches: Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """(start, end, value) of each match, or of those to keep."""
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                       lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("value"))
        longer = F.concat(a["spans"], F.array(span))
        return F.struct(end.alias("at"), (F.when(keep(x["m"]), longer).otherwise(a["spans"]) if keep else longer).alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda a: a["spans"])
    return F.when(F.size(matches) > 0, walked).otherwise(none)


def _kept(rank: int, kind: str) -> Column:
    """The matches of one pattern that are long enough, with their rank and kind."""
    pattern, group, least = PATTERNS[kind]
    secret = lambda x: F.regexp_extract(x["value"], pattern, group) if group else x["value"]
    spans = F.transform(kind, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"),
        secret(x).alias("value")))
    return F.filter(spans, lambda x: F.length(x["value"]) >= least)


def pattern_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_rows: bool = False) -> DataFrame:
    """Per document: ``base`` spans (start, rank, end, kind, value) in order, long ``tokens`` and the ``gaps`` between them.

    With ``whole_rows`` the document's own columns come along as ``row``.
    """
    own = ["doc_id", *(["row"] if whole_rows else [])]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Runs of 16 hexadecimal digits or more are all that the hex rule keeps, so shorter ones are never listed.
    patterns = {k: (r"[0-9a-f]{16,}" if k == "hex" else p) for k, (p, _, _) in PATTERNS.items()}
    docs = docs.select(F.col(id_col).alias("doc_id"), F.struct(*docs.columns).alias("row"), text.alias("text")).select(*own, "text")
    docs = docs.select("*", *(_found(F.col("text"), p).alias(f"{k}_text") for k, p in patterns.items()))
    docs = docs.select(*own, _found(F.col("text"), TOKEN).alias("tokens"), _gaps(F.col("text"), TOKEN).alias("gaps"),
                       *(_placed(_gaps(F.col("text"), p), F.col(f"{k}_text")).alias(k) for k, p in patterns.items()))
    kept = [_kept(rank, kind) for rank, kind in enumerate(PATTERNS)]
    return docs.select(*own, F.sort_array(F.concat(*kept)).alias("base"), "tokens", "gaps")


def count_names(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word and identifier of the texts, and how often it occurs."""
    return docs.select(F.explode(_found(F.col(text_col), NAME)).alias("value")).groupBy("value").count()


def _codes(value: Column) -> Column:
    """Model characters of a string as numbers; repeated ones count once."""
    plain = F.lower(F.concat(F.lit("-"), F.regexp_replace(value, "([a-z])([A-Z])", "$1-$2"), F.lit("-")))
    for pattern, into in (("[^a-z0-9]", "-"), ("[0-9]", "0"), (r"(.)\1+", "$1")):
        plain = F.regexp_replace(plain, pattern, into)
    return F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _pairs(codes: Column) -> Column:
    """Consecutive characters as one number each."""
    rest = F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0)))
    return F.filter(F.zip_with(codes, rest, lambda a, b: a * len(ALPHABET) + b), lambda x: x.isNotNull())


def train_character_models(spans: DataFrame, names: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters."""
    random = spans.select(F.explode("base.value").alias("value"), F.lit(1).cast("long").alias("count"), F.lit(1).alias("random"))
    samples = random.unionAll(names.select("value", "count", F.lit(0).alias("random")))
    pairs = samples.select("random", "count", F.explode(_pairs(_codes(F.col("value")))).alias("pair"))
    n = len(ALPHABET)
    counts = [[0] * (n * n) for _ in range(2)]
    for r in pairs.groupBy("random", "pair").agg(F.sum("count").alias("n")).collect():
        counts[r["random"]][r["pair"]] = r["n"]
    # The names of all texts hold the found secrets too, which are not ordinary.
    counts = [[1.0 + max(0, a - b) for a, b in zip(*counts)], [1.0 + b for b in counts[1]]]
    given = [[sum(c[a * n:(a + 1) * n]) for a in range(n)] for c in counts]
    share = lambda model, even, k: (1 - even) * counts[model][k] / given[model][k // n] + even / n
    ratios = [math.log(share(1, EVEN_RANDOM, k) / share(0, EVEN_ORDINARY, k)) for k in range(n * n)]
    letters = n - 2  # numbers and gaps alone, as in dates, never speak for a secret
    return [min(r, 0.0) if min(k // n, k % n) >= letters else r for k, r in enumerate(ratios)]


def _judged(found: DataFrame, ratios: list[float]) -> DataFrame:
    """Pattern spans with those that the character models add: ``base`` and ``spans``."""
    weights = F.lit(ratios)
    ratio = lambda value: F.aggregate(_pairs(_codes(value)), F.lit(0.0), lambda a, p: a + F.get(weights, p))
    span = lambda x, rank, kind: F.struct(x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"),
                                          kind.alias("kind"))
    base = F.transform("base", lambda x: span(x, x["rank"], x["kind"]))
    odd = _placed(F.col("gaps"), F.col("tokens"), lambda value: ratio(value) >= THRESHOLD)
    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    more = F.transform(F.filter(odd, lambda t: apart(t) & ~t["value"].rlike(UUID)),
                       lambda x: span(x, F.lit(len(PATTERNS)), F.lit("random")))
    own = [c for c in found.columns if c in ("doc_id", "row")]
    return found.select(*own, base.alias("base"), F.sort_array(F.concat(base, more)).alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``base`` and ``spans`` (those of the patterns, and all), arrays of
    (start, rank, end, kind) in order of position."""
    found = stored(pattern_spans(docs, id_col, text_col))
    return _judged(found, train_character_models(found, count_names(docs, text_col)))


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; other columns stay as they are.

    The models are trained first; then each row is searched and masked where it lies, without a join.
    """
    ratios = train_character_models(pattern_spans(docs, id_col, text_col), count_names(docs, text_col))
    rows = _judged(pattern_spans(docs, id_col, text_col, whole_rows=True), ratios).select("row", "spans")
    text = F.col("row")[text_col]

    def cut(a: Column, x: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, F.greatest(x["start"] - a["at"], F.lit(0)))
        new = F.when(x["start"] >= a["at"], F.concat(a["out"], gap, F.lit(mask))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], x["end"]).alias("at"), new.alias("out"))

    walked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    masked = F.when(F.size("spans") > 0, walked).otherwise(text)
    return rows.select(*(masked.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
