"""Matching typed patterns against category texts through an inverted index.

Most patterns hold fixed letters: ``pizza|burgers`` can only match a text with
``piz`` and ``izz`` and ``zza``, or with the pieces of ``burgers``.  Pieces of up
to three characters are indexed over the distinct labels of the texts; each
alternative of a pattern looks up its rarest piece, and the pattern itself is
tried only on the texts found.  A pattern without fixed letters (``.*``) looks up
the empty piece, which every text has, so all patterns share one plan of
equi-joins.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters other than A-Z that equal an ASCII letter when case is ignored.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u212a\u017f\u0131\u0130"
_LOWER = "abcdefghijklmnopqrstuvwxyzksii"
_FOLD = str.maketrans(_UPPER, _LOWER)
_PIECE = 3
# Constructs that change how the rest of a pattern is read.
_UNREADABLE = re.compile(r"\(\?|\[\^?\]|\\[^bBdDwWsS\W]")
_TOKEN = re.compile(r"\\.|\{[^}]*\}|.", re.DOTALL)


def fixed_runs(pattern: str) -> list[list[str]]:
    """For each alternative of a regular expression, texts that any match holds.

    Only what is certain counts: groups, classes, escapes and repeated or
    optional characters end a run.
    """
    if _UNREADABLE.search(pattern) or pattern.count("[") != pattern.count("]"):
        return [[]]
    out, run, depth, in_class = [[""]], True, 0, 0
    for token in _TOKEN.findall(pattern):
        if token in "[]":
            in_class += 1 if token == "[" else -1
        elif in_class:
            continue
        elif token in "()":
            depth += 1 if token == "(" else -1
        elif depth:
            continue
        elif token == "|":
            out.append([""])
            continue
        elif token in "*?" or token[0] == "{":
            out[-1][-1] = out[-1][-1][:-1]
        elif token not in ".^$+" and len(token) == 1 and ord(token) < 128:
            out[-1][-1] += token
            continue
        out[-1].append("")
    return out


def pieces(runs: list[str]) -> list[str]:
    """What to look up for texts that hold all of ``runs``; commas part labels, so no piece has one."""
    short = [part.translate(_FOLD) for run in runs for part in run.split(",") if part]
    return sorted({part[i:i + _PIECE] for part in short for i in range(max(1, len(part) - _PIECE + 1))}) or [""]


def _pattern_pieces(mode: str):
    @F.pandas_udf("array<array<string>>")
    def find(patterns: pd.Series) -> pd.Series:
        runs = (fixed_runs(p) if mode == "regex" else [re.findall(r"[\x00-\x7f]+", p.strip())] for p in patterns.fillna(""))
        return pd.Series([[pieces(r) for r in alternatives] for alternatives in runs], dtype=object)

    return find


def _label_pieces(label: Column) -> Column:
    """Every substring of up to three characters; the empty label has the empty piece."""
    cut = lambda size: F.transform(F.sequence(F.lit(1), F.length(label)), lambda i: F.substring(label, i, F.lit(size)))
    return F.when(label == "", F.array(F.lit(""))).otherwise(
        F.array_distinct(F.flatten(F.array(*(cut(n) for n in range(1, _PIECE + 1))))))


def candidate_texts(patterns: DataFrame, texts: DataFrame, mode: str = "regex") -> DataFrame:
    """(category_pattern, categories) pairs that include every match; NULL patterns get all texts."""
    folded = F.translate(F.coalesce("categories", F.lit("")), _UPPER, _LOWER)
    labels = texts.select("categories", F.explode(F.array_union(F.split(folded, ","), F.array(F.lit("")))).alias("label"))
    index = labels.select("label").distinct().select("label", F.explode(_label_pieces(F.col("label"))).alias("piece"))
    held = index.groupBy("piece").agg(F.count("*").alias("n"))
    wanted = patterns.select("category_pattern", F.posexplode(_pattern_pieces(mode)("category_pattern")).alias("part", "piece")) \
        .select("category_pattern", "part", F.explode("piece").alias("piece"))
    rarest = wanted.join(held, "piece", "left").groupBy("category_pattern", "part") \
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("rarest")) \
        .select("category_pattern", F.col("rarest.piece").alias("piece")).distinct()
    # Few rows find many texts here, so they are dealt out to all tasks however small they are.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rarest.join(index, "piece").select("category_pattern", "label").repartition(tasks, "label")
    return found.join(labels, "label").select("category_pattern", "categories").distinct()
