"""Patterns matched through the index select what trying them on every text selects."""

from __future__ import annotations

import random
import re

import pytest

from sitelens.operators import market
from sitelens.operators.pattern_index import fixed_runs, pieces

TEXTS = [None, "", "Pizza, Restaurants", "PIZZA BAR", "Burgers, Fast Food", "Carpet Cleaning", "Café, Crêpes", "CAFÉ",
         "\u212aebab, I\u017fland", "D\u0131m Sum", "a,b", "aab", "Tea (hot), Bars", "x1 y2", "[x]", "pi", "ab{2}c", "Bars & Tea" * 40]
PATTERNS = [None, "pizza", "PIZZA|burgers", "pet", "caf.", "café", "é", ".*", "a", "i", "kebab", "island", "dim", "za, re", "(pizza|tea)s?",
            "(?x) pi zza", "colou?r|ba*r", "fo{2}d", "[ab]+b", "[]a]pizza", "\\bbar\\b", "\\x41", "a+b", "bars?", "^$", "^pizza$", "|zzz",
            "\\(hot\\)", "nothing like it", " ", "tea|", "x\\d", "[^a]pi", "\\Q.*\\E", "ab\\{2\\}c", "("]


@pytest.mark.parametrize("mode", market.CATEGORY_MODES)
def test_index_finds_every_match(spark, mode):
    patterns = spark.createDataFrame([(p,) for p in PATTERNS], "category_pattern string")
    texts = spark.createDataFrame([(t,) for t in TEXTS], "categories string")
    got = sorted(map(tuple, market._match_patterns(patterns, texts, mode).collect()), key=str)
    usable = patterns.where(market.pattern_is_usable(mode))
    pairs = spark.createDataFrame([(p[0], t) for p in usable.collect() for t in TEXTS], "category_pattern string, categories string")
    plain = pairs.where(market.category_matches(mode) | pairs.category_pattern.isNull())
    assert got == sorted(map(tuple, plain.collect()), key=str)
    assert len(got) > 20


def test_fixed_runs_are_part_of_every_match():
    r = random.Random(8)
    atoms = ["a", "b", "ab", "abc", ".", "a*", "b?", "c+", "(ab|c)", "[ab]", "a{0,2}", "|", "\\w", "\\.", " ", "^", "$", "+?"]
    texts = ["".join(r.choice("abc. ") for _ in range(r.randint(0, 9))) for _ in range(300)]
    tried = 0
    for _ in range(3000):
        pattern = "".join(r.choice(atoms) for _ in range(r.randint(1, 6)))
        try:
            found = re.compile(pattern)
        except re.error:
            continue
        wanted = [pieces(runs) for runs in fixed_runs(pattern)]
        for text in texts:
            if found.search(text):
                tried += 1
                assert any(all(p in text for p in group) for group in wanted), (pattern, text)
    assert tried > 10_000
    assert [pieces(x) for x in fixed_runs("Pizza|b[ae]r, grill")] == [["izz", "piz", "zza"], [" gr", "b", "gri", "ill", "r", "ril"]]
