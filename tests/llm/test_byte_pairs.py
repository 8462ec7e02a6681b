"""Encoding and decoding against the tokenizer library, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sitelens.llm import byte_pairs

tokenizers = pytest.importorskip("tokenizers")

#: A letter of Unicode 16 is a symbol to the library; the separators and the next-line sign are odd blanks.
PIECES = ["a", "e", "th", "ing", " ", "  ", "\n", "'s", "1", "23", "é", "ñ", "中", "文", "!", "--", "aaaa", "\t",
          "<|endoftext|>", "<|end", "🙂", "A", "ENT", " ", "\x1c", "\x85", "\U00010d50"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(byte_pairs.vocabulary_path())


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(byte_pairs.vocabulary_path())


@pytest.fixture(scope="module")
def texts(pairs):
    r = random.Random(3)
    mixed = ["".join(r.choice(PIECES) for _ in range(r.randint(0, 60))) for _ in range(3000)]
    tokens = list(pairs.ids)
    joined = ["".join(t.decode("utf-8", "ignore") for t in r.sample(tokens, 4)) for _ in range(3000)]
    return ["", "a" * 5000, "中" * 3000, "ab" * 9999, "\n" * 300, *mixed, *joined]


def test_texts_get_the_ids_of_the_library(texts, pairs, library):
    got = [np.frombuffer(ids, np.int32).tolist() for ids in byte_pairs.TextEncoder(pairs).encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pairs_that_stay_apart_are_those_encoded_alone(pairs):
    r = random.Random(4)
    tokens = [t for t in pairs.ids if len(t) < 6]
    sample = [(r.choice(tokens), r.choice(tokens)) for _ in range(5000)]
    apart = pairs.stay_apart(*(np.array([pairs.ids[t] for t in side]) for side in zip(*sample)))
    assert apart.tolist() == [pairs.merge(a + b) == [pairs.ids[a], pairs.ids[b]] for a, b in sample]
    assert 0 < apart.sum() < len(sample)


def test_whole_texts_come_back(spark, texts, pairs, library):
    rows = [(k, t, "clash") for k, t in enumerate([None, *texts[:200], texts[5], "x"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = byte_pairs.vocabulary_path()
    got = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, path), path).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {k: t or "" for k, t, _ in rows}
    assert {r["doc_id"]: r["ids"] for r in got} == \
        {k: library.encode(t or "", add_special_tokens=False).ids for k, t, _ in rows}
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0
    # Half a character is no valid UTF-8.
    half = spark.createDataFrame([([pairs.ids[b"\xe4"]],), (None,)], "ids array<int>")
    assert [r["decoded"] for r in byte_pairs.decode_texts(half, path).collect()] == ["�", ""]
