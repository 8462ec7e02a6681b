"""Byte-pair encoding and decoding of whole texts by speculation and proof.

Texts are cut into words by the vocabulary's own pattern, and every new word is
encoded in three steps:

1. *Speculate:* the longest vocabulary entry that fits is taken from left to right.
2. *Verify:* a sequence of tokens is the encoding of its word exactly when every
   two neighbours would stay apart if they were encoded alone.  This is tested for
   all pairs of all new words at once with array operations.
3. *Merge:* only words with a failing pair are merged in order of rank.

Decoding looks up the bytes of all tokens of a batch in one table.  Both
directions work row by row inside the tasks, so nothing is shuffled.

Defined results: NULL texts and NULL id lists count as empty; the text of an
added token (such as an end mark) becomes that token wherever it occurs; bytes
that are no valid UTF-8 decode to the replacement character.  An empty table
gives an empty table, repeated rows are encoded once each.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import slices

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers, and the longest word it remembers.
KNOWN_WORDS, LONGEST_KNOWN = 300_000, 60
_NEVER = np.int64(1) << 40


def _byte_names() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary file writes each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level BPE vocabulary with its merges.

    ``path`` is a vocabulary file of the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names = _byte_names()
        as_bytes = lambda token: bytes(names[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take neighbouring blanks or whole words are not supported")
        self.longest = max(map(len, self.ids))
        size = max([*self.ids.values(), *self.added.values()]) + 1
        #: The two parts of each token and the rank of the merge that makes it (-1: a single byte).
        self.left, self.right, self.made = (np.full(size, -1, dtype=np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair, whole = (self.ids[a], self.ids[b]), self.ids[a + b]
            if max(self.made[pair[0]], self.made[pair[1]]) >= rank or self.made[whole] >= 0:
                raise ValueError("merges must come after those of their parts, one for each token")
            self.merges[pair] = (rank, whole)
            self.left[whole], self.right[whole], self.made[whole] = *pair, rank
        keys = np.array([(a << 32) | b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        texts = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.added.items()}
        pieces = [texts.get(i, b"") for i in range(size)]
        self.spelt = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.ends = np.cumsum([len(p) for p in pieces])
        self.sizes = np.array([len(p) for p in pieces])

    def speculate(self, word: bytes) -> list[int]:
        """The longest tokens from left to right."""
        ids, out, start = self.ids, [], 0
        while start < len(word):
            end = min(len(word), start + self.longest)
            while word[start:end] not in ids:
                end -= 1
            out.append(ids[word[start:end]])
            start = end
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` side by side are the encoding of their joint text.

        Merging is played backwards: the later made of the two touching pieces
        is undone until only bytes touch.  The pair fails when two pieces that
        touched at some time had a merge due before either became part of more.
        """
        apart, at = np.ones(len(a), dtype=bool), np.arange(len(a))
        until = np.full(len(a), _NEVER)
        while len(at):
            keys = (a << 32) | b
            where = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            due = np.where(self.pair_keys[where] == keys, self.pair_ranks[where], _NEVER)
            apart[at[due < until]] = False
            made_a, made_b = self.made[a], self.made[b]
            # Equal ranks are merged from left to right, so the right piece is the later one.
            undo_a = made_a > made_b
            until = np.where(undo_a, made_a, made_b + 1)
            on = apart[at] & (until > 0)
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            at, until = at[on], until[on]
        return apart

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: the pair of lowest rank, the leftmost first, is merged until none is left."""
        ids = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        due = [(self.merges[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(due)
        while due:
            _, i, pair = heapq.heappop(due)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (new := (ids[k], ids[after[k]])) in self.merges:
                    heapq.heappush(due, (self.merges[new][0], k, new))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = [self.speculate(w) for w in words]
        counts = np.array([len(g) for g in guesses], dtype=np.int64)
        flat = np.fromiter((i for g in guesses for i in g), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique((flat[inside] << 32) | flat[inside + 1], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)
        for k in np.unique(owner[inside[~apart[which]]]).tolist():
            guesses[k] = self.merge(words[k])
        return guesses

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the runs of ``ids`` between ``offsets``."""
        sizes = self.sizes[ids]
        stops = np.cumsum(sizes)
        total = int(stops[-1]) if len(stops) else 0
        text = self.spelt[np.repeat(self.ends[ids] - stops, sizes) + np.arange(total)].tobytes()
        cuts = np.concatenate([[0], stops])[offsets].tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


class TextEncoder:
    """Encodes texts with a vocabulary and remembers short words."""

    def __init__(self, pairs: BytePairs):
        import regex
        from tokenizers import pre_tokenizers

        self.pairs, self.known = pairs, {}
        self.find_words = regex.compile(SPLIT).findall
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        #: Letters too new for the vocabulary's library, which takes them for symbols.
        self.new_letters = frozenset(c for c in letters if unicodedata.category(c) == "Cn")
        marks = sorted(pairs.added, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, marks)) + ")").split if marks else lambda text: [text]

    def words(self, text: str) -> list[str]:
        """The words of a text; every second piece between them is an added token."""
        found: list[str] = []
        for k, part in enumerate(self.cut(text)):
            if k % 2:
                found.append(part)
            elif part.isascii() or self.new_letters.isdisjoint(part):
                found += self.find_words(part)
            else:
                found += [part[a:b] for _, (a, b) in self.library_split(part)]
        return found

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text as native signed 32-bit numbers."""
        split = [self.words(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        known = self.known or {mark: np.int32(i).tobytes() for mark, i in self.pairs.added.items()}
        new = list(set().union(*split).difference(known))
        ids = self.pairs.encode_words([w.encode("utf-8", "replace") for w in new])
        fresh = {w: np.array(i, dtype=np.int32).tobytes() for w, i in zip(new, ids)}
        known.update(fresh)
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > LONGEST_KNOWN:
                del known[w]
        self.known = known
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(BytePairs(path))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids): the token ids of every text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, 1):
                found = encoder.encode(part.column(1).fill_null("").to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[id_col, "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each list of token ids stands for."""
    @F.pandas_udf("string")
    def decode(ids):
        import pandas as pd

        pairs, out = _encoder(vocabulary).pairs, []
        for i in ids:
            i = np.asarray([] if i is None else i, dtype=np.int64)
            out += pairs.decode(i, np.array([0, len(i)]))
        return pd.Series(out, dtype=object)

    return encoded.withColumn(text_col, decode(F.col(ids_col)))


def vocabulary_path() -> str:
    """The 50,000-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
