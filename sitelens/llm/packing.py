"""Packing examples into training sequences.

Every example is cut into pieces of at most one sequence.  Whole-sequence
pieces stand alone; the rest is packed by the dot-product heuristic for vector
bin packing: each open sequence has room left for tokens, segments and
loss-bearing tokens, and a piece goes where its own needs point most in the
direction of that room.  A piece that fits nowhere is cut to fill the sequence
with the most room.  Each task packs the rows it reads and keeps at most
``OPEN`` sequences open, so nothing is shuffled and memory does not grow with
the input; at the end of a task the open sequences are merged.

Tokens come from a public byte-level BPE vocabulary.  Word-sized pieces of text
are looked up in a bounded table that each task fills as it goes.

Defined results: NULL and empty texts are examples of just the end token;
repeated rows are packed once each; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequences that a task keeps open.
OPEN = 48
#: Entries of a task's token table.
KNOWN_WORDS = 400_000
#: The vocabulary's own way of splitting text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_START = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")


class _KnownWords(dict):
    """Token ids (as bytes of unsigned 32-bit numbers) of pieces of text, filled on demand."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(word)).tobytes()
        if len(word) <= 40:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


def text_encoder(vocabulary: str, marks: dict[str, int] | None = None) -> Callable[[str], bytes]:
    """A function from a text to its token ids, little-endian unsigned 32-bit.

    ``marks`` are texts, such as an end mark, that are one token each wherever they occur.

    ``vocabulary`` is a rank file (one base64 token and its id per line).  The
    vocabulary never merges across a space that starts a word, so such pieces
    are encoded one by one.
    """
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = _KnownWords(tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary)

    marks = {mark: array("I", [i]).tobytes() for mark, i in (marks or {}).items()}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")").split

    def encode(text: str) -> bytes:
        words = _WORD_START.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        return known[words[0]] + b"".join([known[" " + w] for w in words[1:]]) if text else b""

    def encode_marked(text: str) -> bytes:
        if not any(mark in text for mark in marks):
            return encode(text)
        return b"".join(marks[part] if k % 2 else encode(part) for k, part in enumerate(cut(text)))

    return encode_marked


class Packer:
    """Packs pieces under simultaneous limits; ``put`` and ``close`` give finished rows."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits = np.array(limits, dtype=float)
        self.next_id = first_id
        self.room = np.empty((0, 3))
        self.held: list[list[tuple]] = []

    def put(self, doc: tuple, ids: bytes, loss_from: int) -> Iterator[tuple]:
        start, n = 0, len(ids) // 4
        most = int(self.limits[0])
        while n - start:
            length = min(most, n - start)
            loss = max(0, start + length - max(start, loss_from))
            need = np.array([length, 1, loss], dtype=float)
            fits = (self.room >= need).all(axis=1)
            if fits.any():
                near = np.where(fits, (self.room / self.limits) @ (need / self.limits)
                                / (np.linalg.norm(self.room / self.limits, axis=1) + 1e-9), -1.0)
                k = int(near.argmax())
            elif len(self.held) < OPEN or length == most:
                self.room, k = np.vstack([self.room, self.limits]), len(self.held)
                self.held.append([])
                if loss > self.limits[2]:
                    length, loss = self._cut(k, start, length, loss_from)
            else:
                k = int(np.where((self.room > 0).all(axis=1), self.room[:, 0], -1.0).argmax())
                length, loss = self._cut(k, start, length, loss_from)
            self.held[k].append((*doc, start, length, ids[4 * start:4 * (start + length)], loss))
            self.room[k] -= (length, 1, loss)
            start += length
            if (self.room[k] <= 0).any():
                yield from self._finish(k)

    def _cut(self, k: int, start: int, length: int, loss_from: int) -> tuple[int, int]:
        """As much of a piece as sequence ``k`` has room for."""
        room, _, loss_room = (int(x) for x in self.room[k])
        length = min(length, room, max(0, loss_from - start) + loss_room)
        return length, max(0, start + length - max(start, loss_from))

    def _finish(self, k: int) -> Iterator[tuple]:
        offset = 0
        for row in self.held.pop(k):
            yield (*row, self.next_id, offset)
            offset += row[-3]
        self.room = np.delete(self.room, k, axis=0)
        self.next_id += 1

    def close(self) -> Iterator[tuple]:
        """Merge what is open: the emptiest sequences fill the others."""
        order = sorted(range(len(self.held)), key=lambda k: self.room[k][0])
        pieces = [row for k in order for row in self.held[k]]
        self.room, self.held = np.empty((0, 3)), []
        used, rows = np.zeros(3), []
        for *doc, start, length, ids, loss in pieces:
            loss_from = start + length - loss if loss else start + length
            while length:
                self.room, self.held = (self.limits - used)[None, :], [rows]
                part, part_loss = self._cut(0, start, length, loss_from)
                if not part or used[1] >= self.limits[1]:
                    yield from self._finish(0)
                    used, rows = np.zeros(3), []
                    continue
                rows.append((*doc, start, part, ids[:4 * part], part_loss))
                used += (part, 1, part_loss)
                start, length, ids = start + part, length - part, ids[4 * part:]
        if rows:
            self.room, self.held = np.zeros((1, 3)), [rows]
            yield from self._finish(0)


def pack_examples(docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int = 2048, max_segments: int = 1024,
                  max_loss_tokens: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                  prompt_col: str | None = None, marks: dict[str, int] | None = None) -> DataFrame:
    """One row per piece: where it comes from, its ``ids`` and where it lies.

    ``prompt_col`` may name a text that comes before the example's own and
    bears no loss, as the prompt of an instruction example.  ``marks`` are texts
    that the vocabulary takes as one token each.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    end = array("I", [end_id]).tobytes()
    names = ["doc_id", "doc_tokens", "start", "length", "ids", "loss_tokens", "sequence_id", "offset"]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary, marks)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, prompt, text in zip(*(c.to_pylist() for c in batch.columns)):
                head = encode(prompt or "")
                ids = head + encode(text or "") + end
                rows.extend(packer.put((doc_id, len(ids) // 4), ids, len(head) // 4))
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
        rows.extend(packer.close())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    spark_schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col(id_col).cast("long"), prompt, F.col(text_col)).mapInArrow(pack, spark_schema)


def added_tokens(path: str) -> dict[str, int]:
    """Texts that a vocabulary file of the ``tokenizers`` library takes as one token each."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def vocabulary_path() -> str:
    """The 50,000-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
