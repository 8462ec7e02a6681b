"""Batches are cut into runs of bounded size without losing or reordering rows."""

from __future__ import annotations

import pyarrow as pa

from sitelens.llm.common import SLICE_BYTES, slices


def test_slices_keep_all_rows_and_bound_their_size():
    texts = ["a" * (SLICE_BYTES // 3)] * 7 + [None, "", "b" * (2 * SLICE_BYTES), "c", None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    parts = list(slices(batch, 1))
    assert [i for part in parts for i in part.column(0).to_pylist()] == list(range(len(texts)))
    for part in parts:
        sizes = [len(t or "") for t in part.column(1).to_pylist()]
        assert sum(sizes) - max(sizes) <= SLICE_BYTES


def test_an_empty_batch_has_no_slices():
    batch = pa.RecordBatch.from_pydict({"id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    assert list(slices(batch, 1)) == []
