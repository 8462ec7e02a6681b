"""Removal of repeated passages where many documents share them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sitelens.llm import repeated_passages as rp


def _brute_force(rows):
    """(bytes, removed, spans, kept) per document, from a set of all strings seen so far."""
    first, want = {}, {}
    texts = dict(r for r in rows if r[0] is not None)
    for k in sorted(texts):
        raw = (texts[k] or "").encode()
        for i in range(len(raw) - rp.LENGTH + 1):
            first.setdefault(raw[i:i + rp.LENGTH], (k, i))
    for k, text in texts.items():
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - rp.LENGTH + 1):
            if first[raw[i:i + rp.LENGTH]] != (k, i):
                gone[i:i + rp.LENGTH] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want[k] = (len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return want


def _rows(df):
    return [(r["doc_id"], (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))) for r in df.collect()]


def test_common_passages_across_many_slices(spark):
    # Invented texts: one passage in all of them between different words, periodic text, copies and edits.
    rng = np.random.default_rng(5)
    words = lambda n: " ".join(f"é{w}" for w in rng.integers(0, 3000, n))
    passage, base = words(50), words(80)
    texts = [f"{words(int(rng.integers(0, 9)))} {passage} {words(12)}" for _ in range(60)]
    texts += [base] * 9 + [base.replace("1", "!", k) for k in range(9)] + ["ab" * 90, "ab" * 200, "x" * 99, "x" * 101, passage * 3]
    rows = [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    want = _brute_force(rows)
    for partitions in (1, 40):
        assert dict(_rows(rp.remove_repeated_passages(docs.repartition(partitions)))) == want


def test_repeated_rows_count_once_and_rows_without_id_stay(spark):
    # Invented text.
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(4, text), (4, text), (9, text + " more"), (None, text), (2, None)]
    got = sorted(_rows(rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))), key=str)
    raw = text.encode()
    want = [(4, (len(raw), 0, 0, raw))] * 2 + [(None, (len(raw), 0, 0, raw)), (2, (0, 0, 0, b""))]
    want.append((9, (len(raw) + 5, len(raw), 1, b" more")))
    assert got == sorted(want, key=str)


def test_a_slice_sends_one_run_per_anchor():
    """However many documents of a slice hold a passage, one of them speaks for each of its anchors."""
    import pyarrow as pa

    passage = "".join(f"{k * k} " for k in range(200))
    batch = pa.record_batch({"doc_id": list(range(300)), "text": [f"{k} {passage}" for k in range(300)]})
    sent = [r for out in rp._deal(rp.anchor_runs, 4)(iter([batch])) for r in out.column(1).drop_null().to_pylist()]
    keys = rp._unpacked(sent, rp.RUN)["key"]
    assert len(keys) == len(set(keys.tolist())) < 400
