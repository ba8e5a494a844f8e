"""Repeated strings where one passage stands in a third of all documents. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from cadastra.llm import repeated_strings


@pytest.mark.parametrize("at_once", [1 << 21, 3000])
def test_a_passage_in_a_third_of_all_documents(spark, monkeypatch, at_once):
    """Equals brute force, also when the strings around an anchor are compared in many goes."""
    monkeypatch.setattr(repeated_strings, "STRINGS", at_once)
    rng = random.Random(11)

    def text(n: int) -> str:
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage, tail = text(70), text(45)
    texts = [text(rng.randrange(90)) + (passage if i % 3 == 0 else tail + passage[:41] if i % 7 == 0 else "") + text(rng.randrange(90)) for i in range(300)]
    starts: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 39):
            starts[t[i : i + 40].encode()] = starts.get(t[i : i + 40].encode(), 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_strings.drop_repeated_strings(docs, length=40, gram=16).collect():
        t = texts[r.doc_id].encode()
        gone = {j for i in range(len(t) - 39) if starts[t[i : i + 40]] > 1 for j in range(i, i + 40)}
        left = bytes(b for i, b in enumerate(t) if i not in gone)
        runs = sum(j - 1 not in gone for j in gone)
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (len(gone), runs, hashlib.sha256(left).hexdigest())


def test_tables_of_anchors_never_part_one():
    rng = random.Random(3)
    anchors = sorted(rng.choices(range(12), k=200))
    at, batches = 0, []
    while at < len(anchors):
        size = rng.randrange(0, 20)
        batches.append(pa.RecordBatch.from_arrays([pa.array(anchors[at : at + size], pa.int64())], ["anchor"]))
        at += size
    tables = [t.column("anchor").to_pylist() for t in repeated_strings.whole_anchors(iter(batches), least=15)]
    assert [a for t in tables for a in t] == anchors and len(tables) > 3
    assert all(set(a).isdisjoint(b) for a, b in zip(tables, tables[1:], strict=False))
