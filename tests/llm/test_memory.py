"""What is held at once while texts are read. All texts are made up."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from cadastra.llm import near_copies, repeated_strings
from cadastra.llm.texts import text_slices


def test_anchors_of_one_part_take_little_memory():
    data = np.random.default_rng(4).integers(97, 123, repeated_strings.PART, np.uint8)
    repeated_strings.anchored_runs(data[:1000], np.array([0, 1000]), 400, 200)  # fills the tables that stay
    tracemalloc.start()
    runs = repeated_strings.anchored_runs(data, np.array([0, len(data)]), 400, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(runs[0]) and peak < 150e6


def test_few_short_texts_are_sketched_at_once():
    texts = pa.array([f"made up text number {i} with eight words" for i in range(10_000)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    rows = 0
    for part in text_slices(iter([batch]), most=near_copies.SKETCHED_BYTES, texts=near_copies.SKETCHED):
        owner, elements, counts = near_copies.shingle_counts(part.column("text"))
        rows += len(near_copies.sketch(owner, elements, 1 + np.log(counts), part.num_rows, near_copies.BANDS * near_copies.ROWS))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 10_000 and peak < 250e6
