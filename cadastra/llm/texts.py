"""Vectorised reading of text columns: words and word shingles of whole Arrow batches as numpy arrays.

A word is a maximal run of ASCII letters, digits and bytes above 127; ASCII case is ignored.
Everything is computed over the batch's UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 22
MAX_WORD = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD1342543DE82EF95)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text as an empty one; other columns never clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES, texts: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `most` bytes of text, or one longer text, and at most `texts` rows."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = min(at + texts, max(at + 1, int(np.searchsorted(sizes, done + most, "right"))))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts (one more entry for the end)."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (a bijection), so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _byte_values(fold_case: bool, every_byte: bool) -> np.ndarray:
    """A random number per byte, 0 for bytes that separate words."""
    b = np.arange(256)
    lower = np.where((b >= 65) & (b <= 90) & fold_case, b + 32, b)
    letter = (b >= 128) | ((b >= 48) & (b <= 57)) | ((b >= 65) & (b <= 90)) | ((b >= 97) & (b <= 122))
    values = mixed(_STEP * (lower + 1).astype(np.uint64)) | np.uint64(1)
    return np.where(letter | (every_byte & (b > 32)), values, np.uint64(0))


class WordReader:
    """Hashes words: a polynomial over the bytes of each word, modulo 2^64."""

    def __init__(self, fold_case: bool = True, every_byte: bool = False):
        self.values = _byte_values(fold_case, every_byte)
        self.up = _powers(int(_ODD), 2 * MAX_WORD)
        self.down = _powers(pow(int(_ODD), -1, 1 << 64), 2 * MAX_WORD)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all texts in order: each word's first byte, its hash, and for each text its first word (one more for the end)."""
        inside = self.values[data] != 0 if len(data) <= SLICE_BYTES else np.concatenate([self.values[data[i : i + SLICE_BYTES]] != 0 for i in range(0, len(data), SLICE_BYTES)])
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cut = offsets[:-1][offsets[:-1] < len(data)]
        first[cut] = inside[cut]
        starts = np.flatnonzero(first)
        if len(starts) and np.diff(starts, append=len(data)).max() > MAX_WORD:
            gaps = np.diff(starts, append=len(data))
            more = [np.arange(s + MAX_WORD, s + g, MAX_WORD) for s, g in zip(starts[gaps > MAX_WORD], gaps[gaps > MAX_WORD], strict=True)]
            more = np.concatenate(more)
            starts = np.sort(np.concatenate([starts, more[inside[more]]]))
        hashes = np.zeros(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + MAX_WORD)))
            a, b = starts[at], min(starts[end] if end < len(starts) else len(data), starts[at] + 2 * MAX_WORD)
            own = starts[at:end] - a
            hashes[at:end] = np.add.reduceat(self.values[data[a:b]] * self.up[: b - a], own) * self.down[own]
            at = end
        return starts, mixed(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of `size` words. A text with fewer words is one shingle, a text without words has none.

    Returns each shingle's text, first word and hash, in text order.
    """
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes))
    ends = firsts[1:][owner]
    keep = (at + size <= ends) | (at == firsts[:-1][owner])
    owner, at, ends = owner[keep], at[keep], ends[keep]
    total = np.zeros(len(at), np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * int(_ODD) % (1 << 64)
        there = at + k < ends
        total += np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)] * np.uint64(factor), np.uint64(0)) if len(at) else total
    return owner, at, mixed(total)
