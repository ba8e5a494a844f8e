"""Remove every byte covered by a string of a given length that also starts anywhere else.

All strings of `length` bytes hold length - GRAM + 1 shorter ones of GRAM bytes; the one with the
smallest hash is the string's anchor. Equal strings have equal anchors at equal places, so only
strings whose anchor occurs twice need a comparison. They are dealt out by anchor, and all strings
around equal anchors are compared by a 64-bit hash of their bytes. A task reads its anchors in order and
holds the bytes around one batch of them, or around one very common anchor. Documents with the same text are
found first; all but one of them take no part in this, which keeps groups of copies small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import keyed_texts, mixed, text_bytes, text_slices

LENGTH, GRAM, PART = 400, 200, 1 << 20
# Strings compared at once. Around a common anchor there are more; they are compared by their distance to it, in several goes.
STRINGS = 1 << 20
_ODD = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        factors = np.full(PART + (1 << 20), base, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` bytes from every place on."""
    up, down = _powers()
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[: len(data)])])
    return mixed((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: text number, first and last string, anchor's place and hash."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < length:
        return none
    hashes = string_hashes(data, gram)
    width, n = length - gram + 1, len(data) - length + 1
    ranked = (hashes >> np.uint64(23) << np.uint64(23)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(after[:n], before[width - 1 : width - 1 + n]) & np.uint64((1 << 23) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][owner]
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    firsts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return owner[firsts], firsts, stops, anchors[firsts], hashes[anchors[firsts]]


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """A slice's bytes, offsets and place in the text; a text too long for one part comes in overlapping ones."""
    data, offsets = text_bytes(batch.column("text"))
    if len(data) <= PART + length:
        yield data, offsets, 0
        return
    for at in range(0, len(data) - length + 1, PART):
        part = data[at : at + PART + length - 1]
        yield part, np.array([0, len(part)]), at


def whole_anchors(batches: Iterator[pa.RecordBatch], least: int = 5_000) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in tables of `least` rows or more that never part an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        if held and sum(b.num_rows for b in held) >= least:
            other = np.flatnonzero(anchors != held[-1].column("anchor")[-1].as_py())
            if len(other):
                yield pa.Table.from_batches([*held, batch.slice(0, other[0])])
                held, batch = [], batch.slice(other[0])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def repeated_at(rows: pa.Table, low: int, high: int, beside: int, length: int) -> pa.RecordBatch:
    """(doc_id, start, stop) of strings that occur twice in these rows, of those `low` up to `high` bytes before their anchor.

    `beside` is the number of a string's bytes that are not its anchor's.
    """
    keys, owners, starts = [], [], []
    ends = np.cumsum(pc.binary_length(rows.column("sides")).to_numpy())
    at = 0
    while at < rows.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (PART >> 2), "right")))
        part = rows.slice(at, end - at).combine_chunks()
        sides = part.column("sides").to_pylist()
        lengths = np.array([len(x) for x in sides])
        offsets = np.cumsum(lengths) - lengths
        strings = string_hashes(np.frombuffer(b"".join(sides), np.uint8), beside)
        reach = part.column("reach").to_numpy()
        # String number k of a row stands reach - k bytes before the anchor.
        first = np.maximum(reach - high + 1, 0)
        counts = np.maximum(np.minimum(reach - low, lengths - beside) - first + 1, 0)
        owner = np.repeat(np.arange(len(sides)), counts)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
        anchor = part.column("anchor").to_numpy().view(np.uint64)[owner]
        keys.append(mixed(strings[offsets[owner] + step] + mixed(anchor + (reach[owner] - step).astype(np.uint64))))
        owners.append((owner + at).astype(np.int32))
        starts.append(part.column("first").to_numpy()[owner] + step)
        at = end
    key, owner, start = np.concatenate(keys), np.concatenate(owners), np.concatenate(starts)
    order = np.sort(key)
    twice = order[1:][order[1:] == order[:-1]]
    again = twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key if len(twice) else np.zeros(len(key), bool)
    owner, start = owner[again], start[again]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(owner))[: len(firsts)] - 1
    docs = rows.column("doc_id").take(pa.array(owner[firsts])).combine_chunks()
    docs = docs.combine_chunks() if isinstance(docs, pa.ChunkedArray) else docs
    return pa.RecordBatch.from_arrays([docs, pa.array(start[firsts]), pa.array(start[lasts] + length)], ["doc_id", "start", "stop"])


def repeated_spans(texts: DataFrame, skipped: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, start, stop) in bytes of texts (doc_id, text) where strings of `length` bytes occur more than once.

    Texts whose doc_id is in `skipped` take no part.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=PART):
            for data, offsets, at in _parts(batch, length):
                owner, _, _, place, value = anchored_runs(data, offsets, length, gram)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(value.view(np.int64)), pa.array(place - offsets[owner] + at)], ["doc_id", "anchor", "place"])

    def context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes on both sides of each repeated anchor that its strings reach."""
        for batch in text_slices((b.filter(b.column("places").is_valid()) for b in batches), most=PART):
            places = batch.column("places")
            wanted = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy())) << 40 | places.flatten().to_numpy()
            for data, offsets, at in _parts(batch, length):
                owner, first, last, place, value = anchored_runs(data, offsets, length, gram)
                kept = np.isin(owner << 40 | (place - offsets[owner] + at), wanted)
                owner, first, last, place, value = (x[kept] for x in (owner, first, last, place, value))
                raw = bytes(data)
                sides = [raw[a:p] + raw[p + gram : b + length] for a, b, p in zip(first.tolist(), last.tolist(), place.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(value.view(np.int64)), pa.array(first - offsets[owner] + at), pa.array(place - first), pa.array(sides, pa.binary())],
                    ["doc_id", "anchor", "first", "reach", "sides"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings around the same anchors: equal anchors, equal distance to them, equal bytes beside them."""
        for rows in whole_anchors(batches):
            strings = int(pc.sum(pc.binary_length(rows.column("sides"))).as_py()) - rows.num_rows * (length - gram - 1)
            edges = np.linspace(0, length - gram + 1, min(length - gram + 1, -(-strings // STRINGS)) + 1).astype(np.int64)
            for low, high in pairwise(edges.tolist()):
                yield repeated_at(rows, low, high, length - gram, length)

    anchors = texts.mapInArrow(find, f"doc_id {kind}, anchor long, place long").join(skipped, "doc_id", "left_anti")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor").checkpoint()
    places = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    schema = f"doc_id {kind}, anchor long, first long, reach long, sides binary"
    # A left join, as in the caller, so that both read one shuffle of the texts.
    contexts = texts.join(places, "doc_id", "left").mapInArrow(context, schema)
    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"doc_id {kind}, start long, stop long")


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (bytes) and kept_sha256.

    Strings never cross documents and are judged on the input. A null text counts as empty; texts shorter
    than `length` bytes lose nothing. Ids are expected to be unique.
    """
    texts = keyed_texts(docs, id_col, text_col)
    digests = texts.filter(F.octet_length("text") >= length).select("doc_id", F.unhex(F.md5("text")).alias("digest")).checkpoint()
    groups = digests.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).filter("n > 1")
    copied = digests.join(groups, "digest").select("doc_id", F.lit(True).alias("copied"), (F.col("doc_id") != F.col("first")).alias("later")).checkpoint()
    cuts = repeated_spans(texts, copied.filter("later").select("doc_id"), length, gram).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    marks = cuts.join(copied.select("doc_id", "copied"), "doc_id", "full")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, cuts, copied in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist(), batch.column("copied").to_pylist(), strict=True):
                raw, kept, at, spans = text.encode(), [], 0, 0
                for start, stop in [(0, len(raw))] if copied else sorted((c["start"], c["stop"]) for c in cuts or ()):
                    if start > at or not spans:
                        kept.append(raw[at:start])
                        spans += 1
                    at = max(at, stop)
                left = b"".join([*kept, raw[at:]])
                rows.append((len(raw), len(raw) - len(left), spans, left, hashlib.sha256(left).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(marks, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return drop_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
