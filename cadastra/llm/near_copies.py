"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

Each shingle sends out the arrivals of a Poisson process whose rate is its weight; every arrival hits
one register at random, and a register keeps the shingle that hits it first. Two texts agree in a
register with the probability Jaccard similarity of their weighted shingles. Generation stops at
the time by which all registers are hit. Registers are grouped into bands; texts that agree in a
whole band are compared exactly, and linked from a Jaccard similarity of their shingle sets on.

Exact copies are grouped by digest first. In each bucket of equal bands every member is compared
with one leader, so a bucket of n copies costs n comparisons, not n squared. The first leader is the
smallest id, mostly the same one in all bands of a text. Where it lies at the edge of its group, the
bucket still holds several groups; a second round then draws a leader for each bucket on its own, so a
text meets up to one leader a band. Members of buckets that hold several groups even then are compared
wherever two texts of different groups share one of their rarest shingles early enough, as all texts
of the required similarity do. So no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import WordReader, keyed_texts, mixed, shingles, text_bytes, text_slices
from cadastra.operators.graph import connected_groups

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 5
# Texts sketched at once. Each takes some thousand arrivals, however short it is, so their number bounds the memory.
SKETCHED, SKETCHED_BYTES = 1_000, 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _reader() -> WordReader:
    return WordReader()


def shingle_counts(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text numbers (ascending), 44-bit hashes (ascending in a text), counts."""
    owner, _, hashes = shingles(*_reader().words(*text_bytes(column))[1:], words)
    keys = (owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    keys.sort()
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[firsts], np.diff(firsts, append=len(keys))
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def sketch(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, registers: int, reach: float = 3.0) -> np.ndarray:
    """ProbMinHash registers (texts x registers) of weighted elements; texts without elements stay 0."""
    totals = np.bincount(owner, weights, texts)
    horizon = registers * (np.log(registers) + reach) / np.maximum(totals, 1e-300)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    of, element, rate = owner, elements, weights
    time, sent, block = np.zeros(len(of)), 0, 1
    while len(of):
        k = np.arange(sent + 1, sent + block + 1, dtype=np.uint64) * _STEP
        bits = mixed(element[:, None] * np.uint64(0xD1342543DE82EF95) + k[None, :])
        gaps = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        times = time[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
        row, col = np.nonzero(times <= horizon[of][:, None])
        slots = of[row] * registers + ((bits[row, col] & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        found.append((times[row, col], slots, element[row]))
        more = times[:, -1] <= horizon[of]
        of, element, rate, time = of[more], element[more], rate[more], times[more, -1]
        sent, block = sent + block, max(1, sent + block)
    result = np.zeros(texts * registers, np.uint64)
    hit = np.zeros(texts * registers, bool)
    if found:
        when, slots, element = (np.concatenate(x) for x in zip(*found, strict=True))
        last = np.argsort(-when, kind="stable")  # the earliest arrival is written last and stays
        result[slots[last]] = element[last]
        hit[slots] = True
    result = result.reshape(texts, registers)
    late = np.flatnonzero(~hit.reshape(texts, registers).all(axis=1) & (totals > 0))
    if len(late):
        again = np.isin(owner, late)
        result[late] = sketch(np.searchsorted(late, owner[again]), elements[again], weights[again], len(late), registers, 2 * reach + 3)
    return result


def band_hashes(registers: np.ndarray, bands: int, rows: int) -> np.ndarray:
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(registers), bands)).copy()
    for j in range(rows):
        out = mixed(out + registers[:, j::rows][:, :bands])
    return out.view(np.int64)


def sketch_documents(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, a digest of the text (null if it has no character but white space) and its band hashes (none without words)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SKETCHED_BYTES, texts=SKETCHED):
            owner, elements, counts = shingle_counts(batch.column("text"), words)
            n = batch.num_rows
            hashes = band_hashes(sketch(owner, elements, 1 + np.log(counts), n, bands * rows), bands, rows)
            full = np.bincount(owner, minlength=n) > 0
            offsets = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[full].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), lists], ["doc_id", "digest", "bands"])

    digest = F.when(F.col("text").rlike(r"\S"), F.unhex(F.md5("text")))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("digest", digest).mapInArrow(read, f"doc_id {kind}, digest binary, bands array<long>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (a, b), those whose shingle sets have at least this Jaccard similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), "<u8") for v in (x, y))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= similarity * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, elements, _ = shingle_counts(batch.column("text"), words)
            cuts, data = np.searchsorted(owner, np.arange(batch.num_rows + 1)) * 8, elements.astype("<u8").tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["doc_id", "shingles"])

    return texts.mapInArrow(read, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles binary")


def _open_buckets(cells: DataFrame, leader: Column | None = None) -> DataFrame:
    """The buckets of (band, doc_id, class_id) that hold more than one class, each with a leader: its smallest member unless told otherwise."""
    buckets = cells.groupBy("band").agg((F.min("doc_id") if leader is None else leader).alias("leader"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    return buckets.filter("low < high").select("band", "leader").checkpoint()


def drawn_leader_pairs(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of each open bucket's drawn leader and the members of other classes: at most one a member and band."""
    drawn = F.min_by(F.struct("doc_id", "class_id"), F.xxhash64("band", "doc_id"))
    met = classes.join(_open_buckets(classes, drawn), "band").filter("class_id <> leader.class_id")
    return met.select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct()


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of members of different classes that may reach the similarity; none that does is left out.

    Of n shingles, texts this similar share at least similarity * n. So in any one order of all shingles they share one
    among the first n - similarity * n + 1 of each. The rarest come first, which keeps the pairs few.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            sizes = np.array([len(v.as_buffer()) // 8 for v in batch.column("shingles")], np.int64)
            rows = np.repeat(np.arange(batch.num_rows), sizes)
            shingle = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), "<i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(sizes[rows]), pa.array(shingle)], ["doc_id", "size", "shingle"])

    kind = members.schema["doc_id"].dataType.simpleString()
    each = sets.join(members, "doc_id", "left_semi").mapInArrow(spread, f"doc_id {kind}, size long, shingle long")
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    lists = each.join(shared, "shingle").groupBy("doc_id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    # Shingles that only one text has come first; `left` counts a shingle and those after it in the text's order.
    lists = lists.withColumn("left", F.size("common")).filter(F.col("left") >= F.col("size") * similarity - 1e-6)
    keys = lists.join(members, "doc_id").select("doc_id", "class_id", "size", "left", F.posexplode("common.shingle").alias("at", "shingle")).withColumn("left", F.col("left") - F.col("at"))
    keys = keys.drop("at").filter(F.col("left") >= F.col("size") * similarity - 1e-6).checkpoint()
    other = keys.select("shingle", F.col("doc_id").alias("b"), F.col("class_id").alias("other_class"), F.col("size").alias("other_size"), F.col("left").alias("other_left"))
    # The first shingle that two texts share leaves room for all that they must share.
    near = F.least("left", "other_left") >= (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    pairs = keys.join(other, "shingle").filter((F.col("doc_id") < F.col("b")) & (F.col("class_id") != F.col("other_class")) & near)
    return pairs.select(F.col("doc_id").alias("a"), "b").distinct()


def _groups(links: DataFrame) -> DataFrame:
    return connected_groups(links, "a", "b").select(F.col("cnpj_basico").alias("doc_id"), F.col("grupo").alias("group_id")).checkpoint()


def _with_classes(cells: DataFrame, groups: DataFrame) -> DataFrame:
    return cells.join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("group_id", "doc_id").alias("class_id")).checkpoint()


def near_copy_classes(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id of its class), exact_copy_of (the smallest id with the same text).

    A class is a set of texts connected by links. Null texts and texts of white space only are linked with
    nothing; texts without words only with exact copies. Ids are expected to be unique; rows that repeat an
    id with one text count as copies of each other. An empty table gives no rows.
    """
    texts = keyed_texts(docs, id_col, text_col)
    sketches = sketch_documents(texts, words, bands, rows).checkpoint()
    copies = sketches.filter("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("digest", "first.*")
    cells = copies.select(F.explode("bands").alias("band"), "doc_id")
    buckets = _open_buckets(cells.withColumn("class_id", F.col("doc_id")))
    cells = cells.join(buckets, "band").checkpoint()
    sets = shingle_sets(texts.join(cells.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), words).checkpoint()
    pairs = cells.filter("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = verified(pairs, sets, similarity).checkpoint()
    classes = _with_classes(cells.select("band", "doc_id"), _groups(links))
    links = links.unionByName(verified(drawn_leader_pairs(classes), sets, similarity)).checkpoint()
    classes = _with_classes(classes.select("band", "doc_id"), _groups(links))
    unlinked = classes.join(_open_buckets(classes), "band").select("doc_id", "class_id").distinct().checkpoint()
    more = verified(rare_shingle_pairs(unlinked, sets, similarity), sets, similarity)
    groups = _groups(links.unionByName(more).checkpoint())
    firsts = copies.select("digest", F.col("doc_id").alias("exact_copy_of"))
    result = sketches.select("doc_id", "digest").join(firsts, "digest", "left").withColumn("exact_copy_of", F.coalesce("exact_copy_of", "doc_id"))
    result = result.join(groups.withColumnRenamed("doc_id", "exact_copy_of"), "exact_copy_of", "left")
    return result.select("doc_id", F.coalesce("group_id", "exact_copy_of").alias("class_id"), "exact_copy_of")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy class of every document; the document that names its class is the one to keep."""
    classes = near_copy_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
