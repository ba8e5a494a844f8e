"""Phrases of two to four words that hold together, per language.

Only the longest windows are counted: every word opens one of four words, padded with nulls where its
piece of text ends. ROLLUP over the four columns then sums them into the counts of every shorter
phrase, because each occurrence of a phrase opens exactly one window.

Before that, words and pairs, and then runs of three and four words, are counted in tables of a fixed
size, where several may share a counter. What stays low there cannot be frequent, nor can any phrase
with it, so windows end before it. Counts of frequent phrases stay exact. On very large corpora most
counters fill up, so that more windows are shuffled; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.texts import SLICE_BYTES, WordReader, mixed, text_bytes, text_slices
from cadastra.session import stored

LONGEST = 4
LEAST = 30
TOP = 2000
COVERED = 80
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
# Counters of hashed runs: 2^26 bytes while a task counts, 8 MB as bits when sent to every executor.
COUNTER_BITS = 26
_BLOCK_BITS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)

_BLANK, _BREAK = b" \t", b".,;:!?\n\v\f\r"


class PhraseReader(WordReader):
    """Reads words between blanks; punctuation and line ends close a piece."""

    def __init__(self) -> None:
        super().__init__(every_byte=True)
        byte = np.arange(256)
        self.lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint8)
        self.breaks = np.isin(byte, list(_BREAK))
        apart = self.breaks | np.isin(byte, list(_BLANK))
        self.values = np.where(apart, np.uint64(0), mixed(_ODD * (self.lower + np.uint64(1)).astype(np.uint64)) | np.uint64(1))

    def parts(self, data: np.ndarray, offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """The texts as they are, or one long text cut after the last break before every `most` bytes; and the first text's number."""
        if len(data) <= most:
            yield data, offsets, 0
            return
        for text in range(len(offsets) - 1):
            at, end = offsets[text], offsets[text + 1]
            while at < end:
                stop, step = min(at + most, end), most
                while stop < end and not (found := np.flatnonzero(self.breaks[data[stop - step : stop]])).size:
                    step = min(most, end - stop)
                    stop += step
                stop = stop if stop == end else stop - step + found[-1] + 1
                yield data[at:stop], np.array([0, stop - at]), text
                at = stop

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word: first byte, end, hash, text, and how many words of its piece follow it (at most three)."""
        starts, hashes, _ = self.words(data, offsets)
        inside, edge = self.values[data] != 0, np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | edge[1:])) + 1
        whole = edge[starts] | ~inside[starts - 1]
        if not whole.all():  # a very long word comes in several parts
            home = np.cumsum(whole) - 1
            joined = hashes[whole]
            for i in np.flatnonzero(~whole):
                joined[home[i]] = mixed(joined[home[i]] * _ODD + hashes[i])
            starts, hashes = starts[whole], joined
        text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(self.breaks[data], dtype=np.int64)[starts] if len(data) else starts
        follow = np.zeros(len(starts), np.int64)
        for k in range(1, LONGEST):
            follow[:-k] += (piece[k:] == piece[:-k]) & (text[k:] == text[:-k])
        return starts, ends, hashes, text, follow


def _language_seeds(langs: pa.Array) -> np.ndarray:
    known = {lang: np.uint64(int.from_bytes(sha256(lang.encode()).digest()[:8], "little")) for lang in pc.unique(langs).to_pylist()}
    return np.array([known[lang] for lang in langs.to_pylist()], np.uint64)


def _runs(hashes: np.ndarray, seeds: np.ndarray, follow: np.ndarray, tables: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of one to four words from every word on: their size, hashes, counters, and which may be frequent.

    A run may be, if its shorter runs may, and if its bit is set in the table for its size, where there is one.
    """
    keys, may = mixed(hashes ^ seeds), np.ones(len(hashes), bool)
    for size in range(1, LONGEST + 1):
        if size > 1:
            keys = mixed(keys * _ODD + np.roll(hashes, 1 - size))
            may = may & np.roll(may, -1) & (follow >= size - 1)
        counters = (keys >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        if size in tables:
            may = may & ((tables[size][counters >> 3] >> (7 - (counters & 7)).astype(np.uint8)) & 1).astype(bool)
        yield size, keys, counters, may


def _read_slices(batches: Iterator[pa.RecordBatch], reader: PhraseReader) -> Iterator[tuple]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        langs = batch.column("lang")
        seeds = _language_seeds(langs)
        for part, inner, first in reader.parts(data, offsets):
            starts, ends, hashes, text, follow = reader.read(part, inner)
            if len(starts):
                yield part, langs, starts, ends, hashes, text + first, seeds[text + first], follow


def frequent_runs(texts: DataFrame, sizes: Sequence[int], least: int, shorter: dict[int, Broadcast]) -> dict[int, Broadcast]:
    """A table for these sizes: one bit per counter, whether the runs that share it occur `least` times or more, all together."""
    enough, blocks = min(least, 255), 1 << (COUNTER_BITS - _BLOCK_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, counts = _opened(shorter), np.zeros(1 << COUNTER_BITS, np.uint8)
        for _, _, _, _, hashes, _, seeds, follow in _read_slices(batches, PhraseReader()):
            for size, _, counters, may in _runs(hashes, seeds, follow, tables):
                if size in sizes:
                    found, n = np.unique(counters[may], return_counts=True)
                    counts[found] = np.minimum(counts[found] + n, enough)
        yield from _blocks(np.arange(blocks), counts.reshape(blocks, -1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                more = np.frombuffer(counts.as_buffer(), np.uint8)
                own = sums.setdefault(block, np.zeros(len(more), np.uint8))
                np.minimum(own.astype(np.uint16) + more, enough, out=own, casting="unsafe")
        for block, own in sums.items():
            yield from _blocks(np.array([block]), np.packbits(own >= enough)[None, :])

    dealt = texts.mapInArrow(count, "block int, counts binary").repartition("block")
    bits = bytearray((1 << COUNTER_BITS) // 8)
    width = len(bits) // blocks
    for row in dealt.mapInArrow(add_up, "block int, counts binary").toLocalIterator():
        bits[row["block"] * width : (row["block"] + 1) * width] = row["counts"]
    return dict.fromkeys(sizes, texts.sparkSession.sparkContext.broadcast(bytes(bits)))


def _opened(tables: dict[int, Broadcast]) -> dict[int, np.ndarray]:
    return {size: np.frombuffer(sent.value, np.uint8) for size, sent in tables.items()}


def _blocks(numbers: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of bytes that hold anything at all, a few at a time."""
    used = rows.any(axis=1)
    for at in range(0, int(used.sum()), 64):
        some = rows[used][at : at + 64]
        yield pa.RecordBatch.from_arrays([pa.array(numbers[used][at : at + 64], pa.int32()), pa.array([r.tobytes() for r in some], pa.binary())], ["block", "counts"])


def _word_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, there: np.ndarray) -> pa.Array:
    """The words from starts to ends as strings, null where not `there`."""
    sizes = np.where(there, ends - starts, 0)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    chars = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    valid = pa.py_buffer(np.packbits(there, bitorder="little"))
    return pa.Array.from_buffers(pa.string(), len(starts), [valid, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars)])


def longest_windows(texts: DataFrame, frequent: dict[int, Broadcast]) -> DataFrame:
    """Windows lang, w1 to w4 and their number n, counted per slice of text. Each ends before the first run that can't be frequent."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, tables = PhraseReader(), _opened(frequent)
        for data, langs, starts, ends, hashes, text, seeds, follow in _read_slices(batches, reader):
            size, key = np.zeros(len(starts), np.int64), seeds
            for _, keys, _, may in _runs(hashes, seeds, follow, tables):
                size, key = size + may, np.where(may, keys, key)
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            lowered = reader.lower[data]
            columns = []
            for k in range(LONGEST):
                at = np.minimum(first + k, len(starts) - 1)
                columns.append(_word_texts(lowered, starts[at], ends[at], size[first] > k))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[first])), *columns, pa.array(n)], ["lang", *WORDS, "n"])

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Phrases (lang, size, phrase) with their number f, if frequent, and per language its words: size 0, an empty phrase."""
    whole = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    columns = ", ".join(WORDS)
    sums = windows.sparkSession.sql(f"""
        SELECT lang, {LONGEST} - bit_count(grouping_id()) AS size, concat_ws(' ', {columns}) AS phrase,
               size(array_compact(array({columns}))) AS words, sum(n) AS f
        FROM {{whole}} GROUP BY lang, ROLLUP ({columns})""", whole=whole)
    return sums.filter((F.col("words") == F.col("size")) & ((F.col("f") >= least) | (F.col("size") == 0))).drop("words")


def scored_phrases(counts: DataFrame, least: int = LEAST) -> DataFrame:
    """Candidates of two words and more with a, and l, r and score of their weakest cut. All arithmetic is exact."""
    parts = counts.filter("size > 0").select("lang", "phrase", "f")
    found = counts.filter((F.col("size") > 1) & (F.col("f") >= least)).select("lang", "phrase", F.col("f").alias("a"), "size", F.split("phrase", " ").alias("words"))
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    weakest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_covered(scored: DataFrame, covered: int = COVERED) -> DataFrame:
    """Leave out phrases that stand inside a longer one in `covered` percent of their occurrences or more."""
    words = F.split("phrase", " ")
    longer = scored.select("lang", "a", words.alias("words")).filter(F.size("words") > 2)
    inner = longer.select("lang", "a", F.explode(F.expr("""
        flatten(transform(sequence(2, size(words) - 1), n ->
            transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))""")).alias("phrase"))
    most = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    share = F.expr(f"CAST(100 AS DECIMAL(3, 0)) * CAST(within AS DECIMAL(19, 0)) >= CAST({covered} AS DECIMAL(3, 0)) * CAST(a AS DECIMAL(19, 0))")
    return scored.join(most, ["lang", "phrase"], "left").filter(F.col("within").isNull() | ~share).drop("within")


def mined_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a is the phrase's number of occurrences, l and r those of the two parts of its weakest cut, n all
    words of the language. Ties go to the more frequent phrase, then to the smaller text. A null
    language counts as `und`, a null text as empty. Repeated rows count each time. Other columns are
    ignored. An empty table, or one without frequent phrases, gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = frequent_runs(texts, (1, 2), least, {})
    frequent = short | frequent_runs(texts, (3, 4), least, short)
    counts = stored(phrase_counts(longest_windows(texts, frequent), least), "phrases")
    kept = without_covered(stored(scored_phrases(counts, least), "phrases"))
    words = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 phrases of each language in `documents`."""
    return mined_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
