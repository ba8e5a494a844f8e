"""Remove passages that occur elsewhere already: every run of several sentences is hashed and joined over all documents.

A run counts that has two or more sentences and at least 20 words, or at least 50 words. From each
sentence on, and up to each sentence, the shortest such run is hashed; together these cover every
sentence of a longer repeated passage, its short last ones too. Case, punctuation and white space make no difference. The first occurrence of
a run, by document id and place, stays; every sentence that another occurrence covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import WordReader, keyed_texts, mixed, text_bytes, text_slices
from cadastra.session import stored

LEAST_WORDS, ALONE_WORDS = 20, 50
_ODD = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _reader() -> WordReader:
    return WordReader()


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences that have words: first word, first byte, text number of each; and all word hashes.

    A sentence ends after . ! or ? before white space, and at a line's end. What has no word belongs to the sentence before it.
    """
    starts, hashes, firsts = _reader().words(data, offsets)
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    stop[:-1] &= data[1:] <= 32
    ends = np.flatnonzero(stop | (data == 10)) + 1
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    passed = np.searchsorted(ends, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (passed[1:] != passed[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last_end = np.concatenate([[0], ends])[passed[first]]
    return first, np.maximum(last_end, offsets[owner[first]]), owner[first], hashes


def sentence_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, number of the first sentence in its text, number of sentences, and hash of every run."""
    first, _, owner, hashes = split_sentences(data, offsets)
    if not len(first):
        return (np.zeros(0, np.int64),) * 4
    stops = np.append(first[1:], len(hashes))
    first_of_text, last_of_text = np.searchsorted(owner, owner), np.searchsorted(owner, owner, "right") - 1
    at = np.arange(len(first))
    end = np.minimum(np.maximum(np.searchsorted(stops, first + LEAST_WORDS), at + 1), np.searchsorted(stops, first + ALONE_WORDS))
    begin = np.maximum(np.minimum(np.searchsorted(first, stops - LEAST_WORDS, "right") - 1, at - 1), np.searchsorted(first, stops - ALONE_WORDS, "right") - 1)
    # A run that is the shortest from both sides counts once, or it would seem to be repeated.
    ahead, back = end <= last_of_text, (begin >= first_of_text) & (end[begin] != at)
    at, end = np.concatenate([at[ahead], begin[back]]), np.concatenate([end[ahead], at[back]])
    up = np.full(len(hashes), _ODD, np.uint64)
    up[0] = 1
    down = np.full(len(hashes), pow(_ODD, -1, 1 << 64), np.uint64)
    down[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * np.multiply.accumulate(up))])
    run = mixed((sums[stops[end]] - sums[first[at]]) * np.multiply.accumulate(down)[first[at]] + (stops[end] - first[at]).astype(np.uint64))
    return owner[at], at - first_of_text[at], end - at + 1, run.view(np.int64)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_sentences, n_removed.

    A null text becomes an empty one. Rows that repeat an id are read as one document's several versions,
    and lose what any of them repeats. Texts without words, and those without an id, are returned as they are.
    An empty table gives no rows.
    """
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, at, n, run = sentence_runs(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(run)], ["doc_id", "at", "n", "run"])

    runs = texts.mapInArrow(read, f"doc_id {kind}, at int, n int, run long")
    # Both sides of the join are plain tables, so that a very common run can be split.
    place = F.struct("doc_id", "at")
    repeated = stored(runs.groupBy("run").agg(F.count("*").alias("times"), F.min(place).alias("first")).filter("times > 1").select("run", "first"), "passages")
    later = runs.join(repeated, "run").filter(~place.eqNullSafe(F.col("first")))
    cuts = later.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            _, begins, owner, _ = split_sentences(data, offsets)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            left, removed = [], []
            for i, spans in enumerate(batch.column("cuts").to_pylist()):
                own = bytes(data[offsets[i] : offsets[i + 1]])
                gone = np.zeros(bounds[i + 1] - bounds[i], bool)
                for span in spans or ():
                    gone[span["at"] : span["at"] + span["n"]] = True
                removed.append(int(gone.sum()))
                if removed[-1]:
                    edges = np.append(begins[bounds[i] : bounds[i + 1]] - offsets[i], len(own))
                    own = own[: edges[0]] + b"".join(own[a:b] for a, b, g in zip(edges[:-1], edges[1:], gone, strict=True) if not g)
                left.append(own.decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(left, pa.string()), pa.array(np.diff(bounds)), pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    return texts.join(cuts, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, has already."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
