"""Text quality scores: a linear support-vector model over n-gram indicators scaled by naive Bayes log-count ratios.

Indicators are single words and runs of one to three word shapes (case, trailing marks, whether a
word repeats the one before it), hashed into a fixed number of features. The model is fitted by
dual coordinate descent on a bounded sample of labelled documents; its margins become
probabilities by a logistic fit on documents that the margins were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import WordReader, keyed_texts, mixed, text_bytes, text_slices

FEATURES = 1 << 18
SAMPLE_PER_CLASS = 6_000


@dataclass(frozen=True)
class QualityModel:
    """Weight and log-count ratio of each feature, the bias, and the logistic fit of margins."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float


@lru_cache(maxsize=1)
def _reader() -> WordReader:
    return WordReader(every_byte=True)


def _shapes(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A small number for the look of each word: capitals, up to two marks at its end, length class, repetition."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    kind = np.zeros(256, np.uint8)  # 0: white space, 1: letter or digit, 2: capital, else the mark itself
    kind[33:127] = np.arange(33, 127)
    kind[128:] = 1
    for a, b, k in ((48, 57, 1), (97, 122, 1), (65, 90, 2)):
        kind[a : b + 1] = k
    space = np.flatnonzero(data <= 32)
    limits = np.concatenate([starts[1:], [len(data)]])
    ends = np.minimum(np.concatenate([space, [len(data)]])[np.searchsorted(space, starts)], limits)
    last, before = kind[padded[ends - 1]].astype(np.int64), kind[padded[np.maximum(ends - 2, starts)]].astype(np.int64)
    last, before = np.where(last > 2, last, 0), np.where((last > 2) & (before > 2), before, 0)
    capitals = (kind[padded[starts]] == 2) * (1 + (kind[padded[starts + 1]] == 2))
    again = np.zeros(len(starts), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[firsts[:-1][np.diff(firsts) > 0]] = False
    return (((last << 7 | before) << 2 | capitals) << 2 | np.minimum((ends - starts) // 12, 3)) << 1 | again


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted by text: text numbers and feature numbers."""
    data, offsets = text_bytes(column)
    starts, hashes, firsts = _reader().words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(column)), np.diff(firsts))
    shape = mixed(_shapes(data, starts, hashes, firsts).astype(np.uint64) + np.uint64(1))
    grams = [(owner, hashes), (owner, mixed(shape))]
    run = shape
    for n in (2, 3):
        run = run[:-1] * np.uint64(0x9E3779B97F4A7C15) + shape[n - 1 :]
        inside = owner[n - 1 :] == owner[: len(owner) - n + 1]
        grams.append((owner[n - 1 :][inside], mixed(run + np.uint64(n))[inside]))
    keys = np.concatenate([o.astype(np.int64) * FEATURES + (g % np.uint64(FEATURES)).astype(np.int64) for o, g in grams])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys // FEATURES, keys % FEATURES


def _margins(model: tuple[np.ndarray, np.ndarray, float], of: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    weights, ratios, bias = model
    r = ratios[features]
    norms = np.sqrt(np.bincount(of, r * r, n))
    return np.bincount(of, r * weights[features], n) / np.maximum(norms, 1e-9) + bias


def _fit_margins(rows: list[np.ndarray], labels: np.ndarray, passes: int = 12, cost: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Log-count ratios, then dual coordinate descent for the hinge loss: each step sets one document's multiplier exactly."""
    counts = [1 + np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == side] or [np.zeros(0, np.int64)]), minlength=FEATURES) for side in (1, 0)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    vectors = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    signs, alphas = np.where(labels == 1, 1.0, -1.0), np.zeros(len(rows))
    weights, bias, order = np.zeros(FEATURES), 0.0, np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x, f, y = vectors[i], rows[i], signs[i]
            slack = y * (x @ weights[f] + bias) - 1
            new = min(max(alphas[i] - slack / (2.0 if len(f) else 1.0), 0.0), cost)
            if new != alphas[i]:
                step = (new - alphas[i]) * y
                weights[f] += step * x
                bias += step
                alphas[i] = new
    return weights, ratios, bias


def _fit_logistic(margins: np.ndarray, labels: np.ndarray, rates: np.ndarray) -> tuple[float, float]:
    """Newton steps for P(label 1) = logistic(slope * margin + shift), each row weighted by `rates`, lightly regularised."""
    x, beta = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        gradient = x @ (rates * (p - labels)) + 1e-3 * (beta - [1, 0])
        beta = beta - np.linalg.solve((x * (rates * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def train_quality(labelled: DataFrame, docs: DataFrame, per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on at most `per_class` documents of each label, chosen by a hash of their id.

    `labelled` has the id column and `label` (0 or 1); rows with another label or a null are left out.
    Without documents of both labels to learn from, as with an empty table, every text scores 0.5.
    A row that is repeated counts each time.
    """
    known = labelled.select(F.col(id_col).alias("doc_id"), F.col("label").cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    share = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    by_hash = [known.filter(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    chosen = F.broadcast(by_hash[0].unionByName(by_hash[1]))  # at most 2 * per_class ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            of, features = indicators(batch.column("text"))
            cuts = np.searchsorted(of, np.arange(batch.num_rows + 1)) * 4
            data = features.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["label", "features"])

    got = keyed_texts(docs, id_col, text_col).join(chosen, "doc_id").mapInArrow(read, "label int, features binary").toArrow()
    labels = got.column("label").to_numpy()
    rows = [np.frombuffer(x, "<u4").astype(np.int64) for x in got.column("features").to_pylist()]
    order = np.random.default_rng(3).permutation(len(rows))
    labels, rows = labels[order], [rows[i] for i in order]
    held = max(2, len(rows) // 5)
    if len(np.unique(labels[held:])) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 0.0, 0.0)
    part = _fit_margins(rows[held:], labels[held:])
    margins = _margins(part, np.repeat(np.arange(held), [len(r) for r in rows[:held]]), np.concatenate(rows[:held]), held)
    rates = np.array([share[y] / max(1, (labels == y).sum()) for y in labels[:held]])
    slope, shift = _fit_logistic(margins, labels[:held], rates / rates.mean())
    return QualityModel(*_fit_margins(rows, labels), slope, shift)


def _scores(model: QualityModel, column: pa.Array) -> np.ndarray:
    of, features = indicators(column)
    margins = _margins((model.weights, model.ratios, model.bias), of, features, len(column))
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -500, 500)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and predicted (1 from a score of 0.5 on).

    A null text counts as empty; texts without words get the score of a margin equal to the bias.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            p = _scores(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = keyed_texts(docs, id_col, text_col)
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with at least this score, with all their columns. A null text counts as empty; repeated rows stay or go together."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            yield batch.filter(pa.array(_scores(model, batch.column(text_col)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for measuring, never for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_on_labels(spark: SparkSession, tables_dir: str) -> QualityModel:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return train_quality(labels.select("doc_id", F.col("quality").alias("label")), spark.read.parquet(f"{tables_dir}/documents.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled two thirds."""
    scored = score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), train_on_labels(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
