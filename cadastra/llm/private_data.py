"""Personal data in texts: exact patterns, and a linear-chain conditional random field for forms they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The field labels
words by their shape and that of their neighbours, and adds spans such as phone numbers without a
country code. It is trained on a small labelled table and decoded by Viterbi, many word runs at a
time. Only words with a digit or an @ can be part of a span, so each run of such words, with one
word around it, is decoded on its own, and as a whole however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import keyed_texts, text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: what fails there fails at its other digits too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
SPACES = re.compile(r"\s")
LABELS = ("O", *(f"{side}-{kind}" for kind in KINDS for side in "BI"))
FEATURES = 1 << 13
DECODED = 1 << 17

#: Invented lines for training. {d} is a digit, {w} a short word; a marked part is [kind|text].
LINES = (
    "[phone|({d}{d}{d}) {d}{d}{d}-{d}{d}{d}{d}]", "[phone|{d}{d}{d}-{d}{d}{d}-{d}{d}{d}{d}]", "[phone|{d}{d}{d}.{d}{d}{d}.{d}{d}{d}{d}]", "[phone|00{d}{d} {d}{d}{d} {d}{d}{d}{d}{d}{d}]",
    "[phone|+{d} ({d}{d}{d}) {d}{d}{d}-{d}{d}{d}{d}]", "[phone|+{d}{d} {d}{d}{d} {d}{d}{d}{d}{d}{d}{d}]", "[phone|({d}{d}) {d}{d}{d}{d}-{d}{d}{d}{d}]",
    "[card|4{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}{d}]", "[card|5{d}{d}{d} {d}{d}{d}{d} {d}{d}{d}{d} {d}{d}{d}{d}]", "[card|4{d}{d}{d}-{d}{d}{d}{d}-{d}{d}{d}{d}-{d}{d}{d}{d}]",
    "[email|{w}.{w}@{w}.com]", "[email|{w}{d}{d}@{w}{d}.{w}.org]", "[email|{w}@{w}]", "[ip|{d}{d}.{d}{d}.1{d}{d}.{d}]", "[ip|1{d}{d}.{d}.{d}{d}.{d}{d}:80{d}{d}]",
    "20{d}{d}-0{d}-1{d}", "1{d}/0{d}/20{d}{d}", "version {d}.{d}", "{w} {d}.{d}.{d} {w}", "1{d}:{d}{d}", "{d}{d}{d} {w}", "{d},{d}{d}{d}.{d}{d}", "password={w}{d}{d}{w}{d}{d}{w}{d}", "token = \"{w}{d}{w}{d}{d}{w}{d}{d}{w}\"",
    "BY-NC {d}.{d}.", "{w}{d}", "{d}{d}%", "{d}{d}{d}{d}{d}", "AK{w}{d}{w}{d}{d}", "@{w}", "{d} {d} {d} {d}", "{d}-{d}", "ISBN 978-{d}-{d}{d}{d}{d}{d}-{d}{d}{d}-{d}", "{d}{d}{d}{d}{d}{d}{d}{d}{d}", "{w} {w} {w}", "#{d}{d}{d}{d}{d}{d}", "${d}{d}{d}{d}", "{d}{d}{d}{d} {d}{d}{d}{d}",
)


def labelled_table(rows: int = 800, seed: int = 5) -> list[tuple[list[str], list[int]]]:
    """The training table: words and labels of one or two lines side by side, filled with random digits and words."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 8)))
    table = []
    for row in range(rows):
        words, labels = [word()], [0]
        for line in (LINES[row % len(LINES)], *([LINES[rng.integers(0, len(LINES))]] if row % 2 else [])):
            filled = re.sub(r"\{(.)\}", lambda m: str(rng.integers(0, 10)) if m[1] == "d" else word(), line)
            if m := re.fullmatch(r"\[(\w+)\|(.*)\]", filled):
                parts = m[2].split()
                labels += [LABELS.index(f"{'BI'[i > 0]}-{m[1]}") for i in range(len(parts))]
                if rng.random() < 0.3:
                    parts[-1] += ".,"[rng.integers(0, 2)]
            else:
                parts = filled.split()
                labels += [0] * len(parts)
            words += parts
        table.append(([*words, word()], [*labels, 0]))
    return table


def _shape(word: str) -> str:
    exact = re.sub(r"[^\W\d_]+", "x", re.sub(r"[0-9]", "9", word[:40]))
    return re.sub(r"[.,;:!?\"']+$", "", exact)


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its exact and its shortened shape, its count of digits, and its neighbours' shapes."""
    shapes = ["<", *map(_shape, words), ">"]
    short = [re.sub(r"9+", "9", s) for s in shapes]
    digits = [min(19, s.count("9")) for s in shapes]
    hashed = (
        crc32(f.encode()) % FEATURES
        for i in range(1, len(words) + 1)
        for f in ("", f"s{shapes[i]}", f"c{short[i]}", f"n{digits[i]}", f"@{'@' in shapes[i]}", f"p{shapes[i - 1]}", f"f{shapes[i + 1]}", f"b{digits[i - 1]},{digits[i]}", f"a{digits[i]},{digits[i + 1]}")
    )
    return np.fromiter(hashed, np.int64, 9 * len(words)).reshape(-1, 9)


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    features = np.zeros((len(sequences), lengths.max(), 9), np.int64)
    for i, s in enumerate(sequences):
        features[i, : len(s)] = s
    return features, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@lru_cache(maxsize=1)
def train_field(steps: int = 80, rate: float = 0.15, penalty: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features by label, and of label pairs: gradient ascent (Adam) on the regularised likelihood."""
    table = labelled_table()
    features, lengths = _padded([word_features(w) for w, _ in table])
    n, longest, _ = features.shape
    size, rows = len(LABELS), np.arange(n)
    gold = np.zeros((n, longest), np.int64)
    for i, (_, y) in enumerate(table):
        gold[i, : len(y)] = y
    there = np.arange(longest)[None, :] < lengths[:, None]
    weights = [np.zeros((FEATURES, size)), np.zeros((size, size))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    target = [np.zeros_like(w) for w in weights]
    for t in range(longest):
        ok = there[:, t]
        np.add.at(target[0], (features[ok, t], gold[ok, t][:, None]), 1)
        if t:
            np.add.at(target[1], (gold[ok, t - 1], gold[ok, t]), 1)
    for step in range(1, steps + 1):
        scores = weights[0][features].sum(axis=2)
        forward, backward = np.zeros((n, longest, size)), np.zeros((n, longest, size))
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = np.where(there[:, t, None], _log_sum(forward[:, t - 1, :, None] + weights[1], 1) + scores[:, t], forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            backward[:, t] = np.where(there[:, t + 1, None], _log_sum(weights[1] + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2), 0)
        total = _log_sum(forward[rows, lengths - 1], 1)
        expected = [np.zeros_like(w) for w in weights]
        marginal = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
        for f in range(features.shape[2]):
            np.add.at(expected[0], features[:, :, f].ravel(), marginal.reshape(-1, size))
        for t in range(1, longest):
            both = forward[:, t - 1, :, None] + weights[1] + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
            expected[1] += (np.exp(both) * there[:, t, None, None]).sum(axis=0)
        for w, m, want, have in zip(weights, moments, target, expected, strict=True):
            g = (want - have) / n - penalty * w
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            w += rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return weights[0], weights[1]


def decode(field: tuple[np.ndarray, np.ndarray], sequences: list[list[str]]) -> list[np.ndarray]:
    """The likeliest labels of each word sequence; words without a digit or @ are outside."""
    if not sequences:
        return []
    features, lengths = _padded([word_features(s) for s in sequences])
    scores = sum(field[0][features[:, :, k]] for k in range(features.shape[2]))
    for i, s in enumerate(sequences):
        scores[i, [k for k, w in enumerate(s) if not MARKED.search(w)], 1:] = -1e9
    begins = np.array([label[0] == "I" and (before == "O" or before[2:] != label[2:]) for before in LABELS for label in LABELS]).reshape(len(LABELS), -1)
    moves = field[1] - 1e9 * begins
    best, back = scores[:, 0] - 1e9 * np.array([label[0] == "I" for label in LABELS]), np.zeros((features.shape[1], *scores[:, 0].shape), np.int8)
    for t in range(1, features.shape[1]):
        options = best[:, :, None] + moves
        back[t] = options.argmax(axis=1)
        best = np.where((t < lengths)[:, None], options.max(axis=1) + scores[:, t], best)
    labels = np.zeros(features.shape[:2], np.int64)
    state = best.argmax(axis=1)
    for t in range(features.shape[1] - 1, -1, -1):
        labels[:, t] = state
        if t:
            state = np.where(t < lengths, back[t, np.arange(len(state)), state], state)
    return [row[:n] for row, n in zip(labels, lengths, strict=True)]


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every match of the four patterns, by kind, then start; offsets in characters."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        if m := DOMAIN.match(text, at + 1):
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                done = m.end()
                spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return spans


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an @, each with the word before and after it, as character spans."""
    runs: list[list[tuple[int, int]]] = []
    m = MARKED.search(text)
    while m:
        start = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        space = SPACES.search(text, m.end())
        end = space.start() if space else len(text)
        if runs and not text[runs[-1][-1][1] : start].strip():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        m = MARKED.search(text, end)
    for run in runs:
        before, after = text[max(0, run[0][0] - 40) : run[0][0]], text[run[-1][1] : run[-1][1] + 40]
        if w := before.split():
            at = run[0][0] - len(before) + before.rindex(w[-1])
            run.insert(0, (at, at + len(w[-1])))
        if w := after.split():
            at = run[-1][1] + after.index(w[0])
            run.append((at, at + len(w[0])))
    return runs


def _plausible(kind: int, text: str) -> bool:
    """An added span needs the parts that its kind always has."""
    if kind == 0:
        return "@" in text[1:-1]
    digits = sum(c in "0123456789" for c in text)
    return not any(map(str.isalpha, text)) and (text.count(".") == 3 if kind == 1 else 13 <= digits <= 19 if kind == 2 else 9 <= digits <= 15)


def find_spans(texts: list[str], field: tuple[np.ndarray, np.ndarray]) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text its pattern spans, and the spans that the field adds outside them."""
    found = [(pattern_spans(t), []) if MARKED.search(t) else ([], []) for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) if MARKED.search(t) for run in marked_runs(t)]
    runs.sort(key=lambda r: len(r[1]))
    done = 0
    while done < len(runs):
        # Runs are padded to the longest of a batch, which is its last.
        at, done = done, done + 1
        while done < len(runs) and (done + 1 - at) * len(runs[done][1]) <= DECODED:
            done += 1
        batch = runs[at:done]
        for (i, run), labels in zip(batch, decode(field, [[texts[i][a:b] for a, b in run] for i, run in batch]), strict=True):
            k = 0
            while k < len(run):
                if not labels[k]:
                    k += 1
                    continue
                first, kind = k, (labels[k] - 1) // 2
                k += 1
                while k < len(run) and labels[k] == 2 * kind + 2:
                    k += 1
                part = texts[i][run[first][0] : run[k - 1][1]]
                start = run[first][0] + len(part) - len(part.lstrip(".,;:!?\"'[]{}<>="))
                end = run[k - 1][1] - (len(part) - len(part.rstrip(".,;:!?\"'[]{}<>=")))
                if _plausible(kind, texts[i][start:end]) and all(end <= a or start >= b for _, a, b in found[i][0]):
                    found[i][1].append((int(kind), start, end))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def private_spans(docs: DataFrame, with_masked: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, counts of each kind by pattern, base_sha256, spans, and on request the masked text.

    Spans are kind:start:end in characters, by kind, then start. base_sha256 is the digest of the pattern
    spans alone. In `masked` every span is replaced by its kind in angle brackets. A null text counts as empty.
    """
    field = train_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = find_spans(texts, field)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(4)]
            arrays = [batch.column("doc_id"), *counts, pa.array([hashlib.sha256(written(b).encode()).hexdigest() for b, _ in found]), pa.array([written(b + more) for b, more in found])]
            if with_masked:
                arrays.append(pa.array([masked(t, b + more) for t, (b, more) in zip(texts, found, strict=True)]))
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "masked"][: len(arrays)])

    texts = keyed_texts(docs, id_col, text_col)
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInArrow(find, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string" + ", masked string" * with_masked)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents with personal data replaced by its kind, and `length_col` set to the new length. Null texts stay null."""
    field = train_field()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            found = find_spans([t or "" for t in texts], field)
            new = pa.array([t and masked(t, b + more) for t, (b, more) in zip(texts, found, strict=True)], batch.schema.field(text_col).type)
            yield pa.RecordBatch.from_arrays([new if f.name == text_col else c for f, c in zip(batch.schema, batch.columns, strict=True)], batch.schema.names)

    hidden = docs.mapInArrow(mask, docs.schema)
    return hidden.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col else hidden


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return private_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_masked=False)
