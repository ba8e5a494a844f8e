"""Token counts of whole texts: long texts in overlapping chunks, spliced where both encodings must agree.

The vocabulary is a byte-level BPE file of the `tokenizers` library. Its split pattern never lets
a token reach from a non-space character into the white space after it, and looks only ahead, so
the ids on either side of such a place do not depend on the other side. These places are the
proven stable boundaries: a text is encoded unit by unit between them, repeated units come from
a bounded cache, and chunks of a long text are spliced at one that both chunks contain.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import keyed_texts, text_slices

CHUNK, OVERLAP = 1 << 15, 1 << 10
CACHED_UNITS = 400_000
#: Characters with Unicode's White_Space property.
SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A space after other white space; elsewhere a text can be cut before every space.
RUN_OF_SPACE = re.compile(f"[{SPACE}] ")
STABLE = re.compile(f"(?<=[^{SPACE}]) ")
#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class UnitIds:
    """Encodes texts unit by unit, ids as little-endian unsigned 32-bit bytes.

    Units that follow a single space are kept once encoded; what a text adds to them is encoded in one call.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in k): i for k, i in spec["model"]["vocab"].items() if k not in special}
        self.special = {k: np.uint32(i).tobytes() for k, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.encode = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(k) for k in ranks]
        self.known: dict[str, bytes] = {}

    def alone(self, unit: str) -> bytes:
        return self.encode(unit).astype("<u4").tobytes()

    def units(self, text: str) -> tuple[list[str], int, list[bytes]]:
        """The units of a text without special strings, the length of the space cut from before all but the first, and each unit's ids."""
        if RUN_OF_SPACE.search(text):
            units = UNIT.findall(text)
            return units, 0, list(map(self.alone, units))
        first, *rest = cut = text.split(" ")
        known = self.known
        if new := list({w for w in rest if w not in known}):
            if len(known) >= CACHED_UNITS:
                known.clear()
                new = list(set(rest))
            ids = self.encode(" " + " ".join(w for w in new if w)).astype("<u4") if any(new) else np.zeros(0, "<u4")
            ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) + 1 for w in new if w])) + 1)
            data = ids.tobytes()
            known.update(zip(filter(None, new), (data[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))
            known[""] = self.alone(" ")  # a space at the text's end
        return cut, 1, [self.alone(first), *map(known.__getitem__, rest)]

    def ids(self, text: str) -> bytes:
        """All ids of a text. Special strings in it are single tokens, as is the library's default."""
        if self.marks is None or not any(k in text for k in self.special):
            return b"".join(self.units(text)[2])
        return b"".join(self.special.get(part) or b"".join(self.units(part)[2]) for part in self.marks.split(text))

    def chunk(self, text: str) -> tuple[list[int], list[int]]:
        """Of a chunk without special strings: where each unit ends, and the number of tokens up to there."""
        units, space, ids = self.units(text)
        return [n + i * space for i, n in enumerate(accumulate(map(len, units)))], [n // 4 for n in accumulate(map(len, ids))]


@lru_cache(maxsize=2)
def unit_ids(path: str) -> UnitIds:
    return UnitIds(path)


def count_long(encoder: UnitIds, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a long text, from overlapping chunks.

    Two neighbouring chunks are spliced at the first stable boundary inside their overlap that ends
    a unit in both encodings. Without one the overlap is doubled and the left chunk encoded anew.
    """
    total, start = 0, 0
    while start < len(text):
        end, shared = start + chunk, overlap
        while True:
            ends, counts = encoder.chunk(text[start:end + shared])
            if end + shared >= len(text):
                return total + counts[-1]
            place = STABLE.search(text, end, end + shared)
            if place and place.start() - start in (here := dict(zip(ends, counts, strict=True))):
                total, start = total + here[place.start() - start], place.start()
                break
            shared *= 2
    return total


def count_text(encoder: UnitIds, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    if len(text) <= chunk + overlap:
        return len(encoder.ids(text)) // 4
    parts = encoder.marks.split(text) if encoder.marks is not None else [text]
    return sum(1 if p in encoder.special else count_long(encoder, p, chunk, overlap) for p in parts if p)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it has more than `limit` tokens.

    A null text counts as empty, with 0 tokens. Repeated rows each give a row, an empty table gives none.
    `tokenizer` is a path that every executor can open.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_ids(tokenizer)
        for batch in text_slices(batches):
            n = [count_text(encoder, t, chunk, overlap) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = keyed_texts(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def byte_bpe_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with those over 512 tokens marked."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), byte_bpe_path())
