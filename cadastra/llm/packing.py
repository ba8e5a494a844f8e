"""Pack documents into as few fixed-length token sequences as possible, with a certificate per partition.

Best-fit decreasing packs each partition of pieces on its own. Dual-feasible functions give a lower
bound on the sequences that any packing of the same pieces needs. A partition at its bound is
certified and keeps all its sequences but the emptiest. The pieces of those, and of all sequences
with room left in partitions with a gap, are exchanged: dealt anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import keyed_texts, text_slices
from cadastra.llm.tokens import byte_bpe_path, unit_ids

CAPACITY = 2048
PIECES_PER_PARTITION = 20_000


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length into the fullest bin that still has room for it, longest first; returns bin numbers and offsets.

    Bins are kept by free room, and the rooms that occur are the set bits of one integer.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0
    chosen, starts = [], []
    for n in lengths[order].tolist():
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, made = capacity, made, made + 1
        chosen.append(own)
        starts.append(capacity - room)
        if left := room - n:
            by_room[left].append(own)
            rooms |= 1 << left
    bins[order], offsets[order] = chosen, starts
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for these lengths: the best of a family of dual-feasible functions.

    For each threshold t up to half the capacity, lengths over capacity - t count as a whole bin,
    lengths under t as nothing, the others as they are. Any bin holds at most one capacity of that.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, volume = np.concatenate(([0], np.cumsum(count))), np.concatenate(([0], np.cumsum(count * size)))
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    between = volume[capacity - t + 1] - volume[t]
    return int((whole + -(-between // capacity)).max())


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each document, add an end id, and cut those over `capacity` tokens; only the first piece may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = unit_ids(tokenizer), np.uint32(end_id).tobytes()
        for batch in text_slices(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.ids(text) + end
                stops = range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)
                at = 0
                for piece, stop in enumerate(stops):
                    rows.append((i, piece, at, stop - at, zlib.crc32(ids[4 * at : 4 * stop])))
                    at = stop
            of, *values = (np.array(x) for x in zip(*rows, strict=True))
            arrays = [batch.column("doc_id").take(pa.array(of)), *(pa.array(x, kind) for x, kind in zip(values, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _pack_partitions(pieces: DataFrame, partitions: int, round_no: int, capacity: int) -> DataFrame:
    """Deal pieces evenly over partitions and pack each; `final` marks those whose sequence need not change any more."""

    def pack(own: pa.Table) -> pa.Table:
        lengths = own.column("length").to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, weights=lengths).astype(np.int64)
        certified = len(used) == fewest_bins(lengths, capacity)
        final = (used[bins] == capacity) | (certified & (bins != used.argmin()))
        first = (round_no << 52) + (int(own.column("part")[0].as_py()) << 28)
        table = own.drop_columns(["part"])
        for name, x in (("sequence_id", pa.array(first + bins)), ("offset", pa.array(offsets)), ("final", pa.array(final))):
            table = table.append_column(name, x)
        return table

    base = pieces.drop("sequence_id", "offset", "final")
    dealt = base.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_no)), F.lit(partitions)).cast("int"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in base.schema) + ", sequence_id long, offset long, final boolean"
    return dealt.groupBy("part").applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any other columns).

    Every piece keeps its row. Full-length pieces are sequences of their own and are never moved.
    Rounds end when one partition holds all that is still open, or when exchanging saves nothing more.
    """
    whole = pieces.filter(F.col("length") == capacity).withColumns({"sequence_id": F.monotonically_increasing_id() + F.lit(1 << 60), "offset": F.lit(0).cast("long")})
    rest, done, round_no, last = pieces.filter(F.col("length") < capacity), [whole], 1, None
    n = rest.count()
    while n:
        partitions = max(1, -(-n // per_partition))
        packed = _pack_partitions(rest, partitions, round_no, capacity).checkpoint()
        open_rows, sequences = packed.filter(~F.col("final")).agg(F.count("*"), F.countDistinct("sequence_id")).first()
        stuck = last is not None and sequences >= last
        if partitions == 1 or not open_rows or stuck:
            done.append(packed.drop("final"))
            break
        done.append(packed.filter("final").drop("final"))
        rest, n, last, round_no = packed.filter(~F.col("final")), open_rows, sequences, round_no + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is one piece of one token, the end id. An empty table gives no rows.
    A repeated id is packed once per row.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, id_col=id_col, text_col=text_col).checkpoint(), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), byte_bpe_path())
