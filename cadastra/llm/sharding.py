"""Deal rows out to weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for every key; the row goes to the shard with the smallest one. A draw
depends on the key and the shard alone, so one more shard takes rows only into itself, and a shard
that goes away gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.session import stored

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key. Each shard's share of the keys is in proportion to its weight.

    The draws are exponential with the weight as rate, so the smallest is a shard's with a chance in
    proportion to its weight. A shard of weight 0 gets nothing. Null keys all go to one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    rates = F.array(*(F.lit(float(w)) for w in weights))

    def draw(shard: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(shard, key), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        rate = F.element_at(rates, shard + 1)
        return F.struct(F.when(rate > 0, -F.log(even) / rate).otherwise(F.lit(float("inf"))).alias("at"), shard.alias("shard"))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), draw))["shard"]


def with_slots(rows: DataFrame, order: Sequence[str], shard_col: str = "shard") -> DataFrame:
    """Add `slot`: each row's place in its shard, from 0 without gaps.

    Rows are numbered within the part of a shard that one input partition holds, and those parts are
    laid end to end. So no task sees a whole shard, however large it is or how often one key occurs.
    """
    parts = stored(rows.withColumn("_part", F.spark_partition_id()), "shards")
    counts = parts.groupBy(shard_col, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard_col, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*order))
    return parts.withColumn("_own", own).join(starts, [shard_col, "_part"]).withColumn("slot", F.col("_start") + F.col("_own") - 1).select(*rows.columns, "slot")


def shard_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and grown_shard.

    `size` is the text's UTF-8 bytes and 8 for the id. `grown_shard` is the shard with one more, of
    average weight. A null text counts as empty. Rows with a null id, or with the same id, share one
    shard, each with a slot of its own. An empty table gives no rows. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    more = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), more).alias("grown_shard"),
    )
    return with_slots(rows, ["doc_id", "text_crc32", "size"])


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key_col: str = "doc_id") -> None:
    """Write all rows and columns as Parquet, each shard in a folder `shard=<number>` of its own; `path` must be new."""
    docs.withColumn("shard", rendezvous_shard(F.col(key_col), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 equal shards, by document id."""
    placed = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
