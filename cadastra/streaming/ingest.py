"""Structured Streaming ingestion: clean raw lines as archives land.

The landing folder receives one file (or folder of parts) per archive; the file
source picks files up oldest first, and `availableNow` processes what has landed
and stops. An archive that lands alone is a micro-batch of its own. Archives that
wait together are read together, up to `BYTES_PER_BATCH`: a batch has a fixed
cost, so that a backlog of many small archives would take as long as they are many. The
checkpoint records which files were committed, so a stopped and restarted query
neither loses nor repeats a line: the Parquet file sink commits each batch
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadastra.operators.cleanse import clean_entity, clean_estabelecimento
from cadastra.specs import LAYOUTS

BYTES_PER_BATCH = 4 << 30

FILE_FIELDS = [
    T.StructField("arquivo", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("recebido", T.TimestampType()),
]


def line_schema(entity: str) -> T.StructType:
    """Schema of landed raw lines: the entity layout (strings) plus the file columns."""
    return T.StructType([T.StructField(f, T.StringType()) for f in LAYOUTS[entity]] + FILE_FIELDS)


def line_stream(spark: SparkSession, landing: str, entity: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines read as a stream from Parquet files landing under `landing`, oldest first.

    A batch takes `files_per_batch` files, or if that is None as many as wait, up to `BYTES_PER_BATCH`.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(line_schema(entity))
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")  # a late archive may carry an old date
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_clean(spark: SparkSession, landing: str, entity: str, out: str, checkpoint: str,
                 snapshot: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean one snapshot's lines of `entity` as they land and append them to a Parquet sink.

    Lines of other snapshots, including late arrivals, are ignored.
    """
    lines = line_stream(spark, landing, entity, files_per_batch).where(F.col("snapshot") == F.lit(snapshot))
    writer = (
        clean_entity(lines, entity).writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        return run_to_end(writer.trigger(availableNow=True).start())
    return writer.start()


def stream_status_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Running establishment counts per (snapshot, status), each line under its own snapshot.

    The counts live in the checkpointed aggregation state; after every batch the
    complete table (one row per snapshot and status, a few hundred rows at most)
    replaces the previous one at `out`, so a restart resumes from the state and
    rewrites the same result.
    """
    lines = line_stream(spark, landing, "estabelecimento", files_per_batch)
    counts = clean_estabelecimento(lines, keep=("snapshot",)).groupBy("snapshot", "codigo_situacao").agg(
        F.count(F.lit(1)).alias("linhas"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return run_to_end(query)
