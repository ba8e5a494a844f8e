"""Prepare a text corpus for training: five stages, each over all documents that the one before it kept.

Every stage takes (spark, docs, tables_dir). Its result is written as Parquet and read again as the
next stage's documents. All but the last return the columns of `documents`.

A null text counts as empty in every stage and stays null until the last. Rows with a null id or
source are treated like any other, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.decontaminate import benchmark_matches
from cadastra.llm.near_copies import near_copy_classes
from cadastra.llm.packing import pack_documents
from cadastra.llm.private_data import mask_documents
from cadastra.llm.quality import held_out, keep_good_documents, train_quality
from cadastra.llm.tokens import byte_bpe_path
from cadastra.session import stored, work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects. Repeated rows stay or go together; without labels all stay."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return keep_good_documents(docs, train_quality(labels.select("doc_id", F.col("quality").alias("label")), docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id.

    Rows without an id get one below all others, each its own. Rows that share an id stay or go together.
    """
    rows = stored(docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), -F.monotonically_increasing_id() - (1 << 60))), "copies")
    firsts = near_copy_classes(rows, id_col="_key").filter("doc_id = class_id").select(F.col("doc_id").alias("_key"))
    return rows.join(firsts, "_key", "left_semi").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item. Rows that share an id go together; those with a null id stay."""
    found = benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts, in every row on its own."""
    return mask_documents(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens. A repeated row is packed each time."""
    return pack_documents(docs, byte_bpe_path())


STAGES = [
    ("quality", keep_quality),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark_documents),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; intermediate tables go to the session's shared folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
