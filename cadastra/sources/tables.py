"""Reading the registry's tables (raw entity lines and lookups) from Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.storage import path_exists

# Hidden columns that keep the file order of raw lines.
SOURCE_FILE = "_arquivo_fonte"
LINE_INDEX = "_linha"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """A table is either `<root>/<name>.parquet` or a folder `<root>/<name>/`."""
    single = os.path.join(root, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the registry root."""
    return spark.read.parquet(table_path(spark, root, name))


def read_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Raw entity lines with their position in file order (file path, row index)."""
    return read_table(spark, root, entity).select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(LINE_INDEX),
    )


def line_order() -> Column:
    """Sortable position of a raw line: later lines compare greater."""
    return F.struct(F.col(SOURCE_FILE), F.col(LINE_INDEX))


def latest_snapshot(df: DataFrame, column: str = "snapshot") -> DataFrame:
    """Keep the rows of the largest snapshot present.

    The maximum is a scalar subquery, evaluated once at run time; on a table
    partitioned by snapshot it is answered from the folder listing.
    """
    top = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def snapshot_lines(df: DataFrame, snapshot: str | None) -> DataFrame:
    if snapshot is None:
        return latest_snapshot(df)
    return df.where(F.col("snapshot") == F.lit(snapshot))
