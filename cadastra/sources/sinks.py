"""Writers for cleaned entities, the panel and exports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.storage import path_exists
from cadastra.specs import MAX_ROWS_PER_FILE, PANEL_ROW_GROUP_ROWS


class EmptyInputError(ValueError):
    """Raised when a job that must produce rows wrote none."""


def write_entity(df: DataFrame, root: str, entity: str, mode: str = "overwrite",
                 allow_empty: bool = False) -> tuple[str, int]:
    """Snappy Parquet under `<root>/<entity>/`, at most 500,000 rows per part.

    An empty result is a failure unless `allow_empty`, and then leaves what was
    written earlier as it is. The row count comes from the written files' footers.
    """
    path = os.path.join(root, entity)
    if not allow_empty and df.isEmpty():
        raise EmptyInputError(f"{entity}: the input has no rows")
    (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .parquet(path)
    )
    return path, written_rows(df.sparkSession, path)


def write_panel(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Zstd Parquet with column statistics and row groups of at most 100,000 rows."""
    (
        df.write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.block.row.count.limit", PANEL_ROW_GROUP_ROWS)
        .option("parquet.statistics.enabled", "true")
        .parquet(path)
    )
    return written_rows(df.sparkSession, path)


def written_rows(spark, path: str) -> int:
    """Rows of a written Parquet dataset, answered from the file footers."""
    return spark.read.parquet(path).count()


def export_csv(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> str:
    """Delimited text with a header line."""
    df.write.mode(mode).option("header", True).option("sep", sep).option("encoding", "UTF-8").csv(path)
    return path


# ------------------------------------------------------------------ versions

_VERSIONS = "nome string, caminho string, conteudo string, linhas bigint, gravado timestamp"


def new_version(root: str, name: str) -> str:
    """A folder for the next version of a table. Nobody reads it before `switch_version`."""
    return os.path.join(root, name, f"versao-{uuid.uuid4().hex[:12]}")


def switch_version(spark: SparkSession, root: str, name: str, path: str, content: str, rows: int) -> None:
    """Make a completely written version the current one. `content` says what it was made from.

    The switch adds one small file, so readers see either the earlier version or the new one. Earlier
    versions stay where they are.
    """
    row = spark.createDataFrame([(name, path, content, rows)], "nome string, caminho string, conteudo string, linhas bigint")
    row.withColumn("gravado", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(root, "_versoes", name))


def current_version(spark: SparkSession, root: str, name: str):
    """The row (caminho, conteudo, linhas, gravado) of a table's current version, or None."""
    noted = os.path.join(root, "_versoes", name)
    if not path_exists(spark, noted):
        return None
    return spark.read.schema(_VERSIONS).parquet(noted).orderBy(F.desc("gravado")).first()


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"{name}: no complete version under {root}")
    return spark.read.parquet(version["caminho"])
