"""Landing archives: stage ZIP members on executors, then read them as headerless CSV.

ZIP is not splittable and a whole archive can exceed what one task should
hold, so archives are never loaded through the driver or as one binary value.
A table of archive paths is distributed over tasks; each task streams the
members of its archives, chunk by chunk, into a staging folder, and the CSV
reader then splits the staged members like any other text file. Landing and
staging folders may be on any storage that `storage.opened` reaches. A corrupt
archive is reported in the manifest, with none of its members, and does not
stop the others.
"""

from __future__ import annotations

import hashlib
import os
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.sources.storage import full_uri, opened
from cadastra.specs import FILE_COLUMNS, LAYOUTS

MANIFEST_SCHEMA = T.StructType([
    T.StructField("caminho", T.StringType()),
    T.StructField("arquivo", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("entidade", T.StringType()),
    T.StructField("recebido", T.TimestampType()),
    T.StructField("membro", T.StringType()),
    T.StructField("destino", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("erro", T.StringType()),
])

_CHUNK = 8 << 20
TASKS_PER_CORE = 8


def staged_name(archive: str, member_no: int) -> str:
    """A file name for one archive member: unique, and plain ASCII whatever the archive and member are called."""
    return f"{hashlib.sha256(archive.encode()).hexdigest()[:32]}-{member_no}.csv"


# What a damaged, encrypted or missing archive raises.
_BROKEN = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError)


def _stage_members(archive: str, folder: str, name: str) -> list[tuple[str, str, int]]:
    """Copy each member of an archive into `folder`; returns its name there, its file and its size."""
    (source, path), (target, base) = opened(archive), opened(folder)
    target.create_dir(base, recursive=True)
    staged = []
    with source.open_input_file(path) as raw, zipfile.ZipFile(raw) as zf:
        members = [m for m in zf.infolist() if not m.is_dir()]
        if not members:
            raise zipfile.BadZipFile("archive has no members")
        for i, m in enumerate(members):
            file, written = staged_name(name, i), 0
            with zf.open(m) as src, target.open_output_stream(f"{base}/{file}") as dst:
                while chunk := src.read(_CHUNK):
                    dst.write(chunk)
                    written += len(chunk)
            staged.append((m.filename, f"{folder}/{file}", written))
    return staged


def _stage_partition(landing_root: str, staging: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                base = (row.caminho, os.path.basename(row.caminho), row.snapshot, row.entidade, row.recebido)
                try:
                    members = _stage_members(f"{landing_root}/{row.caminho}", f"{staging}/{row.entidade}/{row.snapshot}", row.caminho)
                    out += [(*base, *m, None) for m in members]
                except _BROKEN as exc:
                    out.append((*base, None, None, 0, (str(exc) or type(exc).__name__)[:500]))
            yield pd.DataFrame(out, columns=[f.name for f in MANIFEST_SCHEMA.fields])
    return run


def stage_archives(spark: SparkSession, archives: DataFrame, landing_root: str, staging: str) -> DataFrame:
    """Extract every member of every selected archive into `staging`; returns the manifest.

    `archives` holds `caminho` (relative to `landing_root`), `snapshot`, `entidade`
    and `recebido` (landing time). A few archives have a task each, which keeps big ones
    apart; many small ones share tasks, as starting a task costs more than unpacking one of them.
    """
    n = max(1, min(archives.count(), TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    paths = archives.select("caminho", "snapshot", "entidade", "recebido").repartition(n)
    stage = _stage_partition(full_uri(spark, landing_root), full_uri(spark, staging))
    manifest = paths.mapInPandas(stage, MANIFEST_SCHEMA)
    path = os.path.join(staging, "_manifesto")
    manifest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_schema(entity: str) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in LAYOUTS[entity]])


# A token that never occurs in the files, so empty fields stay '' and only
# missing trailing fields of ragged lines become NULL.
_NO_NULL_TOKEN = "\u0000\u0001"


def read_raw(spark: SparkSession, paths: str | Sequence[str], entity: str, sep: str = ";",
             encoding: str = "UTF-8", multiline: bool = False) -> DataFrame:
    """Headerless, positional, all-string CSV with '"' quotes; extra fields are dropped.

    Lines keep their source file in `_arquivo_fonte`. `multiLine` stops the
    reader from splitting files, so it is off unless quoted fields span lines.
    """
    reader = (
        spark.read.schema(raw_schema(entity))
        .option("sep", sep)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .option("nullValue", _NO_NULL_TOKEN)
        .option("multiLine", multiline)
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return df.select("*", F.col("_metadata.file_path").alias("_arquivo_fonte"))


def read_staged(spark: SparkSession, manifest: DataFrame, staging: str, entity: str, sep: str = ";",
                encoding: str = "UTF-8") -> DataFrame:
    """Raw lines of one entity's staged members, with the file columns of their archive.

    Only the snapshots of the manifest are read. Lines find their archive by the
    staged file's name, which holds no character that a path would encode.
    """
    members = manifest.where((F.col("entidade") == entity) & F.col("destino").isNotNull())
    snapshots = [r["snapshot"] for r in members.select("snapshot").distinct().collect()]
    if not snapshots:
        raise ValueError(f"{entity}: no readable archive was staged")
    lines = read_raw(spark, [os.path.join(staging, entity, s) for s in sorted(snapshots)], entity, sep, encoding)
    members = members.select(F.substring_index("destino", "/", -1).alias("_destino"), *FILE_COLUMNS)
    joined = lines.join(members, F.substring_index("_arquivo_fonte", "/", -1) == members["_destino"])
    return joined.select(*LAYOUTS[entity], *FILE_COLUMNS)
