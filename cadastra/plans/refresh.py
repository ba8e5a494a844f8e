"""Bring cleaned tables up to date archive by archive.

Every archive has an entry in a ledger: its size and time, what became of it, and where its cleaned
lines are. An archive is read again when its size or time has changed, or when no earlier run finished
it. So a broken archive that was repaired, and one that landed late, are picked up by the next run,
whatever their month. A month with a broken or empty archive is reported as open.

Cleaned lines go to a folder per run, `_arquivos/<entity>/execucao=<run>`, and count only once the
ledger names that run for their archive. Until then, and after a run that stopped midway, readers see
the earlier lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.operators.cleanse import clean_entity
from cadastra.session import stored, work_dir
from cadastra.sources import files
from cadastra.sources.storage import path_exists
from cadastra.sources.tables import read_table
from cadastra.specs import ENTITIES, LAYOUTS, MAX_ROWS_PER_FILE

LEDGER_SCHEMA = ("caminho string, entidade string, snapshot string, arquivo string, tamanho bigint, modificado timestamp, "
                 "estado string, erro string, execucao string, saida string, linhas bigint, atualizado timestamp")
_STATES = {"quebrado": "failed", "vazio": "empty", "processado": "completed"}


def read_ledger(spark: SparkSession, output_root: str) -> DataFrame:
    """All entries of earlier runs, oldest and newest; none before the first run."""
    path = f"{output_root}/_controle"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER_SCHEMA)


def current_entries(ledger: DataFrame) -> DataFrame:
    """The newest completed entry of each archive: the one whose lines count."""
    last = F.max_by(F.struct(*ledger.columns), F.struct("atualizado", "execucao")).alias("e")
    return ledger.where("estado = 'completed'").groupBy("caminho").agg(last).select("e.*")


def archive_lines(spark: SparkSession, output_root: str, entity: str, snapshot: str | None = None) -> DataFrame:
    """Cleaned lines of every finished archive of an entity, with `snapshot` and `arquivo`; of one month if it is given."""
    entries = current_entries(read_ledger(spark, output_root)).where(F.col("entidade") == entity)
    if snapshot is not None:
        entries = entries.where(F.col("snapshot") == snapshot)
    keys = ["execucao", "snapshot", "arquivo"]
    kept = ("snapshot", "arquivo")
    empty = spark.createDataFrame([], ", ".join(f"{f} string" for f in (*LAYOUTS[entity], *kept)))
    schema = clean_entity(empty, entity, keep=kept).withColumn("execucao", F.lit("")).schema
    path = f"{output_root}/_arquivos/{entity}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("execucao")
    return spark.read.schema(schema).parquet(path).join(entries.select(*keys), keys, "left_semi").drop("execucao")


def with_outcomes(archives: DataFrame) -> DataFrame:
    """Add `estado` and `mes_aberto` to archives (snapshot, valida, concluida, linhas).

    A month is open while any of its archives is broken or empty.
    """
    state = (F.when(~F.col("valida"), "quebrado").when(F.col("linhas") == 0, "vazio")
             .when(F.col("concluida"), "concluído").otherwise("processado"))
    fault = F.col("estado").isin("quebrado", "vazio")
    return archives.withColumn("estado", state).withColumn("mes_aberto", F.max(fault).over(Window.partitionBy("snapshot")))


def store_lines(lines: DataFrame, entity: str, output_root: str, run: str) -> None:
    """Clean the lines and write them to the run's folder, apart by month and archive."""
    (clean_entity(lines, entity, keep=("snapshot", "arquivo")).write.partitionBy("snapshot", "arquivo")
     .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(f"{output_root}/_arquivos/{entity}/execucao={run}"))


def note_outcomes(outcomes: DataFrame, output_root: str, run: str) -> None:
    """Append what became of each archive to the ledger, except what it says already. From then on the run's lines count."""
    spark = outcomes.sparkSession
    states = F.create_map(*(F.lit(x) for pair in _STATES.items() for x in pair))
    entries = outcomes.where(F.col("estado") != "concluído").select(
        "caminho", "entidade", "snapshot", "arquivo", "tamanho", "modificado", states[F.col("estado")].alias("estado"), "erro",
        F.lit(run).alias("execucao"),
        F.when(F.col("estado") == "processado", F.concat(F.lit("saida/_arquivos/"), "entidade", F.lit(f"/execucao={run}"))).alias("saida"),
        "linhas", F.current_timestamp().alias("atualizado"))
    known = read_ledger(spark, output_root).where("estado <> 'completed'").select("caminho", "tamanho", "modificado", "estado")
    entries = stored(entries.join(known, ["caminho", "tamanho", "modificado", "estado"], "left_anti"), "controle")
    if not entries.isEmpty():
        entries.select(*(c.split()[0] for c in LEDGER_SCHEMA.split(", "))).coalesce(1).write.mode("append").parquet(f"{output_root}/_controle")


def counted_lines(lines: dict[str, DataFrame]) -> DataFrame:
    """Lines per entity, month and archive."""
    parts = [df.groupBy("snapshot", "arquivo").agg(F.count("*").alias("linhas")).withColumn("entidade", F.lit(e)) for e, df in lines.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_archives(spark: SparkSession, listing: DataFrame, ledger: DataFrame, lines: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Clean and store the lines of every archive that no earlier run finished.

    `listing` and `ledger` are tables of files and of work done, `lines` the raw lines of each entity.
    Entries that earlier calls left under `output_root` count as well. Returns one row per archive:
    caminho, entidade, snapshot, estado, linhas and mes_aberto.
    """
    own, run = read_ledger(spark, output_root), uuid.uuid4().hex[:12]
    columns = ["arquivo", "tamanho", "modificado", "estado", "erro", "saida"]
    written = own.where("saida IS NOT NULL").select(F.concat("saida", F.lit("/_SUCCESS")).alias("caminho"), "tamanho", "modificado").distinct()
    pending = files.pending_files(listing.select("caminho", "tamanho", "modificado").unionByName(written),
                                  ledger.select(columns).unionByName(own.select(columns))).select("caminho", F.lit(False).alias("concluida"))
    archives = (
        files.select_inputs(listing, since="", entities=list(lines))
        .join(listing.select("caminho", "modificado"), "caminho")
        .join(files.audit_archives(listing).select("caminho", "valida"), "caminho", "left")
        .join(pending, "caminho", "left")
        .withColumn("arquivo", F.element_at(F.split("caminho", "/"), -1))
        .join(counted_lines(lines), ["entidade", "snapshot", "arquivo"], "left")
        .withColumns({"valida": F.coalesce("valida", F.lit(False)), "concluida": F.coalesce("concluida", F.lit(True))})
        .withColumn("linhas", F.when(F.col("valida"), F.coalesce("linhas", F.lit(0))).otherwise(0).cast("bigint"))
        .withColumn("erro", F.when(~F.col("valida"), "archive cannot be read"))
    )
    outcomes = stored(with_outcomes(archives), "arquivos")
    for entity in with_state(outcomes, "processado"):
        chosen = outcomes.where((F.col("entidade") == entity) & (F.col("estado") == "processado")).select("snapshot", "arquivo")
        store_lines(lines[entity].join(chosen, ["snapshot", "arquivo"], "left_semi"), entity, output_root, run)
    note_outcomes(outcomes, output_root, run)
    return outcomes.select("caminho", "entidade", "snapshot", "estado", "linhas", "mes_aberto")


def with_state(outcomes: DataFrame, *states: str) -> Iterable[str]:
    """The entities that have an archive in one of these states."""
    return [r[0] for r in outcomes.where(F.col("estado").isin(*states)).select("entidade").distinct().orderBy("entidade").collect()]


def refresh_by_archive(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Refresh from the tables under `root`: file listing, ledger and raw lines of every month."""
    return refresh_archives(spark, read_table(spark, root, "arquivos"), read_table(spark, root, "controle_processamento"),
                            {e: read_table(spark, root, e) for e in ENTITIES}, output_root or work_dir(spark, "saida"))


# ------------------------------------------------------------------ reference SQL


def _refresh_sql() -> str:
    from cadastra.plans.files import AUDIT_ARCHIVES_SQL, PENDING_FILES_SQL, SELECT_INPUTS_SQL
    every_month = SELECT_INPUTS_SQL.replace("snapshot = (SELECT max(snapshot) FROM l)", "true")
    lines = " UNION ALL ".join(f"SELECT '{e}' AS entidade, snapshot, arquivo FROM {e}" for e in ENTITIES)
    return f"""
WITH a AS ({every_month}), v AS ({AUDIT_ARCHIVES_SQL}), p AS ({PENDING_FILES_SQL}), l AS ({lines}),
o AS (SELECT a.caminho, a.entidade, a.snapshot,
        CASE WHEN NOT coalesce(v.valida, false) THEN 'quebrado' WHEN n.linhas IS NULL THEN 'vazio'
             WHEN p.caminho IS NULL THEN 'concluído' ELSE 'processado' END AS estado,
        CASE WHEN v.valida THEN coalesce(n.linhas, 0) ELSE 0 END AS linhas
      FROM a LEFT JOIN v ON a.caminho = v.caminho LEFT JOIN p ON a.caminho = p.caminho
      LEFT JOIN (SELECT entidade, snapshot, arquivo, count(*) AS linhas FROM l GROUP BY ALL) n
        ON n.entidade = a.entidade AND n.snapshot = a.snapshot AND n.arquivo = parse_filename(a.caminho))
SELECT caminho, entidade, snapshot, estado, linhas,
  max(estado IN ('quebrado', 'vazio')) OVER (PARTITION BY snapshot) AS mes_aberto FROM o
"""


REFRESH_BY_ARCHIVE_SQL = _refresh_sql()
