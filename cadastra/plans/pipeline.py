"""The monthly refresh: landing archives -> cleaned entities -> output gate -> panel -> catalog.

Archives of every month are processed one by one (see `plans.refresh`): new, repaired and late ones
are read, finished ones are not, broken ones are reported. The tables of one month are then made from
all its finished archives, each as a new version that takes the earlier one's place only once it is
complete. A version notes which archives it was made from, so a rerun repeats nothing, and a stopped
run goes on where it ended.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.operators.cleanse import private_companies
from cadastra.operators.panel import build_panel
from cadastra.plans import refresh
from cadastra.plans.files import publish_tables
from cadastra.session import stored
from cadastra.sources import files
from cadastra.sources.archives import read_staged, stage_archives
from cadastra.sources.sinks import current_version, new_version, read_current, switch_version, write_entity, write_panel
from cadastra.sources.storage import full_uri, opened, path_exists
from cadastra.specs import ENTITIES, LOOKUP_TABLES

_TAIL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("fim", T.BinaryType())])


def _tails(batches):
    for pdf in batches:
        tails = []
        for p in pdf["path"]:
            try:
                system, path = opened(p)
                with system.open_input_file(path) as fh:
                    fh.seek(max(0, fh.size() - 8))
                    tails.append(fh.read(8))
            except OSError:
                tails.append(None)
        yield pd.DataFrame({"path": pdf["path"], "fim": tails})


def list_files(spark: SparkSession, root: str, prefix: str, tails: bool = True) -> DataFrame:
    """Listing of every file under `root` (`caminho` = `prefix/<relative path>`), with its last 8 bytes.

    File contents are not loaded: the binary-file source lists paths, sizes and
    times, and each task reads only the 8-byte tail of its files.
    """
    base = full_uri(spark, root).rstrip("/") + "/"
    found = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", F.col("length").alias("tamanho"), F.col("modificationTime").alias("modificado"))
    )
    columns = [F.concat(F.lit(prefix + "/"), F.substring("path", len(base) + 1, 1 << 20)).alias("caminho"), "tamanho", "modificado"]
    if not tails:
        return found.select(*columns)
    return found.join(found.select("path").mapInPandas(_tails, _TAIL_SCHEMA), "path").select(*columns, "fim")


def land_lines(spark: SparkSession, landing_root: str, output_root: str, snapshot: str | None, force: bool) -> tuple[DataFrame, str]:
    """Read every archive that no earlier run finished, of all months or of one; returns what became of each, and the latest month."""
    listing = list_files(spark, landing_root, "landing", tails=False)
    landed = files.select_inputs(listing, snapshot=snapshot, since=None if snapshot else "").join(listing.select("caminho", "modificado"), "caminho")
    latest = landed.agg(F.max("snapshot")).first()[0]
    if latest is None:
        raise ValueError(f"no archives under {landing_root}")
    done = refresh.current_entries(refresh.read_ledger(spark, output_root)).select("caminho", "tamanho", "modificado", "linhas", F.lit(not force).alias("concluida"))
    archives = stored(landed.join(done, ["caminho", "tamanho", "modificado"], "left").withColumns({
        "concluida": F.coalesce("concluida", F.lit(False)), "arquivo": F.element_at(F.split("caminho", "/"), -1)}), "arquivos")

    run = uuid.uuid4().hex[:12]
    staging = os.path.join(output_root, "_staging", run)
    pending = archives.where(~F.col("concluida")).select(
        F.regexp_replace("caminho", "^landing/", "").alias("caminho"), "snapshot", "entidade", F.col("modificado").alias("recebido"))
    manifest = stage_archives(spark, pending, landing_root, staging)
    found = []
    for entity in [r[0] for r in manifest.where("destino IS NOT NULL").select("entidade").distinct().collect()]:
        refresh.store_lines(read_staged(spark, manifest, staging, entity), entity, output_root, run)
        written = spark.read.schema("snapshot string, arquivo string").parquet(f"{output_root}/_arquivos/{entity}/execucao={run}")
        found.append((entity, written))
    counts = refresh.counted_lines(dict(found)) if found else spark.createDataFrame([], "snapshot string, arquivo string, linhas bigint, entidade string")
    errors = manifest.groupBy(F.concat(F.lit("landing/"), "caminho").alias("caminho")).agg(F.max("erro").alias("erro"))
    read = archives.join(errors, "caminho", "left").join(counts.withColumnRenamed("linhas", "lidas"), ["entidade", "snapshot", "arquivo"], "left")
    outcomes = stored(refresh.with_outcomes(read.withColumns({
        "valida": F.col("erro").isNull(),
        "linhas": F.when(F.col("concluida"), F.col("linhas")).when(F.col("erro").isNull(), F.coalesce("lidas", F.lit(0))).otherwise(0).cast("bigint"),
    })), "arquivos")
    refresh.note_outcomes(outcomes, output_root, run)
    return outcomes, latest


def month_content(spark: SparkSession, output_root: str, entity: str, snapshot: str) -> str | None:
    """What a month's table of an entity is made of: a digest of its finished archives; None if there is none."""
    entries = refresh.current_entries(refresh.read_ledger(spark, output_root)).where((F.col("entidade") == entity) & (F.col("snapshot") == snapshot))
    names = F.array_join(F.array_sort(F.collect_list(F.concat_ws("/", "execucao", "caminho"))), "|")
    return entries.agg(F.when(F.count("*") > 0, F.sha2(F.concat(F.lit(f"{snapshot}|"), names), 256))).first()[0]


def run_monthly_refresh(spark: SparkSession, landing_root: str, output_root: str, lookups_root: str,
                        snapshot: str | None = None, force: bool = False, database: str = "cadastro") -> DataFrame:
    """Process what has landed, then build and publish the tables of one month, by default the latest.

    Returns one status row per stage, one per broken or empty archive (`etapa` is its path), and
    whether the month is complete. `sinks.read_current` reads the tables.
    """
    outcomes, month = land_lines(spark, landing_root, output_root, snapshot, force)
    faults = outcomes.where(F.col("estado").isin("quebrado", "vazio")).orderBy("caminho").select("caminho", "estado", "linhas")
    status: list[tuple[str, str, int | None]] = [tuple(r) for r in faults.toLocalIterator()]
    is_open = outcomes.where(F.col("mes_aberto") & (F.col("snapshot") == month)).count() > 0
    status.append((f"mes {month}", "aberto" if is_open else "completo", None))

    def held(name: str, content: str) -> bool:
        version = current_version(spark, output_root, name)
        return version is not None and version["conteudo"] == content and not force

    def publish(name: str, content: str, df: DataFrame, allow_empty: bool = False) -> None:
        path = new_version(output_root, name)
        _, rows = write_entity(df, os.path.dirname(path), os.path.basename(path), allow_empty=allow_empty)
        switch_version(spark, output_root, name, path, content, rows)
        status.append((name, "limpa", rows))

    contents = {e: month_content(spark, output_root, e, month) for e in ENTITIES}
    if missing := [e for e, content in contents.items() if content is None]:
        raise RuntimeError(f"{month}: outputs incomplete, not publishing: {missing}")
    for entity, content in contents.items():
        if held(entity, content):
            status.append((entity, "ja_concluida", None))
        else:
            publish(entity, content, refresh.archive_lines(spark, output_root, entity, month).drop("snapshot", "arquivo"))
    if not held("empresa_privada", contents["empresa"]):
        publish("empresa_privada", contents["empresa"], private_companies(read_current(spark, output_root, "empresa")), allow_empty=True)

    gate = files.audit_outputs(spark, list_files(spark, output_root, "saida"), ENTITIES)
    incomplete = [r["entidade"] for r in gate.where(~F.col("completa")).collect()]
    if incomplete:
        raise RuntimeError(f"outputs incomplete, not publishing: {incomplete}")
    status.append(("verificacao", "ok", None))

    lookups = {t: spark.read.parquet(os.path.join(lookups_root, f"{t}.parquet")) for t in LOOKUP_TABLES
               if path_exists(spark, os.path.join(lookups_root, f"{t}.parquet"))}
    content = "|".join(contents[e] for e in ("estabelecimento", "simples", "empresa"))
    if held("painel", content):
        status.append(("painel", "ja_concluida", None))
    else:
        panel = build_panel(
            *(read_current(spark, output_root, e) for e in ("estabelecimento", "simples", "empresa")),
            lookups.get("motivo"), lookups.get("natureza_juridica"), lookups.get("municipio"),
        )
        path = new_version(output_root, "painel")
        rows = write_panel(panel, path)
        switch_version(spark, output_root, "painel", path, content, rows)
        status.append(("painel", "construido", rows))

    tables = {t: current_version(spark, output_root, t)["caminho"] for t in (*ENTITIES, "empresa_privada", "painel")}
    tables.update({t: os.path.join(lookups_root, f"{t}.parquet") for t in lookups})
    published = publish_tables(spark, tables, database)
    n_ok = published.where("publicada").count()
    status.append(("catalogo", "publicado", n_ok))
    return spark.createDataFrame(status, "etapa string, status string, linhas bigint")
