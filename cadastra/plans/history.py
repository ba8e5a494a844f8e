"""Jobs over every snapshot: ingestion reconciliation, duplicates, changes, current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import history
from cadastra.operators.cleanse import clean_estabelecimento
from cadastra.session import work_dir
from cadastra.sources.sinks import current_version, new_version, read_current, switch_version, written_rows
from cadastra.sources.tables import LINE_INDEX, SOURCE_FILE, latest_snapshot, read_lines, read_table
from cadastra.specs import ENTITIES


def lines_per_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines read per entity, snapshot and archive, with ragged-line counts."""
    return history.lines_per_archive({e: read_table(spark, root, e) for e in ENTITIES})


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the latest snapshot, exact repeats told apart from conflicting versions."""
    parts = [history.duplicate_key_report(latest_snapshot(read_table(spark, root, e)), e)
             for e in ("empresa", "estabelecimento", "simples")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _snapshots(df: DataFrame) -> list[str]:
    """Snapshot months present, ascending (one value per month: folder metadata, not data)."""
    return [r[0] for r in df.select("snapshot").distinct().orderBy("snapshot").collect()]


def cleaned_with_position(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned establishments of every snapshot, keeping snapshot and line position."""
    lines = read_lines(spark, root, "estabelecimento")
    return clean_estabelecimento(lines, keep=("snapshot", SOURCE_FILE, LINE_INDEX))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed and changed between the two latest establishment snapshots."""
    est = cleaned_with_position(spark, root)
    months = _snapshots(est)
    if len(months) < 2:
        raise ValueError("need at least two snapshots")
    return history.snapshot_changes(est, months[-2], months[-1])


def upsert_current_establishments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge every snapshot into the persistent table `estabelecimento_atual` under `out_root`.

    The merge writes a new version and switches to it once it is complete, so a failed run leaves the
    earlier one in place. Merging a snapshot again gives the same rows. `sinks.read_current` reads the table.
    """
    out_root, name = out_root or work_dir(spark, "saida"), "estabelecimento_atual"
    stored = current_version(spark, out_root, name)
    before = spark.read.parquet(stored["caminho"]) if stored else None
    path = new_version(out_root, name)
    history.merge_snapshots(before, cleaned_with_position(spark, root)).write.parquet(path)
    switch_version(spark, out_root, name, path, root, written_rows(spark, path))
    return read_current(spark, out_root, name)


def establishment_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment's registration status over all snapshots, one row per unbroken period."""
    return history.status_periods(clean_estabelecimento(read_table(spark, root, "estabelecimento"), keep=("snapshot",)))


# ------------------------------------------------------------------ reference SQL


def _every_snapshot_sql(lines: str = "estabelecimento", keep: str = "snapshot") -> str:
    from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL
    latest = "(SELECT * FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento))"
    return CLEAN_ESTABELECIMENTO_SQL.replace(latest, lines).replace("SELECT\n  ", f"SELECT\n  {keep},\n  ", 1)


LINES_PER_ARCHIVE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entidade, snapshot, arquivo, count(*) AS linhas,
  count(*) FILTER (WHERE {last} IS NULL) AS linhas_incompletas, min(recebido) AS primeiro_recebido
FROM {e} GROUP BY snapshot, arquivo""" for e, last in (
        ("empresa", "ente_federativo_responsavel"), ("estabelecimento", "data_situacao_especial"),
        ("socio", "faixa_etaria"), ("simples", "data_exclusao_mei")))


def _dup_sql(entity: str, key: str) -> str:
    from cadastra.specs import LAYOUTS
    row = "row(" + ", ".join(LAYOUTS[entity]) + ")"
    return f"""SELECT '{entity}' AS entidade, {key} AS chave, count(*) AS linhas, count(DISTINCT {row}) AS versoes,
  count(DISTINCT {row}) > 1 AS conflito
FROM {entity} WHERE snapshot = (SELECT max(snapshot) FROM {entity}) GROUP BY {key} HAVING count(*) > 1"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join([
    _dup_sql("empresa", "cnpj_basico"),
    _dup_sql("estabelecimento", "cnpj_basico || cnpj_ordem || cnpj_dv"),
    _dup_sql("simples", "cnpj_basico"),
])

# The last line, in file order, of each key in each snapshot.
_LAST_LINES_SQL = f"""SELECT * FROM ({_every_snapshot_sql(
    "(SELECT *, row_number() OVER () AS linha FROM estabelecimento)", "snapshot, linha")}) WHERE cnpj_completo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj_completo, snapshot ORDER BY linha DESC) = 1"""

UPSERT_CURRENT_ESTABLISHMENTS_SQL = f"""
SELECT cnpj_completo, codigo_situacao, codigo_motivo, cep, uf, snapshot AS ultimo_snapshot FROM ({_LAST_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY cnpj_completo ORDER BY snapshot DESC) = 1
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH m AS (SELECT DISTINCT snapshot FROM estabelecimento ORDER BY snapshot DESC LIMIT 2),
l AS ({_LAST_LINES_SQL}),
o AS (SELECT * FROM l WHERE snapshot = (SELECT min(snapshot) FROM m)),
n AS (SELECT * FROM l WHERE snapshot = (SELECT max(snapshot) FROM m))
SELECT coalesce(o.cnpj_completo, n.cnpj_completo) AS cnpj_completo,
  CASE WHEN o.cnpj_completo IS NULL THEN 'novo' WHEN n.cnpj_completo IS NULL THEN 'removido' ELSE 'alterado' END AS mudanca,
  o.codigo_situacao AS situacao_antes, n.codigo_situacao AS situacao_depois, o.cep AS cep_antes, n.cep AS cep_depois
FROM o FULL JOIN n ON o.cnpj_completo = n.cnpj_completo
WHERE o.cnpj_completo IS NULL OR n.cnpj_completo IS NULL
   OR o.codigo_situacao IS DISTINCT FROM n.codigo_situacao OR o.cep IS DISTINCT FROM n.cep
"""

ESTABLISHMENT_STATUS_HISTORY_SQL = f"""
WITH m AS (SELECT cnpj_completo, snapshot, codigo_situacao FROM ({_every_snapshot_sql()}) WHERE cnpj_completo IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY cnpj_completo, snapshot
             ORDER BY data_situacao_cadastral DESC NULLS LAST, codigo_situacao DESC NULLS LAST) = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR codigo_situacao IS DISTINCT FROM lag(codigo_situacao) OVER w THEN 1 ELSE 0 END AS novo
      FROM m WINDOW w AS (PARTITION BY cnpj_completo ORDER BY snapshot)),
p AS (SELECT *, sum(novo) OVER (PARTITION BY cnpj_completo ORDER BY snapshot) AS periodo FROM c)
SELECT cnpj_completo, any_value(codigo_situacao) AS codigo_situacao, min(snapshot) AS desde, max(snapshot) AS ate,
       periodo = max(periodo) OVER (PARTITION BY cnpj_completo) AS atual
FROM p GROUP BY cnpj_completo, periodo
"""
