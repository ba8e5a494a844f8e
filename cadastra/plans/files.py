"""File-level jobs over the landing and output listing (`arquivos`) and the
processing ledger (`controle_processamento`), and catalog publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources import files
from cadastra.sources.tables import read_table
from cadastra.specs import ENTITIES, LOOKUP_TABLES

log = logging.getLogger(__name__)


def audit_archives(spark: SparkSession, root: str) -> DataFrame:
    return files.audit_archives(read_table(spark, root, "arquivos"))


def probe_files(spark: SparkSession, root: str) -> DataFrame:
    return files.probe_files(read_table(spark, root, "arquivos"))


def select_inputs(spark: SparkSession, root: str, snapshot: str | None = None, since: str | None = None,
                  entities=ENTITIES) -> DataFrame:
    return files.select_inputs(read_table(spark, root, "arquivos"), snapshot, since, entities)


def audit_outputs(spark: SparkSession, root: str, entities=ENTITIES) -> DataFrame:
    return files.audit_outputs(spark, read_table(spark, root, "arquivos"), entities)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return files.pending_files(read_table(spark, root, "arquivos"), read_table(spark, root, "controle_processamento"))


def catalog_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Tables the catalog would publish from the output listing, with their readable files."""
    return files.catalog_candidates(read_table(spark, root, "arquivos"))


def publish_tables(spark: SparkSession, tables: dict[str, str], database: str = "cadastro") -> DataFrame:
    """Create or replace one external Parquet table per name; a failure does not stop the rest.

    Unreadable parts are skipped by the reader (`ignoreCorruptFiles`), so a
    truncated file never hides the rest of a table. A new table is made in full under
    a name of its own before it takes the place of the earlier one, which stays if that
    fails. Returns one status row per table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    status = []
    for name, path in sorted(tables.items()):
        full, new = f"{database}.{name}", f"{database}.{name}__novo"
        try:
            spark.read.parquet(path)  # createTable alone accepts a missing folder
            spark.sql(f"DROP TABLE IF EXISTS {new}")  # left by a stopped run
            spark.catalog.createTable(new, path=path, source="parquet", ignoreCorruptFiles="true")
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            spark.sql(f"ALTER TABLE {new} RENAME TO {full}")
            status.append((name, path, True, None))
        except Exception as exc:  # keep publishing the other tables
            log.warning("table %s not published: %s", full, exc)
            status.append((name, path, False, str(exc)[:500]))
    return spark.createDataFrame(status, "tabela string, caminho string, publicada boolean, erro string")


def publish_catalog(spark: SparkSession, root: str, output_root: str | None = None,
                    database: str = "cadastro") -> DataFrame:
    """Publish every dataset and lookup of the output listing that has a readable file.

    The listing names files under `saida/`; `output_root` is that folder's place. `publicada` tells whether the
    catalog table was made. Without `output_root` nothing is made, and it tells which tables would be.
    """
    listed = catalog_candidates(spark, root).select("tabela", F.col("arquivos_validos").cast("bigint"), "publicada")
    if output_root is None:
        return listed
    lookups = {name: f"{output_root}/base/{name}.parquet" for name in LOOKUP_TABLES}
    names = [r["tabela"] for r in listed.where("publicada").select("tabela").collect()]
    made = publish_tables(spark, {n: lookups.get(n, f"{output_root}/{n}") for n in names}, database)
    return listed.drop("publicada").join(made.select("tabela", "publicada"), "tabela", "left") \
        .select("tabela", "arquivos_validos", F.coalesce("publicada", F.lit(False)).alias("publicada"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the listing jobs over `arquivos` and `controle_processamento`.

AUDIT_ARCHIVES_SQL = """
SELECT caminho, tamanho, CAST(coalesce(len(membros), 0) AS INTEGER) AS membros_n,
  coalesce(tamanho >= 1024 AND membros IS NOT NULL AND len(membros) > 0 AND inicio IS NOT NULL, false) AS valida,
  CASE WHEN coalesce(tamanho >= 1024 AND membros IS NOT NULL AND len(membros) > 0 AND inicio IS NOT NULL, false)
       THEN CAST(list_sum(list_transform(membros, lambda m: coalesce(m.tamanho, 0))) AS DOUBLE) * 1.1 END
         AS tamanho_extraido
FROM arquivos WHERE lower(caminho) LIKE '%.zip'
"""

SELECT_INPUTS_SQL = """
WITH l AS (
  SELECT caminho, regexp_extract(caminho, '^landing/([0-9]{4}-[0-9]{2})/([^/]+)$', 1) AS snapshot,
         lower(regexp_extract(caminho, '^landing/([0-9]{4}-[0-9]{2})/([^/]+)$', 2)) AS nome, tamanho
  FROM arquivos WHERE regexp_full_match(caminho, 'landing/[0-9]{4}-[0-9]{2}/[^/]+'))
SELECT caminho, snapshot,
  CASE WHEN starts_with(nome, 'empresas') THEN 'empresa' WHEN starts_with(nome, 'estabelecimentos')
       THEN 'estabelecimento' WHEN starts_with(nome, 'socios') THEN 'socio'
       WHEN starts_with(nome, 'simples') THEN 'simples' END AS entidade, tamanho
FROM l WHERE snapshot = (SELECT max(snapshot) FROM l)
  AND (starts_with(nome, 'empresas') OR starts_with(nome, 'estabelecimentos') OR starts_with(nome, 'socios')
       OR starts_with(nome, 'simples'))
"""

_VALID_PART = "coalesce(tamanho >= 1024 AND right(hex(fim), 8) = '50415231', false)"

AUDIT_OUTPUTS_SQL = f"""
WITH p AS (SELECT regexp_extract(caminho, '^saida/([^/]+)/', 1) AS entidade, {_VALID_PART} AS ok, tamanho
           FROM arquivos WHERE regexp_full_match(caminho, 'saida/[^/]+/.+\\.parquet')),
e AS (SELECT unnest(['empresa', 'estabelecimento', 'socio', 'simples']) AS entidade)
SELECT e.entidade, count(*) FILTER (WHERE p.ok) AS partes_validas,
       count(*) FILTER (WHERE NOT p.ok) AS partes_invalidas,
       CAST(coalesce(sum(p.tamanho) FILTER (WHERE p.ok), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE p.ok) > 0 AS completa
FROM e LEFT JOIN p ON e.entidade = p.entidade GROUP BY e.entidade
"""

PUBLISH_CATALOG_SQL = f"""
WITH f AS (SELECT CASE WHEN regexp_full_match(caminho, 'saida/base/[^/]+\\.parquet')
                       THEN regexp_extract(caminho, '^saida/base/([^/]+)\\.parquet$', 1)
                       ELSE regexp_extract(caminho, '^saida/([^/]+)/', 1) END AS tabela, {_VALID_PART} AS ok
           FROM arquivos WHERE regexp_full_match(caminho, 'saida/.+\\.parquet'))
SELECT tabela, count(*) FILTER (WHERE ok) AS arquivos_validos, count(*) FILTER (WHERE ok) > 0 AS publicada
FROM f WHERE tabela <> '' AND tabela <> 'base' GROUP BY tabela
"""

PENDING_FILES_SQL = """
WITH l AS (SELECT caminho, tamanho, modificado, regexp_extract(caminho, '([^/]+)$', 1) AS nome
           FROM arquivos WHERE starts_with(caminho, 'landing/')),
done AS (SELECT DISTINCT c.arquivo, c.tamanho, c.modificado FROM controle_processamento c
         WHERE c.estado = 'completed' AND c.erro IS NULL AND c.saida IS NOT NULL
           AND EXISTS (SELECT 1 FROM arquivos a WHERE starts_with(a.caminho, rtrim(c.saida, '/') || '/')))
SELECT caminho, tamanho, modificado FROM l
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.arquivo = l.nome AND d.tamanho = l.tamanho
                  AND d.modificado = l.modificado)
"""
