"""Jobs that clean the latest snapshot of each entity and write it.

Each job reads the raw-line table of a registry root folder, keeps the largest
snapshot, cleans it in one narrow stage and writes it as Parquet; the returned
DataFrame reads the written dataset back, so callers start from a short lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators.cleanse import clean_entity, private_companies, state_subset
from cadastra.session import work_dir
from cadastra.sources.sinks import write_entity
from cadastra.sources.tables import read_table, snapshot_lines


def cleaned(spark: SparkSession, root: str, entity: str, snapshot: str | None = None) -> DataFrame:
    """Lazily cleaned lines of one entity for a snapshot (default: the latest)."""
    return clean_entity(snapshot_lines(read_table(spark, root, entity), snapshot), entity)


def clean_and_write(spark: SparkSession, root: str, entity: str, out_root: str | None = None,
                    snapshot: str | None = None) -> DataFrame:
    out_root = out_root or work_dir(spark, "saida")
    path, _ = write_entity(cleaned(spark, root, entity, snapshot), out_root, entity)
    return spark.read.parquet(path)


def clean_empresa_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Company table of the latest snapshot, with the person id of individual entrepreneurs."""
    return clean_and_write(spark, root, "empresa", out_root)


def clean_estabelecimento_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """15-column establishment table of the latest snapshot, with full company id."""
    return clean_and_write(spark, root, "estabelecimento", out_root)


def clean_socio_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Partner table of the latest snapshot, ids reduced to digits."""
    return clean_and_write(spark, root, "socio", out_root)


def clean_simples_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Tax-regime table of the latest snapshot, options kept as published."""
    return clean_and_write(spark, root, "simples", out_root)


def write_private_companies(spark: SparkSession, root: str, out_root: str | None = None,
                            rule: str = "codes") -> DataFrame:
    """Companies of the private list written as their own dataset `<out>/empresa_privada/`.

    An empty subset is a valid result and is still written.
    """
    out_root = out_root or work_dir(spark, "saida")
    subset = private_companies(cleaned(spark, root, "empresa"), rule)
    path, _ = write_entity(subset, out_root, "empresa_privada", allow_empty=True)
    return spark.read.parquet(path)


def write_state_subsets(spark: SparkSession, root: str, out_root: str | None = None,
                        uf: str = "SP") -> DataFrame:
    """Establishments of one state, written under `<out>/estabelecimento/uf_<xx>/` beside the full table."""
    out_root = out_root or work_dir(spark, "saida")
    code = uf.strip().lower()
    est = cleaned(spark, root, "estabelecimento")
    path = os.path.join(out_root, "estabelecimento", f"uf_{code}")
    state_subset(est, uf).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ reference SQL
# Reference SQL (DuckDB dialect, over the raw tables registered as views) stating
# the same cleaning rules independently of the Spark code; tests compare the two.


def _strip_sql(expr: str) -> str:
    from cadastra.functions.text import WHITESPACE
    return f"trim({expr}, '{WHITESPACE}')"


def _prep(col: str) -> str:
    s = _strip_sql(f"trim({col}, '\"')")
    return f"(CASE WHEN {s} IN ('', 'NULL', 'null', '00000000') THEN NULL ELSE {s} END)"


def _int(expr: str, kind: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END)"


def _root(col: str = "cnpj_basico") -> str:
    s = _strip_sql(f"trim({col}, '\"')")
    return _int(s, "BIGINT")


def _upper_strip(expr: str) -> str:
    return f"upper({_strip_sql(expr)})"


def _pad(expr: str, n: int) -> str:
    return f"(CASE WHEN length({expr}) >= {n} THEN {expr} ELSE lpad({expr}, {n}, '0') END)"


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE snapshot = (SELECT max(snapshot) FROM {table}))"


_CAPITAL = "regexp_replace(regexp_replace({p}, '[^0-9.,]', '', 'g'), ',', '.')"
_PID = f"regexp_extract({_prep('razao_social')}, '[0-9]{{11}}')"

CLEAN_EMPRESA_SQL = f"""
SELECT
  {_root()} AS cnpj_basico,
  {_upper_strip("regexp_replace(" + _prep('razao_social') + ", '[0-9]{11}', '', 'g')")} AS razao_social,
  {_int(_prep('natureza_juridica'))} AS natureza_juridica,
  {_int(_prep('qualificacao_responsavel'))} AS qualificacao_responsavel,
  CASE WHEN regexp_full_match({_CAPITAL.format(p=_prep('capital_social'))}, '[0-9]*\\.?[0-9]*')
        AND regexp_matches({_CAPITAL.format(p=_prep('capital_social'))}, '[0-9]')
       THEN TRY_CAST({_CAPITAL.format(p=_prep('capital_social'))} AS DOUBLE) END AS capital_social,
  CASE WHEN {_int(_prep('porte_empresa'))} BETWEEN 1 AND 5 THEN {_int(_prep('porte_empresa'))} END AS porte_empresa,
  {_upper_strip(_prep('ente_federativo_responsavel'))} AS ente_federativo_responsavel,
  CASE WHEN {_PID} <> '' AND replace({_PID}, substr({_PID}, 1, 1), '') <> '' THEN {_PID} END AS cpf_extraido
FROM {_latest('empresa')}
"""

_EST_UF = f"upper({_prep('uf')})"
_EST_CEP_DIGITS = f"regexp_replace({_prep('cep')}, '[^0-9]', '', 'g')"
_EST_NAME = _upper_strip(_prep("nome_fantasia"))
_EST_STATUS = _int(_prep("situacao_cadastral"))
_EST_REASON = _int(_prep("motivo_situacao_cadastral"))
_STATES_SQL = ", ".join(f"'{s}'" for s in (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"))

CLEAN_ESTABELECIMENTO_SQL = f"""
WITH c AS (
SELECT
  {_root()} AS cnpj_basico,
  CASE WHEN {_int(_prep('matriz_filial'))} IN (1, 2) THEN {_int(_prep('matriz_filial'))} END AS matriz_filial,
  CASE WHEN NOT regexp_full_match({_EST_NAME}, '[0-9 ]*') AND length({_EST_NAME}) >= 3 THEN {_EST_NAME} END
    AS nome_fantasia,
  CASE WHEN {_EST_STATUS} BETWEEN 1 AND 99 THEN {_EST_STATUS} END AS codigo_situacao,
  {_prep('data_situacao_cadastral')} AS data_situacao_cadastral,
  {_EST_REASON} AS codigo_motivo,
  upper({_prep('nome_cidade_exterior')}) AS nome_cidade_exterior,
  {_prep('data_inicio_atividade')} AS data_inicio_atividades,
  {_int(_prep('cnae_fiscal_principal'))} AS codigo_cnae,
  {_prep('cnae_fiscal_secundaria')} AS cnae_secundaria,
  CASE WHEN {_EST_CEP_DIGITS} <> '' AND {_pad(_EST_CEP_DIGITS, 8)} NOT IN ('00000000', '99999999')
       THEN {_pad(_EST_CEP_DIGITS, 8)} END AS cep,
  CASE WHEN {_EST_UF} IN ({_STATES_SQL}) THEN {_EST_UF} END AS uf,
  {_int(_prep('municipio'))} AS codigo_municipio,
  {_pad("CAST(" + _root() + " AS VARCHAR)", 8)}
    || {_pad("regexp_replace(" + _prep('cnpj_ordem') + ", '[^0-9]', '', 'g')", 4)}
    || {_pad("regexp_replace(" + _prep('cnpj_dv') + ", '[^0-9]', '', 'g')", 2)} AS cnpj_completo
FROM {_latest('estabelecimento')})
SELECT *, CASE WHEN codigo_situacao = 2 AND codigo_motivo = 0 THEN 1
               WHEN codigo_situacao = 8 AND codigo_motivo = 1 THEN 2
               WHEN codigo_situacao = 8 AND codigo_motivo IS NOT NULL THEN 3 ELSE 0 END AS tipo_situacao_cadastral
FROM c
"""

_REP = f"regexp_replace({_prep('representante_legal')}, '[^0-9]', '', 'g')"
_PARTNER_ID = f"regexp_replace({_prep('cnpj_cpf_socio')}, '[^0-9]', '', 'g')"


def _qual(col: str) -> str:
    q = _int(_prep(col), "BIGINT")
    return f"CASE WHEN {q} NOT IN (0, 99) THEN {q} END"


CLEAN_SOCIO_SQL = f"""
SELECT
  {_root()} AS cnpj_basico,
  {_int(_prep('identificador_socio'), 'BIGINT')} AS identificador_socio,
  {_upper_strip(_prep('nome_socio'))} AS nome_socio,
  CASE WHEN {_PARTNER_ID} <> '' THEN {_PARTNER_ID} END AS cnpj_cpf_socio,
  {_qual('qualificacao_socio')} AS qualificacao_socio,
  {_prep('data_entrada_sociedade')} AS data_entrada_sociedade,
  {_prep('pais')} AS pais,
  CASE WHEN length({_REP}) = 11 AND NOT regexp_full_match({_REP}, '0+') THEN {_REP} END AS representante_legal,
  {_upper_strip(_prep('nome_representante'))} AS nome_representante,
  {_qual('qualificacao_representante_legal')} AS qualificacao_representante_legal,
  {_prep('faixa_etaria')} AS faixa_etaria
FROM {_latest('socio')}
"""

CLEAN_SIMPLES_SQL = f"""
SELECT
  {_root()} AS cnpj_basico,
  {_prep('opcao_simples')} AS opcao_simples,
  {_prep('data_opcao_simples')} AS data_opcao_simples,
  {_prep('data_exclusao_simples')} AS data_exclusao_simples,
  {_prep('opcao_mei')} AS opcao_mei,
  {_prep('data_opcao_mei')} AS data_opcao_mei,
  {_prep('data_exclusao_mei')} AS data_exclusao_mei
FROM {_latest('simples')}
"""

WRITE_PRIVATE_COMPANIES_SQL = f"""
SELECT * FROM ({CLEAN_EMPRESA_SQL}) WHERE natureza_juridica IN (201, 206, 213, 214, 224, 228, 230, 231, 267)
"""

WRITE_STATE_SUBSETS_SQL = f"""
SELECT * FROM ({CLEAN_ESTABELECIMENTO_SQL}) WHERE uf = 'SP'
"""
