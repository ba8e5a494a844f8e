"""Panel jobs: build, filter, export, and the reports computed over the panel."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import prep_field
from cadastra.operators import panel as panel_ops
from cadastra.operators import reports
from cadastra.operators.cleanse import clean_estabelecimento
from cadastra.plans.entities import cleaned
from cadastra.session import work_dir
from cadastra.sources.sinks import export_csv, new_version, write_panel
from cadastra.sources.tables import read_table, snapshot_lines

LOOKUPS = ("motivo", "natureza_juridica", "municipio")
log = logging.getLogger(__name__)


def _lookup(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A lookup table, or None when it is absent (the panel then uses built-in labels)."""
    try:
        return read_table(spark, root, name)
    except Exception as exc:  # a missing lookup is allowed; anything else is not
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def panel_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    return {
        "est": cleaned(spark, root, "estabelecimento"),
        "simples": cleaned(spark, root, "simples"),
        "empresa": cleaned(spark, root, "empresa"),
        "motivo": _lookup(spark, root, "motivo"),
        "natureza": _lookup(spark, root, "natureza_juridica"),
        "municipio": _lookup(spark, root, "municipio"),
    }


def panel_frame(spark: SparkSession, root: str) -> DataFrame:
    """The labelled panel as a lazy plan (no write)."""
    return panel_ops.build_panel(**panel_inputs(spark, root))


def build_panel_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the panel, write it as zstd Parquet and return the written table.

    Input and output row counts are logged on the driver: the output count is
    read from the written footers, and the three input counts come from one
    job over the same (column-pruned) inputs.
    """
    out_path = out_path or os.path.join(work_dir(spark, "saida"), "painel")
    inputs = panel_inputs(spark, root)
    rows_out = write_panel(panel_ops.build_panel(**inputs), out_path)
    counted = reports.table_counts({"estabelecimento": inputs["est"], "simples": inputs["simples"],
                                    "empresa": inputs["empresa"]})
    counts = {r["tabela"]: r["linhas"] for r in counted.collect()}
    log.info("painel: estabelecimento=%d simples=%d empresa=%d painel=%d -> %s",
             counts["estabelecimento"], counts["simples"], counts["empresa"], rows_out, out_path)
    return spark.read.parquet(out_path)


def store_panel_by_root(spark: SparkSession, root: str, out_root: str, database: str = "cadastro", buckets: int = 200) -> None:
    """Keep both sides of the panel as catalog tables, in buckets by company root. Each run writes new folders under `out_root`.

    Reports that read them with `panel_by_root` then join bucket by bucket, without moving a row, however
    many reports there are. Choose `buckets` so that one holds a few hundred MB; a root is never split.
    """
    inputs = panel_inputs(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    sides = {"painel_estabelecimento": panel_ops.establishment_side(inputs["est"]), "painel_empresa": panel_ops.company_side(inputs["empresa"], inputs["simples"])}
    for name, df in sides.items():
        (df.repartition(buckets, "cnpj_basico").write.mode("overwrite").format("parquet").option("path", new_version(out_root, name))
         .bucketBy(buckets, "cnpj_basico").sortBy("cnpj_basico").saveAsTable(f"{database}.{name}"))


def panel_by_root(spark: SparkSession, root: str, database: str = "cadastro") -> DataFrame:
    """The labelled panel from the tables that `store_panel_by_root` made; lookups come from `root`."""
    joined = panel_ops.join_sides(spark.table(f"{database}.painel_estabelecimento"), spark.table(f"{database}.painel_empresa"), _lookup(spark, root, "municipio"))
    return panel_ops.label_panel(joined, _lookup(spark, root, "motivo"), _lookup(spark, root, "natureza_juridica"))


def panel_with_foreign_flag(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows plus `estrangeiro`: the raw state, stripped and upper-cased, was 'EX'.

    The flag is taken from the raw line before cleaning erases 'EX'.
    """
    lines = snapshot_lines(read_table(spark, root, "estabelecimento"), None)
    flagged = lines.withColumn("estrangeiro", F.coalesce(F.upper(prep_field(F.col("uf"))) == "EX", F.lit(False)))
    inputs = panel_inputs(spark, root)
    inputs["est"] = clean_estabelecimento(flagged, keep=("estrangeiro",))
    return panel_ops.build_panel(**inputs, extra=("estrangeiro",))


def filter_panel_rows(spark: SparkSession, root: str, uf: str | None = "sp", status: int | None = None,
                      regime: bool | None = None, include_inactive: bool = False,
                      exclude_foreign: bool = True) -> DataFrame:
    """Panel filtered by state, status, regime and activity; foreign establishments dropped."""
    panel = panel_with_foreign_flag(spark, root)
    out = panel_ops.filter_panel(panel, uf=uf, status=status, regime=regime,
                                 include_inactive=include_inactive, exclude_foreign=exclude_foreign)
    return out.drop("estrangeiro")


def export_panel_csv(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the human-readable ';' CSV of the panel and return its rows.

    The formatted panel is checkpointed once, so the CSV and the returned rows
    come from one computation of the joins.
    """
    out_path = out_path or os.path.join(work_dir(spark, "saida"), "painel_csv")
    formatted = panel_ops.format_panel_export(panel_frame(spark, root)).checkpoint(eager=True)
    export_csv(formatted, out_path)
    return formatted


def validate_panel_rows(spark: SparkSession, root: str) -> DataFrame:
    from cadastra.operators import quality
    inputs = panel_inputs(spark, root)
    joined = panel_ops.join_panel(inputs["est"], inputs["simples"], inputs["empresa"], inputs["municipio"])
    return quality.validate_panel(joined)


def _unlabelled(spark: SparkSession, root: str) -> DataFrame:
    inputs = panel_inputs(spark, root)
    return panel_ops.join_panel(inputs["est"], inputs["simples"], inputs["empresa"])


def panel_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every panel record in plain words: kind of establishment, activity, tax regime and size."""
    return panel_ops.status_summary(_unlabelled(spark, root))


def business_rules_painel(spark: SparkSession, root: str) -> DataFrame:
    """First failing business rule of every panel record."""
    return panel_ops.business_rules(_unlabelled(spark, root))


def active_regime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows by status label and Simples option."""
    return reports.count_by(panel_frame(spark, root), ["descricao_situacao", "opcao_simples"], "quantidade")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the three cleaned panel inputs and of the panel."""
    inputs = panel_inputs(spark, root)
    panel = panel_ops.build_panel(**inputs)
    return reports.table_counts({
        "estabelecimento": inputs["est"],
        "simples": inputs["simples"],
        "empresa": inputs["empresa"],
        "painel": panel,
    })


def panel_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.panel_distribution(panel_frame(spark, root))


def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_states(panel_frame(spark, root), k)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the panel and its reports over the raw tables (views),
# written independently of the Spark plan; tests compare the two.


def _case(col: str, mapping: dict, default: str | None) -> str:
    whens = " ".join(f"WHEN {col} = {k!r} THEN '{v}'" if isinstance(k, str) else f"WHEN {col} = {k} THEN '{v}'"
                     for k, v in mapping.items())
    tail = f" ELSE '{default}'" if default is not None else ""
    return f"CASE {whens}{tail} END"


def _panel_sql() -> str:
    from cadastra.plans.entities import CLEAN_EMPRESA_SQL, CLEAN_ESTABELECIMENTO_SQL, CLEAN_SIMPLES_SQL
    from cadastra.specs import (HEAD_OFFICE_LABELS, NOT_INFORMED, OPTION_LABELS, SIZE_LABELS, STATUS_LABELS,
                                STATUS_TYPE_DEFAULT, STATUS_TYPE_LABELS)
    opt = "CASE WHEN s.cnpj_basico IS NOT NULL THEN {c} END"
    return f"""
WITH e AS ({CLEAN_ESTABELECIMENTO_SQL}), s AS ({CLEAN_SIMPLES_SQL}), c AS ({CLEAN_EMPRESA_SQL})
SELECT
  e.cnpj_basico,
  e.matriz_filial,
  {_case('e.matriz_filial', HEAD_OFFICE_LABELS, NOT_INFORMED)} AS descricao_matriz_filial,
  e.codigo_situacao,
  {_case('e.codigo_situacao', STATUS_LABELS, NOT_INFORMED)} AS descricao_situacao,
  e.tipo_situacao_cadastral,
  {_case('e.tipo_situacao_cadastral', STATUS_TYPE_LABELS, STATUS_TYPE_DEFAULT)} AS descricao_tipo_situacao,
  e.codigo_motivo,
  coalesce(m.descricao, '{NOT_INFORMED}') AS descricao_motivo,
  e.data_situacao_cadastral,
  e.data_inicio_atividades,
  e.codigo_cnae,
  c.natureza_juridica,
  coalesce(n.descricao, '{NOT_INFORMED}') AS descricao_natureza_juridica,
  c.porte_empresa,
  {_case('c.porte_empresa', SIZE_LABELS, NOT_INFORMED)} AS descricao_porte,
  {opt.format(c=_case('s.opcao_simples', OPTION_LABELS, NOT_INFORMED))} AS opcao_simples,
  s.data_opcao_simples,
  s.data_exclusao_simples,
  {opt.format(c=_case('s.opcao_mei', OPTION_LABELS, NOT_INFORMED))} AS opcao_mei,
  s.data_opcao_mei,
  s.data_exclusao_mei,
  mu.codigo AS codigo_ibge,
  mu.nome AS nome_municipio,
  mu.uf AS uf,
  mu.sigla_uf AS sigla_uf
FROM e
LEFT JOIN s ON e.cnpj_basico = s.cnpj_basico
JOIN c ON e.cnpj_basico = c.cnpj_basico
LEFT JOIN motivo m ON e.codigo_motivo = m.codigo
LEFT JOIN natureza_juridica n ON c.natureza_juridica = n.codigo
LEFT JOIN municipio mu ON e.codigo_municipio = mu.cod_mn_dados_abertos
"""


BUILD_PANEL_SQL = _panel_sql()

ACTIVE_REGIME_COUNTS_SQL = f"""
SELECT descricao_situacao, opcao_simples, count(*) AS quantidade
FROM ({BUILD_PANEL_SQL}) p GROUP BY ALL
"""

TABLE_COUNTS_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL})
SELECT 'estabelecimento' AS tabela, (SELECT count(*) FROM estabelecimento
        WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento)) AS linhas
UNION ALL SELECT 'simples', (SELECT count(*) FROM simples WHERE snapshot = (SELECT max(snapshot) FROM simples))
UNION ALL SELECT 'empresa', (SELECT count(*) FROM empresa WHERE snapshot = (SELECT max(snapshot) FROM empresa))
UNION ALL SELECT 'painel', (SELECT count(*) FROM p)
"""

PANEL_DISTRIBUTION_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
d AS (
  SELECT 'opcao_simples' AS dimensao, opcao_simples AS valor, count(*) AS quantidade FROM p GROUP BY 2
  UNION ALL SELECT 'opcao_mei', opcao_mei, count(*) FROM p GROUP BY 2
  UNION ALL SELECT 'descricao_matriz_filial', descricao_matriz_filial, count(*) FROM p GROUP BY 2
  UNION ALL SELECT 'descricao_situacao', descricao_situacao, count(*) FROM p GROUP BY 2
  UNION ALL SELECT 'descricao_porte', descricao_porte, count(*) FROM p GROUP BY 2)
SELECT dimensao, valor, quantidade,
       round(100.0 * quantidade / (SELECT count(*) FROM p), 2) AS percentual,
       CAST(row_number() OVER (PARTITION BY dimensao ORDER BY quantidade DESC, valor ASC NULLS LAST) AS INTEGER)
         AS ordem
FROM d
"""

TOP_STATES_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sigla_uf) AS INTEGER) AS posicao,
       sigla_uf, count(*) AS quantidade,
       round(100.0 * count(*) / (SELECT count(*) FROM p), 2) AS percentual
FROM p WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf
ORDER BY posicao LIMIT 10
"""


def _panel_sql_with_foreign() -> str:
    """The panel SQL plus the raw-state foreign flag, for the filter's reference SQL."""
    from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL, _prep
    flagged = CLEAN_ESTABELECIMENTO_SQL.replace(
        "FROM (SELECT * FROM estabelecimento WHERE",
        f", coalesce(upper({_prep('uf')}) = 'EX', false) AS estrangeiro FROM (SELECT * FROM estabelecimento WHERE", 1)
    return BUILD_PANEL_SQL.replace(CLEAN_ESTABELECIMENTO_SQL, flagged).replace(
        "  mu.sigla_uf AS sigla_uf\n", "  mu.sigla_uf AS sigla_uf,\n  e.estrangeiro\n")


FILTER_PANEL_SQL = f"""
SELECT * EXCLUDE (estrangeiro) FROM ({_panel_sql_with_foreign()})
WHERE sigla_uf = 'SP' AND codigo_situacao = 2 AND NOT estrangeiro
"""


def _export_sql() -> str:
    def pad_date(c):
        d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
        return f"CASE WHEN length({d}) >= 8 THEN {d} ELSE lpad({d}, 8, '0') END"

    def yes_no(c):
        return f"CASE WHEN {c} IN ('S', 'Sim') THEN 'Sim' WHEN {c} IN ('N', 'Não') THEN 'Não' ELSE {c} END"

    dates = ("data_situacao_cadastral", "data_inicio_atividades", "data_opcao_simples", "data_exclusao_simples",
             "data_opcao_mei", "data_exclusao_mei")
    listed = ["cnpj_basico",
              "CASE WHEN matriz_filial = 1 THEN 'Sim' WHEN matriz_filial = 0 THEN 'Não' ELSE 'Não informado' END"
              " AS matriz_filial",
              f"{yes_no('opcao_simples')} AS opcao_simples", f"{yes_no('opcao_mei')} AS opcao_mei"]
    listed += [f"{pad_date(d)} AS {d}" for d in dates]
    from cadastra.specs import PANEL_COLUMNS
    done = {"cnpj_basico", "matriz_filial", "opcao_simples", "opcao_mei", *dates}
    rest = [c for c in PANEL_COLUMNS if c not in done]
    return f"SELECT {', '.join(listed + rest)} FROM ({BUILD_PANEL_SQL})"


EXPORT_PANEL_CSV_SQL = _export_sql()


def _joined_sql() -> str:
    from cadastra.plans import entities
    return f"""SELECT e.cnpj_basico, e.matriz_filial, e.codigo_situacao, s.opcao_simples, s.data_exclusao_simples, s.opcao_mei, s.data_exclusao_mei,
  c.natureza_juridica, c.porte_empresa
FROM ({entities.CLEAN_ESTABELECIMENTO_SQL}) e JOIN ({entities.CLEAN_EMPRESA_SQL}) c ON c.cnpj_basico = e.cnpj_basico
LEFT JOIN ({entities.CLEAN_SIMPLES_SQL}) s ON s.cnpj_basico = e.cnpj_basico"""


_REGIME_WORDS = """CASE WHEN coalesce({o}, '') IN ('', 'N') THEN 'Não optante' WHEN {o} <> 'S' THEN 'Indefinido'
  WHEN coalesce({x}, '') = '' THEN 'Ativo' ELSE 'Excluído' END"""

PANEL_STATUS_SUMMARY_SQL = f"""
SELECT CASE WHEN cnpj_basico BETWEEN 10000000 AND 99999999 THEN cnpj_basico END AS cnpj_basico,
  CASE matriz_filial WHEN 1 THEN 'Matriz' WHEN 2 THEN 'Filial' ELSE 'Indefinido' END AS tipo_estabelecimento,
  coalesce(codigo_situacao = 2, false) AS estabelecimento_ativo,
  {_REGIME_WORDS.format(o="opcao_simples", x="data_exclusao_simples")} AS situacao_simples,
  {_REGIME_WORDS.format(o="opcao_mei", x="data_exclusao_mei")} AS situacao_mei,
  CASE WHEN natureza_juridica BETWEEN 1 AND 9999 THEN natureza_juridica END AS natureza_juridica,
  CASE WHEN porte_empresa BETWEEN 1 AND 5 THEN porte_empresa END AS porte_empresa,
  coalesce(porte_empresa = 1, false) AS is_microempresa, coalesce(porte_empresa = 2, false) AS is_pequena_empresa
FROM ({_joined_sql()})
"""

BUSINESS_RULES_PAINEL_SQL = f"""
SELECT cnpj_basico, CASE WHEN cnpj_basico IS NULL OR cnpj_basico NOT BETWEEN 10000000 AND 99999999 THEN 'cnpj_basico'
  WHEN opcao_simples NOT IN ('', 'S', 'N') THEN 'opcao_simples' WHEN opcao_mei NOT IN ('', 'S', 'N') THEN 'opcao_mei'
  WHEN natureza_juridica NOT BETWEEN 1 AND 9999 THEN 'natureza_juridica'
  WHEN porte_empresa NOT BETWEEN 1 AND 5 THEN 'porte_empresa' END AS primeiro_erro
FROM ({_joined_sql()})
"""
