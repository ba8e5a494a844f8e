"""Jobs about companies as a whole: nested documents and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import dossier, reports
from cadastra.plans.analytics import REGIME_SITUATION_SQL, regime_situation
from cadastra.plans.entities import CLEAN_EMPRESA_SQL, CLEAN_ESTABELECIMENTO_SQL, CLEAN_SOCIO_SQL, cleaned
from cadastra.sources.tables import read_table


def company_dossier(spark: SparkSession, root: str) -> DataFrame:
    """Every company with its establishments, partners and tax-regime situation, for a search index or lookup service."""
    return dossier.company_documents(
        *(cleaned(spark, root, e) for e in ("empresa", "estabelecimento", "socio")), regime_situation(spark, root))


def survival_by_opening_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of establishments opened in a year that were still open one to five years later."""
    latest = read_table(spark, root, "estabelecimento").select(F.to_date(F.max("snapshot"), "yyyy-MM")).scalar()
    return reports.survival_by_opening_year(cleaned(spark, root, "estabelecimento"), latest)


# ------------------------------------------------------------------ reference SQL


def _list_sql(table: str, fields: tuple[str, ...]) -> str:
    order = ", ".join(f"{f} NULLS FIRST" for f in fields)
    element = ", ".join(f"'{f}': {f}" for f in fields)
    return f"""SELECT cnpj_basico, list({{{element}}} ORDER BY {order}) AS l
  FROM (SELECT DISTINCT cnpj_basico, {", ".join(fields)} FROM ({table})) GROUP BY cnpj_basico"""


COMPANY_DOSSIER_SQL = f"""
WITH e AS ({_list_sql(CLEAN_ESTABELECIMENTO_SQL, dossier.ESTABLISHMENT)}),
s AS ({_list_sql(CLEAN_SOCIO_SQL, dossier.PARTNER)}),
r AS ({_list_sql(REGIME_SITUATION_SQL, dossier.REGIME)}),
c AS (SELECT DISTINCT {", ".join(dossier.COMPANY)} FROM ({CLEAN_EMPRESA_SQL}) WHERE cnpj_basico IS NOT NULL)
SELECT c.*, coalesce(e.l, []) AS estabelecimentos, coalesce(s.l, []) AS socios, coalesce(r.l, []) AS regimes
FROM c LEFT JOIN e USING (cnpj_basico) LEFT JOIN s USING (cnpj_basico) LEFT JOIN r USING (cnpj_basico)
"""

SURVIVAL_BY_OPENING_YEAR_SQL = f"""
WITH d AS (SELECT CASE WHEN data_inicio_atividades NOT LIKE '0000%' THEN try_strptime(data_inicio_atividades, '%Y%m%d')::DATE END AS o,
             CASE WHEN data_situacao_cadastral NOT LIKE '0000%' THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS x,
             coalesce(codigo_situacao = 8, false) AS f FROM ({CLEAN_ESTABELECIMENTO_SQL})),
k AS (SELECT o, CASE WHEN f THEN x END AS x FROM d WHERE o IS NOT NULL AND (NOT f OR x >= o)),
a AS (SELECT unnest(range(1, 6)) AS i)
SELECT CAST(year(o) AS INTEGER) AS ano_abertura, CAST(i AS INTEGER) AS idade, count(*) AS abertas,
  count(*) FILTER (WHERE x IS NULL OR x >= o + to_years(CAST(i AS INTEGER))) AS sobreviventes,
  count(*) FILTER (WHERE x IS NULL OR x >= o + to_years(CAST(i AS INTEGER))) / count(*) AS taxa
FROM k, a WHERE make_date(year(o) + i, 12, 31) <= (SELECT strptime(max(snapshot) || '-01', '%Y-%m-%d')::DATE FROM estabelecimento)
GROUP BY ALL
"""
