"""Jobs that validate a table, repair what fails and validate it again, and the log of what is wrong."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators import outcomes
from cadastra.plans.analytics import NORMALIZE_SIMPLES_OPTIONS_SQL
from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL, CLEAN_SIMPLES_SQL, CLEAN_SOCIO_SQL, cleaned
from cadastra.plans.quality import EST_ERRORS_SQL, EST_VALUES_SQL, REPAIR_ESTABELECIMENTO_SQL, SIMPLES_ERRORS_SQL, SOCIO_ERRORS_SQL
from cadastra.session import stored
from cadastra.sources.tables import latest_snapshot, read_table

log = logging.getLogger(__name__)


def kept_rows(judged: DataFrame, name: str, remove_invalid: bool) -> DataFrame:
    """Log how many rows had each outcome, then leave out the invalid ones. The outcomes are computed once, for both."""
    judged = stored(judged, f"validados-{name}")
    counts = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
    log.info("%s: %s", name, ", ".join(f"{counts.get(o, 0)} {o}" for o in (outcomes.VALID, outcomes.CORRECTED, outcomes.INVALID)))
    return judged.where(judged["outcome"] != outcomes.INVALID) if remove_invalid else judged


def clean_validated_socio(spark: SparkSession, root: str, remove_invalid: bool = True, attempt_correction: bool = True) -> DataFrame:
    """Partners that pass the schema, as they are or repaired."""
    return kept_rows(outcomes.partner_outcomes(cleaned(spark, root, "socio"), attempt_correction), "socio", remove_invalid)


def clean_validated_simples(spark: SparkSession, root: str, remove_invalid: bool = True, attempt_correction: bool = True) -> DataFrame:
    """Tax-regime rows that pass the schema, as they are or repaired."""
    return kept_rows(outcomes.regime_outcomes(cleaned(spark, root, "simples"), attempt_correction), "simples", remove_invalid)


def clean_validated_estabelecimento(spark: SparkSession, root: str, remove_invalid: bool = True, attempt_correction: bool = True) -> DataFrame:
    """Cleaned establishments whose lines have readable fields, as they are or repaired."""
    lines = latest_snapshot(read_table(spark, root, "estabelecimento"))
    return kept_rows(outcomes.establishment_outcomes(lines, attempt_correction), "estabelecimento", remove_invalid)


def validation_error_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per validation error of partners, tax-regime rows and establishments."""
    return outcomes.error_log(cleaned(spark, root, "socio"), cleaned(spark, root, "simples"), latest_snapshot(read_table(spark, root, "estabelecimento")))


# ------------------------------------------------------------------ reference SQL


def _kept_sql(table: str, errors: str, columns: tuple[str, ...], repairs: dict[str, str]) -> str:
    """Valid rows as they are, and failing rows whose repaired copy passes, with the names of the changed columns."""
    new = ", ".join(f"{repairs.get(c, c)} AS {c}" for c in columns)
    old = ", ".join(f"{c} AS o_{c}" for c in columns)
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM o_{c} THEN '{c}' END" for c in sorted(columns))
    names = ", ".join(columns)
    return f"""
WITH a AS (SELECT {names}, len({errors}) = 0 AS ok FROM ({table})),
r AS (SELECT {new}, {old} FROM a WHERE NOT ok)
SELECT {names}, 'valid' AS outcome, CAST([] AS VARCHAR[]) AS corrigidos FROM a WHERE ok
UNION ALL SELECT {names}, 'corrected', list_filter([{changed}], lambda x: x IS NOT NULL) FROM r WHERE len({errors}) = 0
"""


def _blank_sql(*columns: str) -> dict[str, str]:
    return {c: f"CASE WHEN trim({c}) <> '' THEN {c} END" for c in columns}


_ROOT_SQL = "CASE WHEN cnpj_basico BETWEEN 10000000 AND 99999999 THEN cnpj_basico END"
_PARTNER = ("cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio", "data_entrada_sociedade", "pais",
            "representante_legal", "nome_representante", "qualificacao_representante_legal", "faixa_etaria")
_REGIME = ("cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei", "data_opcao_mei", "data_exclusao_mei")

CLEAN_VALIDATED_SOCIO_SQL = _kept_sql(CLEAN_SOCIO_SQL, SOCIO_ERRORS_SQL, _PARTNER, {
    **_blank_sql("nome_socio", "data_entrada_sociedade", "pais", "representante_legal", "nome_representante", "faixa_etaria"),
    "cnpj_basico": _ROOT_SQL,
    "cnpj_cpf_socio": "CASE WHEN length(cnpj_cpf_socio) <= 11 THEN lpad(cnpj_cpf_socio, 11, '0') ELSE lpad(cnpj_cpf_socio, 14, '0') END",
})

_OPTIONS = {c: NORMALIZE_SIMPLES_OPTIONS_SQL.split(f" AS {c}")[0].rpartition("CASE WHEN")[2] for c in ("opcao_simples", "opcao_mei")}
CLEAN_VALIDATED_SIMPLES_SQL = _kept_sql(CLEAN_SIMPLES_SQL, SIMPLES_ERRORS_SQL, _REGIME, {
    **_blank_sql(*(c for c in _REGIME if c.startswith("data"))), "cnpj_basico": _ROOT_SQL,
    **{c: f"CASE WHEN {sql}" for c, sql in _OPTIONS.items()},
})


def _establishments_sql() -> str:
    latest = "(SELECT * FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento))"
    repairs = REPAIR_ESTABELECIMENTO_SQL.removeprefix("SELECT ").split(", list_sort(")[0]

    def failing(table: str) -> str:
        return f"(SELECT linha FROM (SELECT linha, {EST_VALUES_SQL} FROM {table}) WHERE len({EST_ERRORS_SQL}) > 0)"

    return f"""
WITH a AS MATERIALIZED (SELECT *, row_number() OVER () AS linha FROM {latest}),
r AS MATERIALIZED (SELECT * REPLACE ({repairs}) FROM a WHERE linha IN {failing("a")}),
v AS (SELECT * FROM a WHERE linha NOT IN {failing("a")}), c AS (SELECT * FROM r WHERE linha NOT IN {failing("r")})
SELECT *, 'valid' AS outcome FROM ({CLEAN_ESTABELECIMENTO_SQL.replace(latest, "v")})
UNION ALL SELECT *, 'corrected' FROM ({CLEAN_ESTABELECIMENTO_SQL.replace(latest, "c")})
"""


CLEAN_VALIDATED_ESTABELECIMENTO_SQL = _establishments_sql()


def _log_sql(entity: str, table: str, errors: str, fields: tuple[str, ...]) -> str:
    value = " ".join(f"WHEN '{f}' THEN CAST({f} AS VARCHAR)" for f in fields)
    return f"""SELECT '{entity}' AS entidade, CAST(cnpj_basico AS VARCHAR) AS cnpj_basico, split_part(erro, ':', 1) AS campo,
  split_part(erro, ':', 2) AS tipo, CASE split_part(erro, ':', 1) {value} END AS valor
FROM (SELECT *, unnest({errors}) AS erro FROM ({table}))"""


VALIDATION_ERROR_LOG_SQL = "\nUNION ALL ".join((
    _log_sql("socio", CLEAN_SOCIO_SQL, SOCIO_ERRORS_SQL, ("cnpj_basico", "cnpj_cpf_socio", "nome_socio", "nome_representante", "representante_legal")),
    _log_sql("simples", CLEAN_SIMPLES_SQL, SIMPLES_ERRORS_SQL, ("cnpj_basico", "opcao_simples", "opcao_mei")),
    _log_sql("estabelecimento", f"SELECT {EST_VALUES_SQL} FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento)", EST_ERRORS_SQL,
             ("cnpj_basico", "matriz_filial", "situacao_cadastral", "motivo_situacao_cadastral", "cnae_fiscal_principal", "municipio")),
))
