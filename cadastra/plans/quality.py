"""Data-quality jobs over the registry tables: validation, business rules, repair, reports."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.dates import parse_yyyymmdd
from cadastra.functions.text import prep_field
from cadastra.operators import quality, reports
from cadastra.operators.cleanse import clean_estabelecimento
from cadastra.plans.entities import CLEAN_SIMPLES_SQL, cleaned
from cadastra.session import stored
from cadastra.sources.tables import read_table, snapshot_lines
from cadastra.specs import STATE_NUMBERS

log = logging.getLogger(__name__)


def _latest_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return snapshot_lines(read_table(spark, root, entity), None)


def validate_empresa(spark: SparkSession, root: str) -> DataFrame:
    """Company schema check listing every failing field."""
    return quality.validate_empresa(cleaned(spark, root, "empresa"))


def validate_socio(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_socio(cleaned(spark, root, "socio"))


def validate_simples(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_simples(cleaned(spark, root, "simples"))


def validate_estabelecimento_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_estabelecimento_types(_latest_lines(spark, root, "estabelecimento"))


def business_rules_empresa(spark: SparkSession, root: str) -> DataFrame:
    return quality.business_rules_empresa(cleaned(spark, root, "empresa"))


def business_rules_estabelecimento(spark: SparkSession, root: str) -> DataFrame:
    lines = _latest_lines(spark, root, "estabelecimento")
    lines = lines.withColumn("uf_bruta", F.upper(prep_field(F.col("uf"), ("",))))
    return quality.business_rules_estabelecimento(clean_estabelecimento(lines, keep=("uf_bruta",)))


def business_rules_socio(spark: SparkSession, root: str) -> DataFrame:
    return quality.business_rules_socio(cleaned(spark, root, "socio"))


def business_rules_simples(spark: SparkSession, root: str) -> DataFrame:
    return quality.business_rules_simples(cleaned(spark, root, "simples"))


def audit_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_identifiers(_latest_lines(spark, root, "estabelecimento"))


def repair_estabelecimento(spark: SparkSession, root: str) -> DataFrame:
    return quality.repair_estabelecimento_lines(_latest_lines(spark, root, "estabelecimento"))


def clean_validated_empresa(spark: SparkSession, root: str, remove_invalid: bool = True,
                            attempt_correction: bool = True) -> DataFrame:
    """Validated companies; the log tells how many rows were valid, corrected and invalid, dropped ones included."""
    judged = quality.clean_validated_empresa(cleaned(spark, root, "empresa"), False, attempt_correction)
    judged = stored(judged.select("cnpj_basico", "razao_social", "capital_social", "porte_empresa", "outcome"), "validados")
    counts = {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()}
    log.info("companies: %s", ", ".join(f"{counts.get(o, 0)} {o}" for o in ("valid", "corrected", "invalid")))
    return judged.where("outcome <> 'invalid'") if remove_invalid else judged


def error_details(spark: SparkSession, root: str) -> DataFrame:
    return quality.error_details(cleaned(spark, root, "empresa"))


def validate_cnae_lookup(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_cnae_lookup(read_table(spark, root, "cnae"))


def validate_municipio_lookup(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_municipio_lookup(read_table(spark, root, "municipio"))


def validate_code_lookups(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.validate_code_lookup(read_table(spark, root, t), t)
             for t in ("motivo", "natureza_juridica", "qualificacao_socios")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.validation_summary(validate_empresa(spark, root))


def validate_all_entities(spark: SparkSession, root: str) -> DataFrame:
    return reports.validation_totals({
        "empresa": validate_empresa(spark, root),
        "socio": validate_socio(spark, root),
        "simples": validate_simples(spark, root),
        "estabelecimento": validate_estabelecimento_types(spark, root),
    })


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    outcomes = quality.clean_validated_empresa(cleaned(spark, root, "empresa"), remove_invalid=False)
    return reports.cleaning_report(outcomes)


def top_errors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_errors(validate_socio(spark, root), k)


def sample_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """First rows of each outcome of the companies' validation."""
    return reports.sample_outcomes(quality.clean_validated_empresa(cleaned(spark, root, "empresa"), remove_invalid=False))


def audit_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Cross-table problems, counted in one pass over each entity table.

    Every row is marked with the lookups that know its codes and with whether its company exists;
    Spark's size statistics choose how each of those joins is done.
    """
    def known(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        keys = keys.toDF("_k").where("_k IS NOT NULL").distinct().withColumn(f"_tem_{column}", F.lit(True))
        return df.join(keys, df[column] == keys["_k"], "left").drop("_k")

    def counted(df: DataFrame, **problems: Column) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(name).alias("verificacao"), F.count_if(cond).alias("problemas")) for name, cond in problems.items()])
        return df.agg(rows.alias("_r")).select(F.inline("_r"))

    def unknown(column: str) -> Column:
        return F.col(column).isNotNull() & F.col(f"_tem_{column}").isNull()

    def no_date(column: str) -> Column:
        return F.col(column).isNotNull() & parse_yyyymmdd(F.col(column)).isNull()

    companies = cleaned(spark, root, "empresa")
    est = cleaned(spark, root, "estabelecimento").select(
        "cnpj_basico", "codigo_municipio", "codigo_cnae", "codigo_motivo", "data_situacao_cadastral", "data_inicio_atividades")
    est = known(est, "cnpj_basico", companies.select("cnpj_basico"))
    for column, table, key in (("codigo_municipio", "municipio", "cod_mn_dados_abertos"), ("codigo_cnae", "cnae", "id_subclasse"), ("codigo_motivo", "motivo", "codigo")):
        est = known(est, column, read_table(spark, root, table).select(key))
    regime = known(cleaned(spark, root, "simples"), "cnpj_basico", companies.select("cnpj_basico"))
    opted, left = parse_yyyymmdd(F.col("data_opcao_simples")), parse_yyyymmdd(F.col("data_exclusao_simples"))
    companies = known(companies, "natureza_juridica", read_table(spark, root, "natureza_juridica").select("codigo"))
    return counted(
        est, estabelecimento_sem_empresa=unknown("cnpj_basico"), municipio_sem_lookup=unknown("codigo_municipio"),
        cnae_sem_lookup=unknown("codigo_cnae"), motivo_sem_lookup=unknown("codigo_motivo"),
        data_invalida=no_date("data_situacao_cadastral") | no_date("data_inicio_atividades"),
    ).unionByName(counted(regime, simples_sem_empresa=unknown("cnpj_basico"), exclusao_antes_opcao=left < opted)).unionByName(
        counted(companies, natureza_sem_lookup=unknown("natureza_juridica")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the validators (error arrays sorted, NULL passes).


def _cleaned_sql(entity: str) -> str:
    from cadastra.plans import entities
    return {"empresa": entities.CLEAN_EMPRESA_SQL, "socio": entities.CLEAN_SOCIO_SQL,
            "simples": entities.CLEAN_SIMPLES_SQL}[entity]


def _errors_sql(checks: list[str]) -> str:
    return "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL))"


def _fail(cond: str, msg: str) -> str:
    return f"CASE WHEN coalesce({cond}, false) THEN '{msg}' END"


SIMPLES_ERRORS_SQL = _errors_sql([
    _fail('cnpj_basico IS NULL', 'cnpj_basico:missing'),
    _fail("opcao_simples NOT IN ('S', 'N')", 'opcao_simples:value_error'),
    _fail("opcao_mei NOT IN ('S', 'N')", 'opcao_mei:value_error')])

VALIDATE_SIMPLES_SQL = f"""
WITH v AS (SELECT cnpj_basico, {SIMPLES_ERRORS_SQL} AS erros FROM ({_cleaned_sql('simples')}))
SELECT cnpj_basico, len(erros) = 0 AS valido, erros FROM v
"""

_EMP_STRIPPED = "length(regexp_replace(razao_social, '^\\s+|\\s+$', '', 'g'))"
_EMP_CHECKS = [
    _fail("cnpj_basico IS NULL", "cnpj_basico:missing"),
    _fail("cnpj_basico < 10000000", "cnpj_basico:greater_than_equal"),
    _fail("cnpj_basico > 99999999", "cnpj_basico:less_than_equal"),
    _fail("razao_social IS NULL", "razao_social:missing"),
    _fail(f"{_EMP_STRIPPED} < 3", "razao_social:string_too_short"),
    _fail(f"{_EMP_STRIPPED} > 500", "razao_social:string_too_long"),
    _fail("natureza_juridica < 1", "natureza_juridica:greater_than_equal"),
    _fail("natureza_juridica > 9999", "natureza_juridica:less_than_equal"),
    _fail("qualificacao_responsavel < 1", "qualificacao_responsavel:greater_than_equal"),
    _fail("qualificacao_responsavel > 99", "qualificacao_responsavel:less_than_equal"),
    _fail("capital_social < 0", "capital_social:greater_than_equal"),
    _fail("porte_empresa < 1", "porte_empresa:greater_than_equal"),
    _fail("porte_empresa > 5", "porte_empresa:less_than_equal"),
    _fail("length(ente_federativo_responsavel) > 100", "ente_federativo_responsavel:string_too_long"),
]

VALIDATE_EMPRESA_SQL = f"""
WITH b AS (SELECT *, {_errors_sql(_EMP_CHECKS)} AS base FROM ({_cleaned_sql('empresa')})),
v AS (SELECT cnpj_basico, CASE WHEN len(base) = 0 AND porte_empresa = 1 AND capital_social > 1000000
                               THEN ['capital_social:value_error'] ELSE base END AS erros FROM b)
SELECT cnpj_basico, len(erros) = 0 AS valido, erros FROM v
"""

SOCIO_ERRORS_SQL = _errors_sql([
    _fail('cnpj_basico IS NULL', 'cnpj_basico:missing'),
    _fail('length(cnpj_cpf_socio) NOT IN (11, 14)', 'cnpj_cpf_socio:value_error'),
    _fail('length(nome_socio) < 3', 'nome_socio:string_too_short'),
    _fail("regexp_full_match(nome_socio, '[0-9]+')", 'nome_socio:value_error'),
    _fail('length(nome_representante) < 3', 'nome_representante:string_too_short'),
    _fail("regexp_full_match(nome_representante, '[0-9]+')", 'nome_representante:value_error'),
    _fail("NOT regexp_full_match(representante_legal, '[0-9]{11}') "
          "OR replace(representante_legal, substr(representante_legal, 1, 1), '') = ''",
          'representante_legal:value_error')])

VALIDATE_SOCIO_SQL = f"""
WITH v AS (SELECT cnpj_basico, {SOCIO_ERRORS_SQL} AS erros FROM ({_cleaned_sql('socio')}))
SELECT cnpj_basico, len(erros) = 0 AS valido, erros FROM v
"""

VALIDATION_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_EMPRESA_SQL}),
e AS (SELECT split_part(unnest(erros), ':', 2) AS tipo FROM v),
t AS (SELECT tipo, count(*) AS n FROM e GROUP BY tipo),
s AS (SELECT count(*) AS total, count(*) FILTER (WHERE valido) AS validos FROM v),
r AS (SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * validos / total, 2) END AS taxa FROM s)
SELECT total, total AS validados, validos, total - validos AS invalidos, taxa AS taxa_sucesso,
  CASE WHEN total > 0 THEN round(100.0 - taxa, 2) ELSE 0.0 END AS taxa_erro,
  (SELECT map(list(tipo ORDER BY tipo), list(n ORDER BY tipo)) FROM t) AS erros_por_tipo,
  list_sort(list_filter([
    CASE WHEN taxa < 50 THEN 'taxa_baixa' END,
    CASE WHEN taxa >= 50 AND taxa < 80 THEN 'taxa_media' END,
    CASE WHEN coalesce((SELECT n FROM t WHERE tipo = 'value_error'), 0) > 10 THEN 'muitos_erros_valor' END,
    CASE WHEN coalesce((SELECT n FROM t WHERE tipo = 'int_parsing'), 0) > 10 THEN 'muitos_erros_tipo' END],
    lambda x: x IS NOT NULL)) AS alertas
FROM r
"""

TOP_ERRORS_SQL = f"""
WITH e AS (SELECT unnest(erros) AS erro FROM ({VALIDATE_SOCIO_SQL}))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, erro) AS INTEGER) AS posicao, erro, count(*) AS quantidade
FROM e GROUP BY erro ORDER BY posicao LIMIT 10
"""


def _check_digit_sql(c: str, weights: tuple[int, ...]) -> str:
    total = " + ".join(f"(ascii(substr({c}, {i}, 1)) - 48) * {w}" for i, w in enumerate(weights, start=1))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def _valid_id_sql(c: str, n: int, w1: tuple[int, ...], w2: tuple[int, ...]) -> str:
    return (f"coalesce(regexp_full_match({c}, '[0-9]{{{n}}}') AND {c} <> repeat(substr({c}, 1, 1), {n}) "
            f"AND {_check_digit_sql(c, w1)} = ascii(substr({c}, {n - 1}, 1)) - 48 "
            f"AND {_check_digit_sql(c, w2)} = ascii(substr({c}, {n}, 1)) - 48, false)")


def cnpj_valid_sql(c: str) -> str:
    from cadastra.functions.ids import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2
    return _valid_id_sql(c, 14, CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2)


def cpf_valid_sql(c: str) -> str:
    from cadastra.functions.ids import CPF_WEIGHTS_1, CPF_WEIGHTS_2
    return _valid_id_sql(c, 11, CPF_WEIGHTS_1, CPF_WEIGHTS_2)


_STATES_SQL = "'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN'," \
              "'RO','RR','RS','SC','SE','SP','TO'"


def _first_failure_sql(rules: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce({cond}, false) THEN '{name}'" for cond, name in rules) + " END"


BUSINESS_RULES_EMPRESA_SQL = f"""
SELECT cnpj_basico, {_first_failure_sql([
    ("cnpj_basico IS NULL OR NOT cnpj_basico BETWEEN 10000000 AND 99999999", "cnpj_basico"),
    ("razao_social IS NOT NULL AND (trim(razao_social) = '' OR regexp_full_match(trim(razao_social), '[0-9]+'))",
     "razao_social"),
    (f"cpf_extraido IS NOT NULL AND NOT {cpf_valid_sql('cpf_extraido')}", "cpf_extraido"),
    ("capital_social < 0", "capital_social"),
    ("NOT porte_empresa BETWEEN 1 AND 5", "porte_empresa")])} AS primeiro_erro
FROM ({_cleaned_sql('empresa')})
"""

BUSINESS_RULES_SOCIO_SQL = f"""
SELECT cnpj_basico, cnpj_cpf_socio, {_first_failure_sql([
    ("cnpj_basico IS NULL OR NOT cnpj_basico BETWEEN 1 AND 99999999", "cnpj_basico"),
    (f"coalesce(cnpj_cpf_socio, '') <> '' AND NOT (CASE length(cnpj_cpf_socio) WHEN 11 THEN "
     f"{cpf_valid_sql('cnpj_cpf_socio')} WHEN 14 THEN {cnpj_valid_sql('cnpj_cpf_socio')} ELSE false END)",
     "cnpj_cpf_socio"),
    ("identificador_socio IS NOT NULL AND NOT identificador_socio BETWEEN 1 AND 9", "identificador_socio"),
    ("coalesce(nome_socio, '') <> '' AND (length(nome_socio) < 3 OR regexp_full_match(nome_socio, '[0-9]+'))",
     "nome_socio")])} AS primeiro_erro
FROM ({_cleaned_sql('socio')})
"""


def _raw_strip_sql(col: str) -> str:
    from cadastra.plans.entities import _strip_sql
    return _strip_sql(f"trim({col}, '\"')")


AUDIT_IDENTIFIERS_SQL = f"""
WITH l AS (SELECT {_raw_strip_sql('cnpj_basico')} || {_raw_strip_sql('cnpj_ordem')} || {_raw_strip_sql('cnpj_dv')}
                    AS cnpj, {_raw_strip_sql('uf')} AS uf, {_raw_strip_sql('cep')} AS cep
           FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento))
SELECT cnpj, {cnpj_valid_sql('cnpj')} AS cnpj_valido, coalesce(upper(uf) IN ({_STATES_SQL}, 'EX'), false) AS uf_valido,
       coalesce(regexp_full_match(cep, '[0-9]{{8}}') AND cep NOT IN ('00000000', '99999999'), false) AS cep_valido
FROM l
"""

VALIDATE_CODE_LOOKUPS_SQL = f"""
SELECT 'motivo' AS tabela, codigo, len(e) = 0 AS valido, e AS erros FROM (
  SELECT codigo, {_errors_sql([_fail('codigo < 0', 'codigo:greater_than_equal'),
                               _fail("coalesce(length(trim(descricao)), 0) < 3", 'descricao:string_too_short')])} AS e
  FROM motivo)
UNION ALL
SELECT 'natureza_juridica', codigo, len(e) = 0, e FROM (
  SELECT codigo, {_errors_sql([_fail('codigo < 0', 'codigo:greater_than_equal'),
                               _fail('codigo > 9999', 'codigo:less_than_equal'),
                               _fail("coalesce(length(trim(descricao)), 0) = 0 AND coalesce(codigo, -1) <> 0",
                                     'descricao:missing')])} AS e
  FROM natureza_juridica)
UNION ALL
SELECT 'qualificacao_socios', codigo, len(e) = 0, e FROM (
  SELECT codigo, {_errors_sql([_fail('codigo < 0', 'codigo:greater_than_equal'),
                               _fail('codigo > 99', 'codigo:less_than_equal'),
                               _fail("coalesce(length(trim(descricao)), 0) = 0 AND coalesce(codigo, -1) <> 0",
                                     'descricao:missing')])} AS e
  FROM qualificacao_socios)
"""

_EST_INT_FIELDS = ("matriz_filial", "situacao_cadastral", "motivo_situacao_cadastral", "cnae_fiscal_principal",
                   "municipio")


def _tok3(col: str) -> str:
    s = _raw_strip_sql(col)
    return f"(CASE WHEN {s} IN ('', 'NULL', 'null') THEN NULL ELSE {s} END)"


EST_VALUES_SQL = ', '.join(f'{_tok3(c)} AS {c}' for c in ('cnpj_basico',) + _EST_INT_FIELDS)
EST_ERRORS_SQL = _errors_sql(
    [_fail('cnpj_basico IS NULL', 'cnpj_basico:missing'),
     _fail("cnpj_basico IS NOT NULL AND (NOT regexp_full_match(cnpj_basico, '[+-]?[0-9]+') "
           "OR TRY_CAST(cnpj_basico AS BIGINT) IS NULL)", 'cnpj_basico:int_parsing')]
    + [_fail(f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?[0-9]+') OR TRY_CAST({c} AS INTEGER) IS NULL)",
             f'{c}:int_parsing') for c in _EST_INT_FIELDS])

VALIDATE_ESTABELECIMENTO_TYPES_SQL = f"""
WITH l AS (SELECT {EST_VALUES_SQL}
           FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento)),
v AS (SELECT cnpj_basico AS cnpj_basico_txt, {EST_ERRORS_SQL} AS erros FROM l)
SELECT cnpj_basico_txt, len(erros) = 0 AS valido, erros FROM v
"""

VALIDATE_ALL_ENTITIES_SQL = f"""
WITH r AS (SELECT 'empresa' AS entidade, valido FROM ({VALIDATE_EMPRESA_SQL})
           UNION ALL SELECT 'socio', valido FROM ({VALIDATE_SOCIO_SQL})
           UNION ALL SELECT 'simples', valido FROM ({VALIDATE_SIMPLES_SQL})
           UNION ALL SELECT 'estabelecimento', valido FROM ({VALIDATE_ESTABELECIMENTO_TYPES_SQL})),
g AS (SELECT entidade, count(*) AS total, count(*) FILTER (WHERE valido) AS validos FROM r GROUP BY ROLLUP (entidade))
SELECT coalesce(entidade, 'total') AS entidade, total, validos, total - validos AS invalidos,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * validos / total, 2) END AS taxa_sucesso
FROM g
"""

def _validate_panel_sql() -> str:
    from cadastra.plans.entities import CLEAN_EMPRESA_SQL, CLEAN_ESTABELECIMENTO_SQL, CLEAN_SIMPLES_SQL
    checks = [
        _fail("e.cnpj_basico < 10000000", "cnpj_basico:greater_than_equal"),
        _fail("e.cnpj_basico > 99999999", "cnpj_basico:less_than_equal"),
        _fail("e.matriz_filial < 1", "matriz_filial:greater_than_equal"),
        _fail("e.matriz_filial > 2", "matriz_filial:less_than_equal"),
        _fail("e.codigo_situacao < 1", "codigo_situacao:greater_than_equal"),
        _fail("e.codigo_situacao > 8", "codigo_situacao:less_than_equal"),
        _fail("e.tipo_situacao_cadastral < 1", "tipo_situacao_cadastral:greater_than_equal"),
        _fail("e.tipo_situacao_cadastral > 3", "tipo_situacao_cadastral:less_than_equal"),
        _fail("c.natureza_juridica < 1", "natureza_juridica:greater_than_equal"),
        _fail("c.natureza_juridica > 9999", "natureza_juridica:less_than_equal"),
        _fail("c.porte_empresa < 1", "porte_empresa:greater_than_equal"),
        _fail("c.porte_empresa > 5", "porte_empresa:less_than_equal"),
        _fail(f"mu.sigla_uf NOT IN ({_STATES_SQL})", "sigla_uf:value_error"),
        _fail("s.opcao_simples NOT IN ('S', 'N')", "opcao_simples:value_error"),
        _fail("s.opcao_mei NOT IN ('S', 'N')", "opcao_mei:value_error"),
    ]
    return f"""
WITH e AS ({CLEAN_ESTABELECIMENTO_SQL}), s AS ({CLEAN_SIMPLES_SQL}), c AS ({CLEAN_EMPRESA_SQL}),
v AS (SELECT e.cnpj_basico, {_errors_sql(checks)} AS erros
      FROM e LEFT JOIN s ON e.cnpj_basico = s.cnpj_basico JOIN c ON e.cnpj_basico = c.cnpj_basico
      LEFT JOIN municipio mu ON e.codigo_municipio = mu.cod_mn_dados_abertos)
SELECT cnpj_basico, len(erros) = 0 AS valido, erros FROM v
"""


VALIDATE_PANEL_SQL = _validate_panel_sql()

VALIDATE_MUNICIPIO_LOOKUP_SQL = f"""
WITH p AS (SELECT * FROM (VALUES {", ".join(f"({k}, '{v}')" for k, v in STATE_NUMBERS.items())}) t(n, s)),
v AS (SELECT m.codigo, list_sort(list_distinct(list_filter([
    {_fail('NOT m.codigo BETWEEN 1000000 AND 9999999 OR m.codigo IS NULL', 'codigo:value_error')},
    {_fail("m.nome IS NULL OR length(trim(m.nome)) < 2", 'nome:string_too_short')},
    {_fail('m.uf NOT IN (SELECT n FROM p) OR m.uf IS NULL', 'uf:value_error')},
    {_fail(f'm.sigla_uf NOT IN ({_STATES_SQL}) OR m.sigla_uf IS NULL', 'sigla_uf:value_error')},
    {_fail(f'm.uf IN (SELECT n FROM p) AND m.sigla_uf IN ({_STATES_SQL}) AND '
           '(SELECT s FROM p WHERE p.n = m.uf) <> m.sigla_uf', 'sigla_uf:value_error')}],
    lambda x: x IS NOT NULL))) AS erros FROM municipio m)
SELECT codigo, len(erros) = 0 AS valido, erros FROM v
"""

_CNAE_DESCS = ("desc_secao", "desc_divisao", "desc_grupo", "desc_classe", "desc_subclasse")

VALIDATE_CNAE_LOOKUP_SQL = f"""
WITH v AS (SELECT id_subclasse, list_sort(list_distinct(list_filter([
    {_fail("NOT regexp_full_match(id_secao, '[A-U]') OR id_secao IS NULL", 'id_secao:value_error')},
    {_fail('NOT id_divisao BETWEEN 1 AND 99 OR id_divisao IS NULL', 'id_divisao:value_error')},
    {_fail('NOT id_grupo BETWEEN 10 AND 999 OR id_grupo IS NULL', 'id_grupo:value_error')},
    {_fail('NOT id_classe BETWEEN 1000 AND 9999 OR id_classe IS NULL', 'id_classe:value_error')},
    {_fail('NOT id_subclasse BETWEEN 100000 AND 9999999 OR id_subclasse IS NULL', 'id_subclasse:value_error')},
    {_fail('NOT starts_with(CAST(id_classe AS VARCHAR), CAST(id_grupo AS VARCHAR))', 'id_classe:value_error')},
    {_fail('NOT starts_with(CAST(id_subclasse AS VARCHAR), CAST(id_classe AS VARCHAR))', 'id_subclasse:value_error')},
    {", ".join(_fail(f"{d} IS NULL", f"{d}:missing") + ", " + _fail(f"length(trim({d})) < 3", f"{d}:string_too_short")
               for d in _CNAE_DESCS)}], lambda x: x IS NOT NULL))) AS erros FROM cnae)
SELECT id_subclasse, len(erros) = 0 AS valido, erros FROM v
"""

def _business_rules_estabelecimento_sql() -> str:
    from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL
    flagged = CLEAN_ESTABELECIMENTO_SQL.replace(
        "FROM (SELECT * FROM estabelecimento WHERE",
        f", upper({_raw_strip_sql('uf')}) AS uf_bruta FROM (SELECT * FROM estabelecimento WHERE", 1)
    rules = _first_failure_sql([
        ("cnpj_basico IS NOT NULL AND NOT cnpj_basico BETWEEN 1 AND 99999999", "cnpj_basico"),
        (f"coalesce(cnpj_completo, '') <> '' AND NOT {cnpj_valid_sql('cnpj_completo')}", "cnpj_completo"),
        (f"coalesce(uf_bruta, '') <> '' AND uf_bruta NOT IN ({_STATES_SQL}, 'EX')", "uf"),
        ("coalesce(cep, '') <> '' AND NOT regexp_full_match(cep, '[0-9]{8}')", "cep"),
        ("matriz_filial IS NOT NULL AND matriz_filial NOT IN (1, 2)", "matriz_filial"),
    ])
    return f"SELECT cnpj_completo, {rules} AS primeiro_erro FROM ({flagged})"


BUSINESS_RULES_ESTABELECIMENTO_SQL = _business_rules_estabelecimento_sql()


def _repair_sql() -> str:
    def s(c):
        return _raw_strip_sql(c)

    def padded(c, n):
        d = f"regexp_replace({s(c)}, '[^0-9]', '', 'g')"
        cut = f"(CASE WHEN length({d}) >= {n} THEN substr({d}, 1, {n}) ELSE lpad({d}, {n}, '0') END)"
        return f"(CASE WHEN {s(c)} <> '' THEN {cut} ELSE {s(c)} END)"

    def nn(e):
        return f"nullif({e}, '')"

    rep = {
        "cnpj_basico": nn(f"nullif({padded('cnpj_basico', 8)}, '00000000')"),
        "cnpj_ordem": nn(padded("cnpj_ordem", 4)),
        "cnpj_dv": nn(padded("cnpj_dv", 2)),
        "cep": nn(padded("cep", 8)),
        "uf": nn(f"substr(upper(regexp_replace({s('uf')}, '[^\\pL]', '', 'g')), 1, 2)"),
        "nome_fantasia": nn(f"upper({s('nome_fantasia')})"),
        "nome_cidade_exterior": nn(f"upper({s('nome_cidade_exterior')})"),
    }
    order = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "cep", "uf", "nome_fantasia", "nome_cidade_exterior")
    changed = ", ".join(f"CASE WHEN {rep[f]} IS DISTINCT FROM {s(f)} THEN '{f}' END" for f in sorted(order))
    cols = ", ".join(f"{rep[c]} AS {c}" for c in order)
    return (f"SELECT {cols}, list_sort(list_filter([{changed}], lambda x: x IS NOT NULL)) AS corrigidos "
            f"FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento)")


REPAIR_ESTABELECIMENTO_SQL = _repair_sql()


def _emp_checks_on(prefix: str) -> str:
    """The company schema checks as one SQL error list over columns `<prefix><name>`."""
    def c(name):
        return prefix + name
    stripped = f"length(trim({c('razao_social')}))"
    checks = [
        _fail(f"{c('cnpj_basico')} IS NULL", "cnpj_basico:missing"),
        _fail(f"{c('cnpj_basico')} < 10000000", "cnpj_basico:greater_than_equal"),
        _fail(f"{c('cnpj_basico')} > 99999999", "cnpj_basico:less_than_equal"),
        _fail(f"{c('razao_social')} IS NULL", "razao_social:missing"),
        _fail(f"{stripped} < 3", "razao_social:string_too_short"),
        _fail(f"{stripped} > 500", "razao_social:string_too_long"),
        _fail(f"{c('natureza_juridica')} < 1", "natureza_juridica:greater_than_equal"),
        _fail(f"{c('natureza_juridica')} > 9999", "natureza_juridica:less_than_equal"),
        _fail(f"{c('qualificacao_responsavel')} < 1", "qualificacao_responsavel:greater_than_equal"),
        _fail(f"{c('qualificacao_responsavel')} > 99", "qualificacao_responsavel:less_than_equal"),
        _fail(f"{c('capital_social')} < 0", "capital_social:greater_than_equal"),
        _fail(f"{c('porte_empresa')} < 1", "porte_empresa:greater_than_equal"),
        _fail(f"{c('porte_empresa')} > 5", "porte_empresa:less_than_equal"),
        _fail(f"length({c('ente_federativo_responsavel')}) > 100", "ente_federativo_responsavel:string_too_long"),
    ]
    base = _errors_sql(checks)
    return (f"CASE WHEN len({base}) = 0 AND {c('porte_empresa')} = 1 AND {c('capital_social')} > 1000000 "
            f"THEN ['capital_social:value_error'] ELSE {base} END")


def _outcomes_sql() -> str:
    root_txt = "regexp_replace(CAST(cnpj_basico AS VARCHAR), '[^0-9]', '', 'g')"
    root = f"TRY_CAST(CASE WHEN length({root_txt}) >= 8 THEN substr({root_txt}, 1, 8) ELSE lpad({root_txt}, 8, '0') END AS BIGINT)"
    return f"""
WITH b AS (SELECT *, len({_emp_checks_on('')}) = 0 AS ok1 FROM ({_cleaned_sql('empresa')})),
r AS (SELECT *, nullif({root}, 0) AS r_cnpj_basico, nullif(upper(trim(razao_social)), '') AS r_razao_social,
             natureza_juridica AS r_natureza_juridica, qualificacao_responsavel AS r_qualificacao_responsavel,
             abs(capital_social) AS r_capital_social, porte_empresa AS r_porte_empresa,
             nullif(trim(ente_federativo_responsavel), '') AS r_ente_federativo_responsavel FROM b),
v AS (SELECT *, len({_emp_checks_on('r_')}) = 0 AS ok2 FROM r)
SELECT CASE WHEN NOT ok1 AND ok2 THEN r_cnpj_basico ELSE cnpj_basico END AS cnpj_basico,
       CASE WHEN NOT ok1 AND ok2 THEN r_razao_social ELSE razao_social END AS razao_social,
       CASE WHEN NOT ok1 AND ok2 THEN r_capital_social ELSE capital_social END AS capital_social,
       porte_empresa,
       CASE WHEN ok1 THEN 'valid' WHEN ok2 THEN 'corrected' ELSE 'invalid' END AS outcome
FROM v
"""


CLEAN_VALIDATED_EMPRESA_SQL = f"SELECT * FROM ({_outcomes_sql()}) WHERE outcome <> 'invalid'"

CLEANING_REPORT_SQL = f"""
WITH o AS ({_outcomes_sql()}),
a AS (SELECT count(*) AS originais, count(*) FILTER (WHERE outcome = 'corrected') AS corrigidas,
             count(*) FILTER (WHERE outcome = 'invalid') AS removidas FROM o)
SELECT originais, originais - removidas AS mantidas, removidas, corrigidas,
       CASE WHEN corrigidas + removidas = 0 THEN 0.0 ELSE round(100.0 * corrigidas / (corrigidas + removidas), 2) END
         AS taxa_correcao,
       CASE WHEN originais = 0 THEN 0.0 ELSE round(100.0 * (originais - removidas) / originais, 2) END AS taxa_sucesso
FROM a
"""

SAMPLE_OUTCOMES_SQL = f"""
WITH o AS ({_outcomes_sql()}),
r AS (SELECT outcome, CAST(row_number() OVER (PARTITION BY outcome ORDER BY cnpj_basico ASC NULLS LAST, razao_social)
                            AS INTEGER) AS posicao, cnpj_basico, razao_social FROM o)
SELECT * FROM r WHERE (outcome = 'corrected' AND posicao <= 10) OR (outcome <> 'corrected' AND posicao <= 5)
"""

# Shortest round-trip text of the double (as Python's str() writes it).
_CAPITAL_TEXT = "CAST(capital_social AS VARCHAR)"

ERROR_DETAILS_SQL = f"""
WITH e AS (SELECT *, unnest({_emp_checks_on('')}) AS erro FROM ({_cleaned_sql('empresa')}))
SELECT cnpj_basico, split_part(erro, ':', 1) AS campo, split_part(erro, ':', 2) AS tipo,
  CASE split_part(erro, ':', 1)
    WHEN 'cnpj_basico' THEN CAST(cnpj_basico AS VARCHAR) WHEN 'razao_social' THEN razao_social
    WHEN 'natureza_juridica' THEN CAST(natureza_juridica AS VARCHAR)
    WHEN 'qualificacao_responsavel' THEN CAST(qualificacao_responsavel AS VARCHAR)
    WHEN 'capital_social' THEN {_CAPITAL_TEXT}
    WHEN 'porte_empresa' THEN CAST(porte_empresa AS VARCHAR)
    WHEN 'ente_federativo_responsavel' THEN ente_federativo_responsavel END AS valor
FROM e
"""


def _audit_consistency_sql() -> str:
    from cadastra.plans.analytics import _date_sql
    from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL
    e, s, c = CLEAN_ESTABELECIMENTO_SQL, _cleaned_sql("simples"), _cleaned_sql("empresa")
    bad_date = (f"(data_situacao_cadastral IS NOT NULL AND {_date_sql('data_situacao_cadastral')} IS NULL) OR "
                f"(data_inicio_atividades IS NOT NULL AND {_date_sql('data_inicio_atividades')} IS NULL)")
    return f"""
WITH e AS ({e}), s AS ({s}), c AS ({c})
SELECT 'estabelecimento_sem_empresa' AS verificacao, count(*) AS problemas FROM e
  WHERE cnpj_basico IS NOT NULL AND cnpj_basico NOT IN (SELECT cnpj_basico FROM c WHERE cnpj_basico IS NOT NULL)
UNION ALL SELECT 'simples_sem_empresa', count(*) FROM s
  WHERE cnpj_basico IS NOT NULL AND cnpj_basico NOT IN (SELECT cnpj_basico FROM c WHERE cnpj_basico IS NOT NULL)
UNION ALL SELECT 'municipio_sem_lookup', count(*) FROM e
  WHERE codigo_municipio IS NOT NULL AND codigo_municipio NOT IN (SELECT cod_mn_dados_abertos FROM municipio)
UNION ALL SELECT 'cnae_sem_lookup', count(*) FROM e
  WHERE codigo_cnae IS NOT NULL AND codigo_cnae NOT IN (SELECT id_subclasse FROM cnae)
UNION ALL SELECT 'motivo_sem_lookup', count(*) FROM e
  WHERE codigo_motivo IS NOT NULL AND codigo_motivo NOT IN (SELECT codigo FROM motivo)
UNION ALL SELECT 'natureza_sem_lookup', count(*) FROM c
  WHERE natureza_juridica IS NOT NULL AND natureza_juridica NOT IN (SELECT codigo FROM natureza_juridica)
UNION ALL SELECT 'data_invalida', count(*) FROM e WHERE {bad_date}
UNION ALL SELECT 'exclusao_antes_opcao', count(*) FROM s
  WHERE {_date_sql('data_opcao_simples')} IS NOT NULL AND {_date_sql('data_exclusao_simples')} IS NOT NULL
    AND {_date_sql('data_exclusao_simples')} < {_date_sql('data_opcao_simples')}
"""


AUDIT_CONSISTENCY_SQL = _audit_consistency_sql()

BUSINESS_RULES_SIMPLES_SQL = f"""
SELECT cnpj_basico, CASE
  WHEN cnpj_basico IS NULL OR cnpj_basico NOT BETWEEN 10000000 AND 99999999 THEN 'cnpj_basico'
  WHEN opcao_simples NOT IN ('', 'S', 'N') THEN 'opcao_simples'
  WHEN opcao_mei NOT IN ('', 'S', 'N') THEN 'opcao_mei' END AS primeiro_erro
FROM ({CLEAN_SIMPLES_SQL})
"""
