"""Due-diligence and compliance jobs, and the registry tables that may leave the organisation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadastra.functions.text import WHITESPACE
from cadastra.operators import diligence, sharing
from cadastra.plans.analytics import REGIME_SITUATION_SQL, regime_situation
from cadastra.plans.entities import CLEAN_EMPRESA_SQL, CLEAN_ESTABELECIMENTO_SQL, CLEAN_SOCIO_SQL, _int, _latest, _prep, _root, _strip_sql, _upper_strip, cleaned
from cadastra.session import work_dir
from cadastra.sources.tables import latest_snapshot, read_table


def person_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Every business of a person, as sole trader or as partner, for credit and due-diligence checks."""
    return diligence.person_businesses(cleaned(spark, root, "empresa"), cleaned(spark, root, "socio"))


def shared_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Companies that share an address, a phone or an e-mail, as leads to shell companies and hidden groups."""
    return diligence.shared_contacts(latest_snapshot(read_table(spark, root, "estabelecimento")))


def regime_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Companies in a simplified tax regime that their own records rule out, for compliance checks."""
    return diligence.regime_conflicts(regime_situation(spark, root), *(cleaned(spark, root, e) for e in ("empresa", "estabelecimento", "socio")))


def shareable_registry(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Companies and partners with personal ids masked, written to `<out>/compartilhavel/`, apart from the full tables."""
    folder = os.path.join(out_root or work_dir(spark, "saida"), "compartilhavel")
    tables = {"empresa": sharing.shareable_companies, "socio": sharing.shareable_partners}
    for entity, prepare in tables.items():
        prepare(latest_snapshot(read_table(spark, root, entity))).write.mode("overwrite").parquet(os.path.join(folder, entity))
    return spark.read.parquet(*[os.path.join(folder, entity) for entity in tables])


# ------------------------------------------------------------------ reference SQL


def _spaced_sql(expr: str) -> str:
    return _strip_sql(f"regexp_replace({expr}, '[{WHITESPACE}]+', ' ', 'g')")


def _digits_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def _masked_name_sql(column: str) -> str:
    """Masks twice, because neighbouring ids share the character between them."""
    text = _upper_strip(_prep(column))
    for _ in range(2):
        text = f"regexp_replace({text}, '(^|[^0-9])[0-9]{{3}}([0-9]{{6}})[0-9]{{2}}($|[^0-9])', '\\1***\\2**\\3', 'g')"
        text = f"regexp_replace({text}, '(^|[^0-9])[0-9]{{3}}\\.([0-9]{{3}})\\.([0-9]{{3}})-[0-9]{{2}}($|[^0-9])', '\\1***\\2\\3**\\4', 'g')"
    return text


def _masked_id_sql(column: str) -> str:
    d = _digits_sql(_prep(column))
    return f"WHEN length({d}) = 11 THEN '***' || substr({d}, 4, 6) || '**' WHEN length({d}) = 6 THEN '***' || {d} || '**'"


PERSON_BUSINESSES_SQL = f"""
WITH a AS (SELECT razao_social AS nome, substr(cpf_extraido, 4, 6) AS digitos, cnpj_basico, true AS t, false AS s FROM ({CLEAN_EMPRESA_SQL})
  UNION ALL SELECT nome_socio, CASE length(cnpj_cpf_socio) WHEN 11 THEN substr(cnpj_cpf_socio, 4, 6) WHEN 6 THEN cnpj_cpf_socio END, cnpj_basico, false, true
  FROM ({CLEAN_SOCIO_SQL}) WHERE identificador_socio = 2),
b AS (SELECT {_spaced_sql('nome')} AS nome, digitos, cnpj_basico, bool_or(t) AS titular, bool_or(s) AS socio FROM a
      WHERE {_spaced_sql('nome')} <> '' AND digitos <> '000000' AND cnpj_basico IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY nome, digitos) AS empresas FROM b
"""

_ADDRESS_SQL = " || '|' || ".join(f"coalesce({_prep(f)}, '')" for f in diligence.ADDRESS)

SHARED_CONTACTS_SQL = f"""
WITH l AS (SELECT *, {_root()} AS r FROM {_latest('estabelecimento')}),
c AS ({" UNION ALL ".join(f'''SELECT 'telefone' AS tipo, {_digits_sql(_prep(f"ddd_{i}"))} || {_digits_sql(_prep(f"telefone_{i}"))} AS contato, r FROM l
        WHERE {_digits_sql(_prep(f"ddd_{i}"))} <> '' AND {_digits_sql(_prep(f"telefone_{i}"))} <> \'\'''' for i in (1, 2))}
  UNION ALL SELECT 'email', lower({_prep('correio_eletronico')}), r FROM l WHERE contains({_prep('correio_eletronico')}, '@')
  UNION ALL SELECT 'endereco', {_spaced_sql(f"upper({_ADDRESS_SQL})")}, r FROM l
        WHERE {_prep('municipio')} IS NOT NULL AND {_prep('logradouro')} IS NOT NULL AND regexp_matches({_prep('numero')}, '[0-9]')),
d AS (SELECT DISTINCT tipo, contato, r AS cnpj_basico FROM c WHERE r IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY tipo, contato) AS empresas FROM d QUALIFY empresas > 1
"""

REGIME_CONFLICTS_SQL = f"""
WITH r AS ({REGIME_SITUATION_SQL}), e AS ({CLEAN_EMPRESA_SQL}), t AS ({CLEAN_ESTABELECIMENTO_SQL}), p AS ({CLEAN_SOCIO_SQL}),
a AS (SELECT cnpj_basico, 'simples' AS regime FROM r WHERE situacao_simples = 'Ativo' UNION SELECT cnpj_basico, 'mei' FROM r WHERE situacao_mei = 'Ativo'),
c AS (SELECT cnpj_basico, 'simples' AS regime, 'sociedade anônima' AS conflito FROM e WHERE natureza_juridica IN (2046, 2054)
  UNION SELECT cnpj_basico, 'simples', 'sócio pessoa jurídica' FROM p WHERE identificador_socio = 1
  UNION SELECT cnpj_basico, 'mei', 'mais de um estabelecimento' FROM t WHERE codigo_situacao IS DISTINCT FROM 8
        GROUP BY cnpj_basico HAVING count(DISTINCT cnpj_completo) > 1
  UNION SELECT cnpj_basico, 'mei', 'tem sócio' FROM p
  UNION SELECT cnpj_basico, 'mei', 'outra natureza jurídica' FROM e WHERE natureza_juridica <> 2135)
SELECT c.* FROM c JOIN a USING (cnpj_basico, regime)
"""

SHAREABLE_REGISTRY_SQL = f"""
SELECT 'empresa' AS origem, {_root()} AS cnpj_basico, {_masked_name_sql('razao_social')} AS nome, CAST(NULL AS VARCHAR) AS documento,
  CAST(NULL AS VARCHAR) AS representante, CAST(NULL AS VARCHAR) AS documento_representante FROM {_latest('empresa')}
UNION ALL SELECT 'socio', {_root()}, {_masked_name_sql('nome_socio')},
  CASE {_masked_id_sql('cnpj_cpf_socio')} WHEN length({_digits_sql(_prep('cnpj_cpf_socio'))}) = 14 AND {_int(_prep('identificador_socio'))} = 1
       THEN {_digits_sql(_prep('cnpj_cpf_socio'))} END,
  {_masked_name_sql('nome_representante')}, CASE {_masked_id_sql('representante_legal')} END FROM {_latest('socio')}
"""
