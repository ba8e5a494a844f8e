"""Enrichment jobs and analytical reports over the cleaned registry.

Reports aggregate with map-side partial aggregation; joins between two big
tables pre-aggregate each side to (key, category) counts first, so a root that
holds a large share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions.dates import parse_yyyymmdd
from cadastra.functions.text import contains_any
from cadastra.operators import cleanse, enrich, reports
from cadastra.plans import entities
from cadastra.plans.entities import cleaned
from cadastra.sources.tables import read_table, snapshot_lines


def _table(spark, root, name):
    return read_table(spark, root, name)


# ------------------------------------------------------------ option jobs


def normalize_simples_options(spark: SparkSession, root: str, as_int: bool = False) -> DataFrame:
    return cleanse.normalize_simples_options(cleaned(spark, root, "simples"), as_int)


def regime_flags(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.regime_flags(normalize_simples_options(spark, root))


def regime_situation(spark: SparkSession, root: str, variant: str = "entity") -> DataFrame:
    return cleanse.regime_situation(normalize_simples_options(spark, root), variant)


def normalize_partner_records(spark: SparkSession, root: str) -> DataFrame:
    out = cleanse.normalize_partner_records(cleaned(spark, root, "socio"))
    return out.select("cnpj_basico", "cnpj_cpf_socio", "nome_socio", "representante_legal",
                      "nome_representante", "pais")


def normalize_establishment_records(spark: SparkSession, root: str, min_root: int = 1) -> DataFrame:
    lines = snapshot_lines(_table(spark, root, "estabelecimento"), None)
    return cleanse.normalize_establishment_records(lines, min_root)


def compact_schema(spark: SparkSession, root: str, table: str = "estabelecimento") -> DataFrame:
    """Per column: whether it holds any value and whether all values are 64-bit integers.

    One aggregate pass computes, for every column, its non-NULL count and its
    count of integer-shaped values; the result is unpivoted to one row per column.
    """
    df = _table(spark, root, table)
    aggs = []
    for c in df.columns:
        v = F.col(c).cast("string")
        v = F.when(~v.isin("", "NULL", "null"), v)
        aggs.append(F.count(v).alias(f"n__{c}"))
        aggs.append(F.count_if(v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()).alias(f"i__{c}"))
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"n__{c}").alias("n"), F.col(f"i__{c}").alias("i"))
                     for c in df.columns])
    flat = agg.select(F.inline(rows))
    return flat.select(
        "coluna",
        (F.col("n") > 0).alias("mantida"),
        F.when(F.col("n") == 0, F.lit(None).cast("string"))
        .when(F.col("i") == F.col("n"), F.lit("bigint")).otherwise(F.lit("string")).alias("tipo"),
    )


# --------------------------------------------------------------- enrichment


def enrich_activity(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_activity(cleaned(spark, root, "estabelecimento"), _table(spark, root, "cnae"))


def enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_geography(cleaned(spark, root, "estabelecimento"), _table(spark, root, "municipio"))


def enrich_reason(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_reason(_table(spark, root, "motivo"))


def enrich_legal_nature(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_legal_nature(_table(spark, root, "natureza_juridica"))


def enrich_partner_role(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_partner_role(_table(spark, root, "qualificacao_socios"))


def partner_authority(spark: SparkSession, root: str) -> DataFrame:
    """Every partner with the rank, abbreviation and decision power of their role."""
    return enrich.partner_authority(cleaned(spark, root, "socio"), read_table(spark, root, "qualificacao_socios"))


def format_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return enrich.format_identifiers(cleaned(spark, root, "estabelecimento"), cleaned(spark, root, "socio"))


def entity_flags(spark: SparkSession, root: str) -> DataFrame:
    return enrich.entity_flags(cleaned(spark, root, "empresa"), cleaned(spark, root, "estabelecimento"),
                               cleaned(spark, root, "socio"))


# ------------------------------------------------------------------ reports


def establishments_by_section_region(spark: SparkSession, root: str) -> DataFrame:
    est = cleaned(spark, root, "estabelecimento").where(F.col("codigo_situacao") == 2)
    act = enrich.activity_lookup(_table(spark, root, "cnae")).select("_subclasse", "secao")
    geo = enrich.geography_lookup(_table(spark, root, "municipio")).select("_cod", "regiao")
    j = est.join(act, est["codigo_cnae"] == act["_subclasse"], "left") \
        .join(geo, est["codigo_municipio"] == geo["_cod"], "left")
    return j.groupBy("secao", F.coalesce(F.col("regiao"), F.lit("Desconhecida")).alias("regiao")).agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_distinct("cnpj_basico").alias("raizes"),
    )


def closures_by_reason_year(spark: SparkSession, root: str) -> DataFrame:
    est = cleaned(spark, root, "estabelecimento")
    d = parse_yyyymmdd(F.col("data_situacao_cadastral"))
    closed = est.where((F.col("codigo_situacao") == 8) & d.isNotNull()).select(
        F.year(d).alias("ano"), "codigo_motivo")
    cats = enrich.enrich_reason(_table(spark, root, "motivo")).select(
        F.col("codigo").alias("_cod"), F.col("categoria").alias("_cat"))
    j = closed.join(cats, closed["codigo_motivo"] == cats["_cod"], "left")
    return j.groupBy("ano", F.coalesce(F.col("_cat"), F.lit("Desconhecido")).alias("categoria")).agg(
        F.count(F.lit(1)).alias("baixas"))


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose Simples or MEI option changed between the two latest monthly files.

    One aggregate per root covers both months; of several lines of a root in one month, a yes counts.
    """
    lines = _table(spark, root, "simples_mensal")
    months = [r[0] for r in lines.select("snapshot").distinct().orderBy(F.desc("snapshot")).limit(2).collect()]
    new, old = (months + [None, None])[:2]
    rows = cleanse.clean_entity(lines.where(F.col("snapshot").isin(months)), "simples", keep=("snapshot",))
    rows = rows.where(F.col("cnpj_basico").isNotNull()).select("cnpj_basico", "snapshot", F.inline(F.array(
        F.struct(F.lit("simples").alias("regime"), cleanse.normalize_option(F.col("opcao_simples")).alias("opcao")),
        F.struct(F.lit("mei").alias("regime"), cleanse.normalize_option(F.col("opcao_mei")).alias("opcao")))))
    both = rows.groupBy("cnpj_basico", "regime").agg(
        F.max(F.when(F.col("snapshot") == F.lit(old), F.col("opcao"))).alias("antes"),
        F.max(F.when(F.col("snapshot") == F.lit(new), F.col("opcao"))).alias("depois"))
    direction = F.when(F.col("depois") == "S", F.lit("entrada")).otherwise(F.lit("saída"))
    return both.where(F.col("antes") != F.col("depois")).withColumn("direcao", direction)


def partner_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Partners per state of their company's head offices, role category and age band.

    Partners are counted per root, role and band before the join with the head offices.
    """
    roles = enrich.enrich_partner_role(_table(spark, root, "qualificacao_socios")).select(
        F.col("codigo").alias("_q"), F.col("categoria").alias("_papel"))
    soc = cleaned(spark, root, "socio")
    soc = soc.join(roles, soc["qualificacao_socio"] == roles["_q"], "left").groupBy(
        "cnpj_basico", F.coalesce("_papel", F.lit("Desconhecida")).alias("papel"), "faixa_etaria").agg(F.count(F.lit(1)).alias("n"))
    heads = cleaned(spark, root, "estabelecimento").where((F.col("matriz_filial") == 1) & F.col("uf").isNotNull())
    heads = heads.where(F.col("cnpj_basico").isNotNull()).select("cnpj_basico", "uf").distinct()
    return soc.join(heads, "cnpj_basico", "left").groupBy("uf", "papel", "faixa_etaria").agg(F.sum("n").alias("socios"))


def partner_role_mix_by_legal_nature(spark: SparkSession, root: str) -> DataFrame:
    """Partner role categories per legal-nature category over partners joined to companies.

    Both sides are first counted per (root, category), so the join moves at most
    one row per root and category instead of every partner line.
    """
    roles = enrich.enrich_partner_role(_table(spark, root, "qualificacao_socios")).select(
        F.col("codigo").alias("_q"), F.col("categoria").alias("_papel"))
    natures = enrich.enrich_legal_nature(_table(spark, root, "natureza_juridica")).select(
        F.col("codigo").alias("_n"), F.col("categoria").alias("_nat"))
    soc = cleaned(spark, root, "socio").where(F.col("cnpj_basico").isNotNull())
    soc = soc.join(roles, soc["qualificacao_socio"] == roles["_q"], "left").select(
        "cnpj_basico", F.coalesce(F.col("_papel"), F.lit("Desconhecida")).alias("papel"))
    emp = cleaned(spark, root, "empresa").where(F.col("cnpj_basico").isNotNull())
    emp = emp.join(natures, emp["natureza_juridica"] == natures["_n"], "left").select(
        "cnpj_basico", F.coalesce(F.col("_nat"), F.lit("Desconhecida")).alias("natureza"))
    s = soc.groupBy("cnpj_basico", "papel").agg(F.count(F.lit(1)).alias("ns"))
    e = emp.groupBy("cnpj_basico", "natureza").agg(F.count(F.lit(1)).alias("ne"))
    mix = s.join(e, "cnpj_basico").groupBy("natureza", "papel").agg(F.sum(F.col("ns") * F.col("ne")).alias("socios"))
    per_nature = Window.partitionBy("natureza")
    return mix.select("natureza", "papel", "socios",
                      F.round(F.lit(100.0) * F.col("socios") / F.sum("socios").over(per_nature), 2).alias("percentual"))


def count_categories(spark: SparkSession, root: str) -> DataFrame:
    """Legal natures per thousand band and roles matching keyword groups; zero counts kept."""
    nat = _table(spark, root, "natureza_juridica")
    code = F.col("codigo")
    bands = {"1000s": code.between(1000, 1999), "2000s": code.between(2000, 2999),
             "3000s": code.between(3000, 3999), "4000+": code >= 4000}
    qual = _table(spark, root, "qualificacao_socios")
    low = F.lower(F.col("descricao"))
    kinds = {"socio": low.contains("sócio"),
             "gestao": contains_any(low, ("administrador", "diretor", "presidente", "gerente")),
             "exterior": low.contains("exterior")}

    def counted(df: DataFrame, group: str, conds: dict) -> DataFrame:
        agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, c in enumerate(conds.values())])
        rows = F.array(*[F.struct(F.lit(group).alias("grupo"), F.lit(k).alias("categoria"),
                                  F.col(f"c{i}").alias("quantidade")) for i, k in enumerate(conds)])
        return agg.select(F.inline(rows))

    return counted(nat, "natureza", bands).unionByName(counted(qual, "qualificacao", kinds))


def profile_codes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct codes (NULL is one), smallest and largest code of each code column; one pass per table."""
    def profiles(df: DataFrame, *columns: str) -> DataFrame:
        rows = F.array(*[F.struct(
            F.lit(c).alias("coluna"), F.count(F.lit(1)).alias("linhas"),
            (F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))).cast("bigint").alias("distintos"),
            F.min(c).cast("int").alias("minimo"), F.max(c).cast("int").alias("maximo")) for c in columns])
        return df.agg(rows.alias("_perfis")).select(F.inline("_perfis"))

    est = cleaned(spark, root, "estabelecimento")
    return profiles(est, "codigo_cnae", "codigo_motivo", "codigo_municipio").unionByName(
        profiles(cleaned(spark, root, "empresa"), "natureza_juridica"))


def search_lookup_rows(lookup: DataFrame, table: str, codes: list[int] | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Rows by code list, or by a case-insensitive (Unicode) regex anywhere in the description."""
    code, desc = ("id_subclasse", "desc_subclasse") if table == "cnae" else ("codigo", "descricao")
    rows = lookup.select(F.col(code).cast("int").alias("codigo"), F.col(desc).alias("descricao"))
    if codes is not None:
        return rows.where(F.col("codigo").isin(*codes))
    if pattern is not None:
        return rows.where(F.coalesce(F.col("descricao").rlike("(?iu)" + pattern), F.lit(False)))
    raise ValueError("give codes or pattern")


def search_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The two standard searches: natures by code list, partner roles by 'sócio'."""
    by_code = search_lookup_rows(_table(spark, root, "natureza_juridica"), "natureza_juridica",
                                 codes=[2062, 2135, 9999])
    by_text = search_lookup_rows(_table(spark, root, "qualificacao_socios"), "qualificacao_socios",
                                 pattern="sócio")
    return by_code.unionByName(by_text)


def preview_lookup(spark: SparkSession, root: str, lookup: str = "natureza_juridica", n: int = 10) -> DataFrame:
    df = _table(spark, root, lookup).select(F.col("codigo").cast("int").alias("codigo"), "descricao")
    return reports.top_k(df, [F.asc("codigo")], n).select("posicao", "codigo", "descricao")


def secondary_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    est = cleaned(spark, root, "estabelecimento")
    items = F.transform(F.split(F.col("cnae_secundaria"), ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    codes = F.array_distinct(F.transform(F.filter(items, lambda x: x.rlike(r"^[0-9]+$")),
                                         lambda x: x.try_cast("int")))
    listed = est.select(F.explode(F.filter(codes, lambda x: x.isNotNull())).alias("codigo_cnae"))
    counts = listed.groupBy("codigo_cnae").agg(F.count(F.lit(1)).alias("estabelecimentos"))
    desc = _table(spark, root, "cnae").dropDuplicates(["id_subclasse"]).select(
        F.col("id_subclasse").alias("_c"), F.col("desc_subclasse").alias("descricao"))
    return counts.join(desc, counts["codigo_cnae"] == desc["_c"], "left").select(
        "codigo_cnae", "estabelecimentos", "descricao")


def openings_by_month_state(spark: SparkSession, root: str) -> DataFrame:
    est = cleaned(spark, root, "estabelecimento")
    d = parse_yyyymmdd(F.col("data_inicio_atividades"))
    return est.where(d.isNotNull()).groupBy(F.date_format(d, "yyyy-MM").alias("mes"), "uf").agg(
        F.count(F.lit(1)).alias("aberturas"),
        F.count_if(F.col("codigo_situacao") == 2).alias("ativas"),
    )


def regime_tenure(spark: SparkSession, root: str) -> DataFrame:
    sim = cleaned(spark, root, "simples")
    opt, exc = parse_yyyymmdd(F.col("data_opcao_simples")), parse_yyyymmdd(F.col("data_exclusao_simples"))
    rows = sim.where(opt.isNotNull() & exc.isNotNull() & (exc >= opt)).select(
        F.year(opt).alias("ano_opcao"), F.datediff(exc, opt).alias("dias"))
    return rows.groupBy("ano_opcao").agg(
        F.count(F.lit(1)).alias("exclusoes"),
        F.avg("dias").alias("dias_medio"),
        F.max("dias").cast("int").alias("dias_max"),
    )


def branch_counts_per_company(spark: SparkSession, root: str) -> DataFrame:
    est = cleaned(spark, root, "estabelecimento").where(F.col("cnpj_basico").isNotNull())
    return est.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("matriz_filial") == 1).alias("matrizes"),
        F.count_if(F.col("matriz_filial") == 2).alias("filiais"),
        F.count_if(F.col("codigo_situacao") == 2).alias("ativas"),
        F.count_distinct("uf").alias("ufs"),
    )


def multi_company_partners(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    soc = cleaned(spark, root, "socio").where(F.col("nome_socio").isNotNull() & F.col("cnpj_cpf_socio").isNotNull())
    per_partner = soc.groupBy("nome_socio", "cnpj_cpf_socio").agg(F.count_distinct("cnpj_basico").alias("empresas"))
    order = [F.desc("empresas"), F.asc("nome_socio"), F.asc("cnpj_cpf_socio")]
    return reports.top_k(per_partner, order, k).select("posicao", "nome_socio", "cnpj_cpf_socio", "empresas")


def nature_band(code) -> F.Column:
    return (
        F.when(code.between(1000, 1999), F.lit("1000s"))
        .when(code.between(2000, 2999), F.lit("2000s"))
        .when(code.between(3000, 3999), F.lit("3000s"))
        .when(code >= 4000, F.lit("4000+"))
        .otherwise(F.lit("outra"))
    )


def capital_by_size_and_nature(spark: SparkSession, root: str) -> DataFrame:
    """Companies and their capital by size class and legal-nature band. A total of more than 20 digits before the point is NULL."""
    return capital_totals(cleaned(spark, root, "empresa"))


def capital_totals(companies: DataFrame) -> DataFrame:
    cents = F.col("capital_social").try_cast("decimal(38,2)")
    agg = companies.groupBy("porte_empresa", nature_band(F.col("natureza_juridica")).alias("faixa_natureza")).agg(
        F.count(F.lit(1)).alias("empresas"),
        F.count("capital_social").alias("com_capital"),
        F.count(cents).alias("_somados"),
        F.try_sum(cents).alias("_total"),
    )
    total = F.when(F.col("_somados") == F.col("com_capital"), F.col("_total").try_cast("decimal(22,2)"))
    return agg.select(
        "porte_empresa", "faixa_natureza", "empresas", "com_capital",
        total.alias("capital_total"),
        F.when(F.col("com_capital") > 0, F.round(total / F.col("com_capital"), 2)).cast("decimal(22,2)")
        .alias("capital_medio"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the same reports over the raw tables (views); tests
# compare them with the Spark jobs.


def _cleaned_sql(entity: str) -> str:
    from cadastra.plans import entities
    return {"empresa": entities.CLEAN_EMPRESA_SQL, "estabelecimento": entities.CLEAN_ESTABELECIMENTO_SQL,
            "socio": entities.CLEAN_SOCIO_SQL, "simples": entities.CLEAN_SIMPLES_SQL}[entity]


def _date_sql(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') AND substr({col}, 1, 4) <> '0000' " \
           f"THEN TRY_STRPTIME({col}, '%Y%m%d')::DATE END)"


_OPTION_SQL = """CASE WHEN upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('S','SIM','YES','1','TRUE','VERDADEIRO')
  THEN 'S' WHEN upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('N','NAO','NÃO','NO','0','FALSE','FALSO')
  THEN 'N' END"""

NORMALIZE_SIMPLES_OPTIONS_SQL = f"""
SELECT cnpj_basico, {_OPTION_SQL.format(c='opcao_simples')} AS opcao_simples, data_opcao_simples,
       data_exclusao_simples, {_OPTION_SQL.format(c='opcao_mei')} AS opcao_mei, data_opcao_mei, data_exclusao_mei
FROM ({_cleaned_sql('simples')})
"""

REGIME_FLAGS_SQL = f"""
SELECT cnpj_basico,
  CASE opcao_simples WHEN 'S' THEN 'ATIVO' WHEN 'N' THEN 'INATIVO' ELSE 'INDEFINIDO' END AS status_simples,
  CASE opcao_mei WHEN 'S' THEN 'ATIVO' WHEN 'N' THEN 'INATIVO' ELSE 'INDEFINIDO' END AS status_mei
FROM ({NORMALIZE_SIMPLES_OPTIONS_SQL})
"""

_SITUATION_SQL = """CASE WHEN {o} IS NULL OR {o} = 'N' THEN 'Não optante'
  WHEN coalesce({a}, '') <> '' AND coalesce({x}, '') = '' THEN 'Ativo'
  WHEN coalesce({x}, '') <> '' THEN 'Excluído' ELSE 'Optante (sem data de opção)' END"""

REGIME_SITUATION_SQL = f"""
SELECT cnpj_basico,
  {_SITUATION_SQL.format(o='opcao_simples', a='data_opcao_simples', x='data_exclusao_simples')} AS situacao_simples,
  {_SITUATION_SQL.format(o='opcao_mei', a='data_opcao_mei', x='data_exclusao_mei')} AS situacao_mei
FROM ({NORMALIZE_SIMPLES_OPTIONS_SQL})
"""

OPENINGS_BY_MONTH_STATE_SQL = f"""
SELECT strftime({_date_sql('data_inicio_atividades')}, '%Y-%m') AS mes, uf, count(*) AS aberturas,
       count(*) FILTER (WHERE codigo_situacao = 2) AS ativas
FROM ({_cleaned_sql('estabelecimento')}) WHERE {_date_sql('data_inicio_atividades')} IS NOT NULL
GROUP BY ALL
"""

REGIME_TENURE_SQL = f"""
WITH r AS (SELECT {_date_sql('data_opcao_simples')} AS o, {_date_sql('data_exclusao_simples')} AS x
           FROM ({_cleaned_sql('simples')}))
SELECT CAST(year(o) AS INTEGER) AS ano_opcao, count(*) AS exclusoes, avg(x - o) AS dias_medio,
       CAST(max(x - o) AS INTEGER) AS dias_max
FROM r WHERE o IS NOT NULL AND x IS NOT NULL AND x >= o GROUP BY 1
"""

BRANCH_COUNTS_PER_COMPANY_SQL = f"""
SELECT cnpj_basico, count(*) AS total, count(*) FILTER (WHERE matriz_filial = 1) AS matrizes,
       count(*) FILTER (WHERE matriz_filial = 2) AS filiais, count(*) FILTER (WHERE codigo_situacao = 2) AS ativas,
       count(DISTINCT uf) AS ufs
FROM ({_cleaned_sql('estabelecimento')}) WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico
"""

MULTI_COMPANY_PARTNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT cnpj_basico) DESC, nome_socio, cnpj_cpf_socio) AS INTEGER)
         AS posicao, nome_socio, cnpj_cpf_socio, count(DISTINCT cnpj_basico) AS empresas
FROM ({_cleaned_sql('socio')}) WHERE nome_socio IS NOT NULL AND cnpj_cpf_socio IS NOT NULL
GROUP BY nome_socio, cnpj_cpf_socio ORDER BY posicao LIMIT 100
"""

_BAND_SQL = """CASE WHEN {c} BETWEEN 1000 AND 1999 THEN '1000s' WHEN {c} BETWEEN 2000 AND 2999 THEN '2000s'
  WHEN {c} BETWEEN 3000 AND 3999 THEN '3000s' WHEN {c} >= 4000 THEN '4000+' ELSE 'outra' END"""

CAPITAL_BY_SIZE_AND_NATURE_SQL = f"""
SELECT porte_empresa, {_BAND_SQL.format(c='natureza_juridica')} AS faixa_natureza, count(*) AS empresas,
       count(capital_social) AS com_capital,
       CAST(sum(round(CAST(capital_social AS DECIMAL(30,6)), 2)) AS DECIMAL(22,2)) AS capital_total,
       CAST(CASE WHEN count(capital_social) > 0 THEN
         round(sum(round(CAST(capital_social AS DECIMAL(30,6)), 2)) / count(capital_social), 2) END AS DECIMAL(22,2))
         AS capital_medio
FROM ({_cleaned_sql('empresa')}) GROUP BY ALL
"""

PROFILE_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS coluna, count(*) AS linhas,
  count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS distintos,
  CAST(min({col}) AS INTEGER) AS minimo, CAST(max({col}) AS INTEGER) AS maximo
FROM ({_cleaned_sql(ent)})""" for col, ent in (("codigo_cnae", "estabelecimento"), ("codigo_motivo", "estabelecimento"),
                                                ("codigo_municipio", "estabelecimento"),
                                                ("natureza_juridica", "empresa")))

COUNT_CATEGORIES_SQL = """
SELECT 'natureza' AS grupo, k AS categoria, n AS quantidade FROM (
  SELECT '1000s' AS k, count(*) FILTER (WHERE codigo BETWEEN 1000 AND 1999) AS n FROM natureza_juridica
  UNION ALL SELECT '2000s', count(*) FILTER (WHERE codigo BETWEEN 2000 AND 2999) FROM natureza_juridica
  UNION ALL SELECT '3000s', count(*) FILTER (WHERE codigo BETWEEN 3000 AND 3999) FROM natureza_juridica
  UNION ALL SELECT '4000+', count(*) FILTER (WHERE codigo >= 4000) FROM natureza_juridica)
UNION ALL
SELECT 'qualificacao', k, n FROM (
  SELECT 'socio' AS k, count(*) FILTER (WHERE contains(lower(descricao), 'sócio')) AS n FROM qualificacao_socios
  UNION ALL SELECT 'gestao', count(*) FILTER (WHERE regexp_matches(lower(descricao),
    'administrador|diretor|presidente|gerente')) FROM qualificacao_socios
  UNION ALL SELECT 'exterior', count(*) FILTER (WHERE contains(lower(descricao), 'exterior')) FROM qualificacao_socios)
"""

PREVIEW_LOOKUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY codigo) AS INTEGER) AS posicao, codigo, descricao
FROM natureza_juridica ORDER BY codigo LIMIT 10
"""

SEARCH_LOOKUP_SQL = """
SELECT codigo, descricao FROM natureza_juridica WHERE codigo IN (2062, 2135, 9999)
UNION ALL
SELECT codigo, descricao FROM qualificacao_socios WHERE regexp_matches(descricao, 'sócio', 'i')
"""

SECONDARY_ACTIVITY_COUNTS_SQL = f"""
WITH e AS (SELECT list_distinct(list_transform(
             list_filter(list_transform(string_split(cnae_secundaria, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                         lambda x: regexp_full_match(x, '[0-9]+')), lambda x: TRY_CAST(x AS INTEGER))) AS codes
           FROM ({_cleaned_sql('estabelecimento')})),
u AS (SELECT unnest(codes) AS codigo_cnae FROM e),
c AS (SELECT codigo_cnae, count(*) AS estabelecimentos FROM u WHERE codigo_cnae IS NOT NULL GROUP BY 1),
d AS (SELECT id_subclasse, any_value(desc_subclasse) AS descricao FROM cnae GROUP BY 1)
SELECT c.codigo_cnae, c.estabelecimentos, d.descricao FROM c LEFT JOIN d ON c.codigo_cnae = d.id_subclasse
"""


def _contains_any_sql(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


def _reason_category_sql(code: str, text: str) -> str:
    t = f"upper({text})"
    return (f"CASE WHEN {code} = 0 THEN 'Sem Motivo' "
            f"WHEN {_contains_any_sql(t, enrich.REASON_CLOSURE)} THEN 'Encerramento' "
            f"WHEN {_contains_any_sql(t, enrich.REASON_TRANSFORMATION)} THEN 'Transformação' "
            f"WHEN {_contains_any_sql(t, enrich.REASON_SUSPENSION)} THEN 'Suspensão' ELSE 'Outros' END")


def _role_category_sql(code: str, text: str) -> str:
    low = f"lower({text})"
    parts = [(enrich.ROLE_PARTNER, "Sócio"), (enrich.ROLE_MANAGEMENT, "Administração"), (enrich.ROLE_BOARD, "Conselho"),
             (enrich.ROLE_LEGAL, "Representação Legal"), (enrich.ROLE_FAMILY, "Familiar"),
             (enrich.ROLE_FOREIGN, "Exterior")]
    whens = " ".join(f"WHEN coalesce({_contains_any_sql(low, w)}, false) THEN '{label}'" for w, label in parts)
    return f"CASE WHEN {code} = 0 THEN 'Não Informada' {whens} ELSE 'Outros' END"


_NATURE_CATEGORY_SQL = """CASE WHEN codigo = 0 THEN 'Não Informada' WHEN codigo BETWEEN 1000 AND 1999 THEN 'Entidade Pública'
  WHEN codigo BETWEEN 2000 AND 2999 THEN 'Empresa Privada' WHEN codigo BETWEEN 3000 AND 3999 THEN 'Associação/Fundação'
  WHEN codigo >= 4000 THEN 'Outros' ELSE 'Indefinida' END"""

ENRICH_PARTNER_ROLE_SQL = f"""
SELECT codigo, {_role_category_sql('codigo', 'descricao')} AS categoria,
  CASE WHEN contains(lower(descricao), 'pessoa física') THEN 'Pessoa Física'
       WHEN contains(lower(descricao), 'pessoa jurídica') THEN 'Pessoa Jurídica' ELSE 'Indefinido' END AS tipo_pessoa
FROM qualificacao_socios
"""

_PARTICLES_SQL = ", ".join(f"'{p}'" for p in enrich.PARTICLES)

ENRICH_LEGAL_NATURE_SQL = f"""
SELECT codigo, {_NATURE_CATEGORY_SQL} AS categoria,
  CASE codigo WHEN 2305 THEN 'EIRELI' WHEN 2062 THEN 'LTDA' WHEN 2054 THEN 'S/A' WHEN 2046 THEN 'S/A'
              WHEN 2135 THEN 'EI/MEI' WHEN 1244 THEN 'Município' END AS tipo,
  coalesce(array_to_string(list_transform(
      list_filter(regexp_split_to_array(lower(descricao), '\\s+'), lambda w: w <> ''),
      lambda w, i: CASE WHEN i > 1 AND w IN ({_PARTICLES_SQL}) THEN w ELSE upper(substr(w, 1, 1)) || substr(w, 2) END),
    ' '), '') AS titulo,
  coalesce({_contains_any_sql('lower(descricao)', enrich.SMALL_BUSINESS_WORDS)}, false) AS pequeno_porte
FROM natureza_juridica
"""

CLOSURES_BY_REASON_YEAR_SQL = f"""
WITH e AS ({_cleaned_sql('estabelecimento')}),
m AS (SELECT codigo, {_reason_category_sql('codigo', 'descricao')} AS categoria FROM motivo)
SELECT CAST(year({_date_sql('e.data_situacao_cadastral')}) AS INTEGER) AS ano,
       coalesce(m.categoria, 'Desconhecido') AS categoria, count(*) AS baixas
FROM e LEFT JOIN m ON e.codigo_motivo = m.codigo
WHERE e.codigo_situacao = 8 AND {_date_sql('e.data_situacao_cadastral')} IS NOT NULL
GROUP BY ALL
"""

_REGION_SQL = """CASE WHEN uf BETWEEN 11 AND 17 THEN 'Norte' WHEN uf BETWEEN 21 AND 29 THEN 'Nordeste'
  WHEN uf IN (31, 32, 33, 35) THEN 'Sudeste' WHEN uf BETWEEN 41 AND 43 THEN 'Sul'
  WHEN uf BETWEEN 50 AND 53 THEN 'Centro-Oeste' ELSE 'Desconhecida' END"""

ESTABLISHMENTS_BY_SECTION_REGION_SQL = f"""
WITH e AS ({_cleaned_sql('estabelecimento')}),
a AS (SELECT id_subclasse, any_value(id_secao) AS secao FROM cnae GROUP BY 1),
g AS (SELECT cod_mn_dados_abertos, {_REGION_SQL} AS regiao FROM municipio)
SELECT a.secao, coalesce(g.regiao, 'Desconhecida') AS regiao, count(*) AS estabelecimentos,
       count(DISTINCT e.cnpj_basico) AS raizes
FROM e LEFT JOIN a ON e.codigo_cnae = a.id_subclasse LEFT JOIN g ON e.codigo_municipio = g.cod_mn_dados_abertos
WHERE e.codigo_situacao = 2 GROUP BY ALL
"""

ENTITY_FLAGS_SQL = f"""
SELECT 'empresa' AS origem, cnpj_basico AS chave, coalesce(porte_empresa = 1, false) AS f1,
       coalesce(porte_empresa = 2, false) AS f2, cpf_extraido IS NOT NULL AS f3 FROM ({_cleaned_sql('empresa')})
UNION ALL
SELECT 'estabelecimento', cnpj_basico, coalesce(matriz_filial = 1, false), coalesce(matriz_filial = 2, false),
       coalesce(codigo_situacao = 2, false) FROM ({_cleaned_sql('estabelecimento')})
UNION ALL
SELECT 'socio', cnpj_basico, coalesce(identificador_socio IN (1, 2), false), coalesce(identificador_socio = 3, false),
       coalesce(representante_legal <> '', false) FROM ({_cleaned_sql('socio')})
"""

_CNPJ_FMT = ("substr({c},1,2) || '.' || substr({c},3,3) || '.' || substr({c},6,3) || '/' || substr({c},9,4) || '-' "
             "|| substr({c},13,2)")
_CPF_FMT = "substr({c},1,3) || '.' || substr({c},4,3) || '.' || substr({c},7,3) || '-' || substr({c},10,2)"

FORMAT_IDENTIFIERS_SQL = f"""
SELECT 'estabelecimento' AS origem,
  CASE WHEN cnpj_completo IS NULL THEN '' WHEN length(cnpj_completo) = 14 THEN {_CNPJ_FMT.format(c='cnpj_completo')}
       ELSE cnpj_completo END AS id,
  CASE WHEN cep IS NULL THEN '' WHEN length(cep) = 8 THEN substr(cep, 1, 5) || '-' || substr(cep, 6, 3) ELSE cep END
    AS cep
FROM ({_cleaned_sql('estabelecimento')})
UNION ALL
SELECT 'socio',
  CASE WHEN cnpj_cpf_socio IS NULL THEN '' WHEN length(cnpj_cpf_socio) = 11 THEN {_CPF_FMT.format(c='cnpj_cpf_socio')}
       WHEN length(cnpj_cpf_socio) = 14 THEN {_CNPJ_FMT.format(c='cnpj_cpf_socio')} ELSE cnpj_cpf_socio END,
  NULL
FROM ({_cleaned_sql('socio')})
"""


def _upper_not_digits_sql(c: str) -> str:
    from cadastra.plans.entities import _strip_sql
    u = f"upper({_strip_sql(c)})"
    return (f"CASE WHEN coalesce({c}, '') <> '' THEN (CASE WHEN NOT regexp_full_match({u}, '[0-9]+') THEN {u} END) "
            f"ELSE {c} END")


_PID_DIGITS = "regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g')"
_REP_DIGITS = "regexp_replace(representante_legal, '[^0-9]', '', 'g')"

NORMALIZE_PARTNER_RECORDS_SQL = f"""
SELECT cnpj_basico,
  CASE WHEN coalesce(cnpj_cpf_socio, '') <> '' THEN
    (CASE WHEN length({_PID_DIGITS}) <= 11 THEN lpad({_PID_DIGITS}, 11, '0')
          WHEN length({_PID_DIGITS}) >= 14 THEN substr({_PID_DIGITS}, 1, 14) ELSE lpad({_PID_DIGITS}, 14, '0') END)
    ELSE cnpj_cpf_socio END AS cnpj_cpf_socio,
  {_upper_not_digits_sql('nome_socio')} AS nome_socio,
  CASE WHEN coalesce(representante_legal, '') <> '' THEN
    (CASE WHEN length({_REP_DIGITS}) >= 11 THEN substr({_REP_DIGITS}, 1, 11) ELSE lpad({_REP_DIGITS}, 11, '0') END)
    ELSE representante_legal END AS representante_legal,
  {_upper_not_digits_sql('nome_representante')} AS nome_representante,
  {_upper_not_digits_sql('pais')} AS pais
FROM ({_cleaned_sql('socio')})
"""


ENRICH_REASON_SQL = f"""
SELECT codigo, {_reason_category_sql('codigo', 'descricao')} AS categoria,
  CASE WHEN descricao IS NOT NULL THEN array_to_string(list_transform(string_split(descricao, ''),
      lambda ch, i: CASE WHEN regexp_full_match(ch, '\\pL')
                          AND (i = 1 OR NOT regexp_full_match(string_split(descricao, '')[i - 1], '\\pL'))
                         THEN upper(ch) ELSE lower(ch) END), '') END AS titulo,
  CASE WHEN length(descricao) <= 50 THEN descricao ELSE substr(descricao, 1, 47) || '...' END AS resumo
FROM motivo
"""

_NUMBER_SQL = "regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _num_sql(col: str) -> str:
    from cadastra.plans.entities import _strip_sql
    s = _strip_sql(col)
    return f"(CASE WHEN {_NUMBER_SQL.format(c=s)} THEN TRY_CAST({s} AS DOUBLE) END)"


_CAPITALS_SQL = ", ".join("'" + c.lower() + "'" for c in enrich.STATE_CAPITALS)

ENRICH_GEOGRAPHY_SQL = f"""
WITH e AS ({_cleaned_sql('estabelecimento')}),
g AS (SELECT cod_mn_dados_abertos, {_REGION_SQL} AS regiao, lower(nome) IN ({_CAPITALS_SQL}) AS capital,
             nome || '/' || sigla_uf AS nome_uf, {_num_sql('latitude')} AS latitude, {_num_sql('longitude')} AS longitude
      FROM municipio)
SELECT e.cnpj_completo, coalesce(g.regiao, 'Desconhecida') AS regiao, coalesce(g.capital, false) AS capital,
       g.nome_uf, g.latitude, g.longitude, coalesce(g.latitude IS NOT NULL AND g.longitude IS NOT NULL, false)
         AS tem_coordenadas
FROM e LEFT JOIN g ON e.codigo_municipio = g.cod_mn_dados_abertos
"""

_SECTIONS = {"industria": enrich.INDUSTRY_SECTIONS, "comercio": enrich.TRADE_SECTIONS,
             "agropecuaria": enrich.FARMING_SECTIONS, "servicos": enrich.SERVICE_SECTIONS}

ENRICH_ACTIVITY_SQL = f"""
WITH e AS ({_cleaned_sql('estabelecimento')}),
a AS (SELECT id_subclasse, any_value(id_secao) AS secao,
             any_value(concat_ws(' > ', desc_secao, desc_divisao, desc_grupo, desc_classe, desc_subclasse)) AS caminho
      FROM cnae GROUP BY id_subclasse)
SELECT e.cnpj_completo, e.codigo_cnae,
  CASE WHEN length(CAST(e.codigo_cnae AS VARCHAR)) = 7 THEN substr(CAST(e.codigo_cnae AS VARCHAR), 1, 4) || '-' ||
            substr(CAST(e.codigo_cnae AS VARCHAR), 5, 1) || '/' || substr(CAST(e.codigo_cnae AS VARCHAR), 6, 2)
       WHEN length(CAST(e.codigo_cnae AS VARCHAR)) = 6 THEN substr(CAST(e.codigo_cnae AS VARCHAR), 1, 4) || '-' ||
            substr(CAST(e.codigo_cnae AS VARCHAR), 5, 2) END AS codigo_formatado,
  a.secao, a.caminho,
  {", ".join("coalesce(a.secao IN (" + ", ".join(f"'{x}'" for x in v) + f"), false) AS {k}" for k, v in _SECTIONS.items())}
FROM e LEFT JOIN a ON e.codigo_cnae = a.id_subclasse
"""


def _normalize_establishment_sql() -> str:
    from cadastra.plans.quality import _raw_strip_sql as s

    def padded(c, n, cut):
        d = f"regexp_replace({s(c)}, '[^0-9]', '', 'g')"
        body = (f"(CASE WHEN length({d}) >= {n} THEN substr({d}, 1, {n}) ELSE lpad({d}, {n}, '0') END)" if cut
                else f"(CASE WHEN length({d}) >= {n} THEN {d} ELSE lpad({d}, {n}, '0') END)")
        return f"(CASE WHEN {s(c)} <> '' THEN {body} END)"

    root = f"regexp_replace({s('cnpj_basico')}, '[^0-9]', '', 'g')"
    rootn = f"(CASE WHEN {root} <> '' THEN TRY_CAST({root} AS BIGINT) END)"
    name = f"upper({s('nome_fantasia')})"
    return f"""
SELECT CASE WHEN {rootn} BETWEEN 1 AND 99999999 THEN {rootn} END AS cnpj_basico,
  {padded('cnpj_ordem', 4, False)} AS cnpj_ordem, {padded('cnpj_dv', 2, False)} AS cnpj_dv,
  {padded('cep', 8, True)} AS cep,
  nullif(CASE WHEN NOT regexp_full_match({name}, '[0-9]+') THEN {name} END, '') AS nome_fantasia,
  nullif(upper({s('uf')}), '') AS uf
FROM estabelecimento WHERE snapshot = (SELECT max(snapshot) FROM estabelecimento)
"""


NORMALIZE_ESTABLISHMENT_RECORDS_SQL = _normalize_establishment_sql()


def establishments_per_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Establishments and active ones per municipality code, with the IBGE code, name and state.

    Counted per open-data code first (map-side combine absorbs the municipality
    that holds a tenth of the lines), then the 5,570-row lookup is broadcast onto
    the small result.
    """
    est = cleaned(spark, root, "estabelecimento").where(F.col("codigo_municipio").isNotNull())
    counts = est.groupBy("codigo_municipio").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_if(F.col("codigo_situacao") == 2).alias("ativos"),
    )
    mun = _table(spark, root, "municipio").select(
        F.col("cod_mn_dados_abertos").alias("_cod"), F.col("codigo").alias("codigo_ibge"),
        F.col("nome").alias("nome_municipio"), "sigla_uf")
    j = counts.join(mun, counts["codigo_municipio"] == mun["_cod"], "left")
    return j.select("codigo_municipio", "codigo_ibge", "nome_municipio", "sigla_uf", "estabelecimentos", "ativos",
                    F.round(F.lit(100.0) * F.col("ativos") / F.col("estabelecimentos"), 2).alias("percentual_ativos"))


ESTABLISHMENTS_PER_MUNICIPALITY_SQL = f"""
WITH c AS (SELECT codigo_municipio, count(*) AS estabelecimentos, count(*) FILTER (WHERE codigo_situacao = 2) AS ativos
           FROM ({_cleaned_sql('estabelecimento')}) WHERE codigo_municipio IS NOT NULL GROUP BY 1)
SELECT c.codigo_municipio, m.codigo AS codigo_ibge, m.nome AS nome_municipio, m.sigla_uf, c.estabelecimentos, c.ativos,
       round(100.0 * c.ativos / c.estabelecimentos, 2) AS percentual_ativos
FROM c LEFT JOIN municipio m ON c.codigo_municipio = m.cod_mn_dados_abertos
"""


def _compact_schema_sql() -> str:
    from cadastra.specs import FILE_COLUMNS, LAYOUTS
    cols = [*LAYOUTS["estabelecimento"], *FILE_COLUMNS]

    def v(c):
        t = f"CAST({c} AS VARCHAR)"
        return f"(CASE WHEN {t} IN ('', 'NULL', 'null') THEN NULL ELSE {t} END)"

    parts = [f"""SELECT '{c}' AS coluna, count({v(c)}) AS n,
  count(*) FILTER (WHERE regexp_full_match({v(c)}, '[+-]?[0-9]+') AND TRY_CAST({v(c)} AS BIGINT) IS NOT NULL) AS i
FROM estabelecimento""" for c in cols]
    return ("SELECT coluna, n > 0 AS mantida, CASE WHEN n = 0 THEN NULL WHEN i = n THEN 'bigint' ELSE 'string' END "
            "AS tipo FROM (" + "\nUNION ALL\n".join(parts) + ")")


COMPACT_SCHEMA_SQL = _compact_schema_sql()

REGIME_TRANSITIONS_SQL = f"""
WITH l AS (
  SELECT {entities._root()} AS cnpj_basico, dense_rank() OVER (ORDER BY snapshot DESC) AS mes,
    {_OPTION_SQL.format(c='opcao_simples')} AS simples, {_OPTION_SQL.format(c='opcao_mei')} AS mei FROM simples_mensal),
o AS (
  SELECT cnpj_basico, mes, 'simples' AS regime, simples AS opcao FROM l
  UNION ALL SELECT cnpj_basico, mes, 'mei', mei FROM l),
c AS (
  SELECT cnpj_basico, regime, max(opcao) FILTER (WHERE mes = 2) AS antes, max(opcao) FILTER (WHERE mes = 1) AS depois
  FROM o WHERE cnpj_basico IS NOT NULL GROUP BY ALL)
SELECT *, CASE depois WHEN 'S' THEN 'entrada' ELSE 'saída' END AS direcao FROM c WHERE antes <> depois
"""

PARTNER_AGE_PROFILE_SQL = f"""
WITH m AS (SELECT DISTINCT cnpj_basico, uf FROM ({_cleaned_sql('estabelecimento')}) WHERE matriz_filial = 1 AND uf IS NOT NULL)
SELECT m.uf, coalesce(r.categoria, 'Desconhecida') AS papel, s.faixa_etaria, count(*) AS socios
FROM ({_cleaned_sql('socio')}) s LEFT JOIN m ON s.cnpj_basico = m.cnpj_basico
LEFT JOIN ({ENRICH_PARTNER_ROLE_SQL}) r ON s.qualificacao_socio = r.codigo GROUP BY ALL
"""

PARTNER_AUTHORITY_SQL = f"""
WITH q AS (SELECT codigo, lower(descricao) AS l FROM qualificacao_socios)
SELECT s.cnpj_basico, s.nome_socio, s.qualificacao_socio,
  CASE WHEN regexp_matches(l, 'presidente|diretor|superintendente') THEN 'Alto' WHEN regexp_matches(l, 'administrador|gerente|conselheiro') THEN 'Médio'
       WHEN regexp_matches(l, 's[óo]cio') THEN 'Proprietário' WHEN l IS NOT NULL THEN 'Operacional' END AS nivel_hierarquico,
  CASE WHEN l LIKE '%presidente%' THEN 'PRES' WHEN l LIKE '%diretor%' THEN 'DIR' WHEN l LIKE '%administrador%' THEN 'ADM'
       WHEN l LIKE '%conselheiro%' THEN 'CONS' WHEN regexp_matches(l, 's[óo]cio') THEN 'SOC' WHEN l LIKE '%procurador%' THEN 'PROC'
       WHEN l IS NOT NULL THEN 'OUT' END AS abreviacao,
  coalesce(regexp_matches(l, 'administrador|diretor|presidente|gerente|superintendente|conselheiro'), false) AS poder_decisao,
  coalesce(regexp_matches(l, 'presidente|diretor|superintendente|gerente'), false) AS cargo_executivo
FROM ({_cleaned_sql('socio')}) s LEFT JOIN q ON q.codigo = s.qualificacao_socio
"""
