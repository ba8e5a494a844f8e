"""Enrichments: classify a lookup once, then broadcast it onto a fact table.

The classification rules are column expressions evaluated over the small
lookups (hundreds to thousands of rows); the fact tables only receive a
size-checked broadcast join, so enrichment adds no shuffle to the big side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.ids import format_cep, format_cnpj, format_cpf
from cadastra.functions.text import contains_any, strip_ws
from cadastra.operators.lookups import join_lookup
from cadastra.specs import STATE_CAPITALS

# ----------------------------------------------------------------- activity

INDUSTRY_SECTIONS = ("B", "C", "D")
TRADE_SECTIONS = ("G",)
FARMING_SECTIONS = ("A",)
SERVICE_SECTIONS = ("H", "I", "J", "K", "L", "M", "N", "P", "Q", "R", "S", "T")


def format_activity_code(code: Column) -> Column:
    """7 digits as 'DDDD-D/DD', 6 digits as 'DDDD-DD', otherwise NULL."""
    t = code.cast("string")
    return (
        F.when(F.length(t) == 7, F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 1), F.lit("/"),
                                          F.substring(t, 6, 2)))
        .when(F.length(t) == 6, F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2)))
    )


def activity_lookup(cnae: DataFrame) -> DataFrame:
    """One row per subclass with section, hierarchy path and sector flags."""
    sec = F.col("id_secao")
    return cnae.dropDuplicates(["id_subclasse"]).select(
        F.col("id_subclasse").alias("_subclasse"),
        sec.alias("secao"),
        F.concat_ws(" > ", "desc_secao", "desc_divisao", "desc_grupo", "desc_classe", "desc_subclasse").alias("caminho"),
        sec.isin(*INDUSTRY_SECTIONS).alias("_ind"),
        sec.isin(*TRADE_SECTIONS).alias("_com"),
        sec.isin(*FARMING_SECTIONS).alias("_agr"),
        sec.isin(*SERVICE_SECTIONS).alias("_ser"),
    )


def enrich_activity(est: DataFrame, cnae: DataFrame) -> DataFrame:
    lk = activity_lookup(cnae)
    j = est.join(lk, est["codigo_cnae"] == lk["_subclasse"], "left")
    return j.select(
        "cnpj_completo",
        "codigo_cnae",
        format_activity_code(F.col("codigo_cnae")).alias("codigo_formatado"),
        "secao",
        "caminho",
        *[F.coalesce(F.col(f), F.lit(False)).alias(n) for f, n in
          (("_ind", "industria"), ("_com", "comercio"), ("_agr", "agropecuaria"), ("_ser", "servicos"))],
    )


# ---------------------------------------------------------------- geography


def region_of_state_number(uf: Column) -> Column:
    return (
        F.when(uf.between(11, 17), F.lit("Norte"))
        .when(uf.between(21, 29), F.lit("Nordeste"))
        .when(uf.isin(31, 32, 33, 35), F.lit("Sudeste"))
        .when(uf.between(41, 43), F.lit("Sul"))
        .when(uf.between(50, 53), F.lit("Centro-Oeste"))
        .otherwise(F.lit("Desconhecida"))
    )


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def geography_lookup(municipio: DataFrame) -> DataFrame:
    lat, lon = parse_number(F.col("latitude")), parse_number(F.col("longitude"))
    return municipio.select(
        F.col("cod_mn_dados_abertos").alias("_cod"),
        region_of_state_number(F.col("uf")).alias("regiao"),
        F.lower(F.col("nome")).isin(*[c.lower() for c in STATE_CAPITALS]).alias("capital"),
        F.concat(F.col("nome"), F.lit("/"), F.col("sigla_uf")).alias("nome_uf"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        (lat.isNotNull() & lon.isNotNull()).alias("tem_coordenadas"),
    )


def enrich_geography(est: DataFrame, municipio: DataFrame) -> DataFrame:
    lk = geography_lookup(municipio)
    j = est.join(lk, est["codigo_municipio"] == lk["_cod"], "left")
    return j.select(
        "cnpj_completo",
        F.coalesce(F.col("regiao"), F.lit("Desconhecida")).alias("regiao"),
        F.coalesce(F.col("capital"), F.lit(False)).alias("capital"),
        "nome_uf",
        "latitude",
        "longitude",
        F.coalesce(F.col("tem_coordenadas"), F.lit(False)).alias("tem_coordenadas"),
    )


# ------------------------------------------------------------------- reasons

REASON_CLOSURE = ("ENCERRAMENTO", "EXTINÇÃO", "LIQUIDAÇÃO", "FALÊNCIA", "DISSOLUÇÃO", "BAIXA", "CANCELAMENTO")
REASON_TRANSFORMATION = ("INCORPORAÇÃO", "FUSÃO", "CISÃO", "TRANSFORMAÇÃO", "SUCESSÃO", "CONVERSÃO")
REASON_SUSPENSION = ("SUSPENSÃO", "SUSPENSA", "PARALISAÇÃO", "PARALIZADA", "INATIVA", "INATIVIDADE")


def reason_category(code: Column, text: Column) -> Column:
    t = F.upper(text)
    return (
        F.when(code == 0, F.lit("Sem Motivo"))
        .when(contains_any(t, REASON_CLOSURE), F.lit("Encerramento"))
        .when(contains_any(t, REASON_TRANSFORMATION), F.lit("Transformação"))
        .when(contains_any(t, REASON_SUSPENSION), F.lit("Suspensão"))
        .otherwise(F.lit("Outros"))
    )


def title_letter_runs(text: Column) -> Column:
    """Every maximal run of letters: first letter upper-case, the rest lower-case."""
    chars = F.split(text, "")

    def is_letter(x: Column) -> Column:
        return x.rlike(r"^\p{L}$")

    def fix(x: Column, i: Column) -> Column:
        prev_letter = F.when(i > 0, is_letter(F.element_at(chars, i))).otherwise(F.lit(False))
        return F.when(is_letter(x) & ~prev_letter, F.upper(x)).otherwise(F.lower(x))

    return F.when(text.isNotNull(), F.array_join(F.transform(chars, fix), ""))


def enrich_reason(motivo: DataFrame) -> DataFrame:
    d = F.col("descricao")
    return motivo.select(
        F.col("codigo").cast("int").alias("codigo"),
        reason_category(F.col("codigo"), d).alias("categoria"),
        title_letter_runs(d).alias("titulo"),
        F.when(F.length(d) <= 50, d).otherwise(F.concat(F.substring(d, 1, 47), F.lit("..."))).alias("resumo"),
    )


# -------------------------------------------------------------- legal nature

# Portuguese particles kept lower-case after the first word.
PARTICLES = ("e", "de", "da", "do", "das", "dos", "em", "na", "no", "nas", "nos", "a", "o", "as", "os")
SMALL_BUSINESS_WORDS = ("microempresa", "pequeno porte", "eireli", "mei", "individual")
NATURE_TYPES = {2305: "EIRELI", 2062: "LTDA", 2054: "S/A", 2046: "S/A", 2135: "EI/MEI", 1244: "Município"}


def nature_category(code: Column) -> Column:
    return (
        F.when(code == 0, F.lit("Não Informada"))
        .when(code.between(1000, 1999), F.lit("Entidade Pública"))
        .when(code.between(2000, 2999), F.lit("Empresa Privada"))
        .when(code.between(3000, 3999), F.lit("Associação/Fundação"))
        .when(code >= 4000, F.lit("Outros"))
        .otherwise(F.lit("Indefinida"))
    )


def portuguese_title(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")

    def cap(w: Column, i: Column) -> Column:
        keep = (i > 0) & w.isin(*PARTICLES)
        return F.when(keep, w).otherwise(F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 20)))

    return F.coalesce(F.array_join(F.transform(words, cap), " "), F.lit(""))


def enrich_legal_nature(natureza: DataFrame) -> DataFrame:
    code, low = F.col("codigo"), F.lower(F.col("descricao"))
    tipo = None
    for k, v in NATURE_TYPES.items():
        tipo = F.when(code == k, F.lit(v)) if tipo is None else tipo.when(code == k, F.lit(v))
    return natureza.select(
        code.cast("int").alias("codigo"),
        nature_category(code).alias("categoria"),
        tipo.alias("tipo"),
        portuguese_title(F.col("descricao")).alias("titulo"),
        contains_any(low, SMALL_BUSINESS_WORDS).alias("pequeno_porte"),
    )


# -------------------------------------------------------------- partner role

ROLE_PARTNER = ("sócio", "socio")
ROLE_MANAGEMENT = ("administrador", "diretor", "presidente", "gerente", "superintendente")
ROLE_BOARD = ("conselheiro",)
ROLE_LEGAL = ("representante", "procurador", "curador", "tutor", "inventariante")
ROLE_FAMILY = ("mãe", "pai", "filho", "filha", "cônjuge", "companheiro")
ROLE_FOREIGN = ("exterior",)


def role_category(code: Column, text: Column) -> Column:
    low = F.lower(text)
    return (
        F.when(code == 0, F.lit("Não Informada"))
        .when(contains_any(low, ROLE_PARTNER), F.lit("Sócio"))
        .when(contains_any(low, ROLE_MANAGEMENT), F.lit("Administração"))
        .when(contains_any(low, ROLE_BOARD), F.lit("Conselho"))
        .when(contains_any(low, ROLE_LEGAL), F.lit("Representação Legal"))
        .when(contains_any(low, ROLE_FAMILY), F.lit("Familiar"))
        .when(contains_any(low, ROLE_FOREIGN), F.lit("Exterior"))
        .otherwise(F.lit("Outros"))
    )


def enrich_partner_role(qualificacao: DataFrame) -> DataFrame:
    low = F.lower(F.col("descricao"))
    person = (
        F.when(contains_any(low, ("pessoa física",)), F.lit("Pessoa Física"))
        .when(contains_any(low, ("pessoa jurídica",)), F.lit("Pessoa Jurídica"))
        .otherwise(F.lit("Indefinido"))
    )
    return qualificacao.select(
        F.col("codigo").cast("int").alias("codigo"),
        role_category(F.col("codigo"), F.col("descricao")).alias("categoria"),
        person.alias("tipo_pessoa"),
    )


# Words in a partner role that give its rank and abbreviation; the first match counts.
ROLE_RANKS = {"Alto": ("presidente", "diretor", "superintendente"), "Médio": ("administrador", "gerente", "conselheiro"), "Proprietário": ("sócio", "socio")}
ROLE_ABBREVIATIONS = {"PRES": ("presidente",), "DIR": ("diretor",), "ADM": ("administrador",), "CONS": ("conselheiro",), "SOC": ("sócio", "socio"), "PROC": ("procurador",)}
DECIDING_ROLES = ("administrador", "diretor", "presidente", "gerente", "superintendente", "conselheiro")
EXECUTIVE_ROLES = ("presidente", "diretor", "superintendente", "gerente")


def _first_named(text: Column, words: dict[str, tuple[str, ...]], default: str) -> Column:
    named = F.coalesce(*[F.when(contains_any(text, own), F.lit(name)) for name, own in words.items()], F.lit(default))
    return F.when(text.isNotNull(), named)


def partner_authority(socio: DataFrame, qualificacao: DataFrame) -> DataFrame:
    """Each partner with the rank, abbreviation and power of their role; without a described role, NULL and false."""
    roles = qualificacao.select(F.col("codigo").alias("_codigo"), F.lower("descricao").alias("_papel"))
    low = F.col("_papel")
    return join_lookup(socio, roles, "qualificacao_socio", "_codigo").select(
        "cnpj_basico", "nome_socio", "qualificacao_socio",
        _first_named(low, ROLE_RANKS, "Operacional").alias("nivel_hierarquico"),
        _first_named(low, ROLE_ABBREVIATIONS, "OUT").alias("abreviacao"),
        contains_any(low, DECIDING_ROLES).alias("poder_decisao"),
        contains_any(low, EXECUTIVE_ROLES).alias("cargo_executivo"),
    )


# ------------------------------------------------------------ display / flags


def format_identifiers(est: DataFrame, socio: DataFrame) -> DataFrame:
    e_id, e_cep = F.col("cnpj_completo"), F.col("cep")
    est_rows = est.select(
        F.lit("estabelecimento").alias("origem"),
        F.when(e_id.isNull(), F.lit("")).when(F.length(e_id) == 14, format_cnpj(e_id)).otherwise(e_id).alias("id"),
        F.when(e_cep.isNull(), F.lit("")).when(F.length(e_cep) == 8, format_cep(e_cep)).otherwise(e_cep).alias("cep"),
    )
    s_id = F.col("cnpj_cpf_socio")
    soc_rows = socio.select(
        F.lit("socio").alias("origem"),
        F.when(s_id.isNull(), F.lit("")).when(F.length(s_id) == 11, format_cpf(s_id))
        .when(F.length(s_id) == 14, format_cnpj(s_id)).otherwise(s_id).alias("id"),
        F.lit(None).cast("string").alias("cep"),
    )
    return est_rows.unionByName(soc_rows)


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def entity_flags(empresa: DataFrame, est: DataFrame, socio: DataFrame) -> DataFrame:
    emp = empresa.select(
        F.lit("empresa").alias("origem"), F.col("cnpj_basico").alias("chave"),
        _flag(F.col("porte_empresa") == 1).alias("f1"),
        _flag(F.col("porte_empresa") == 2).alias("f2"),
        _flag(F.col("cpf_extraido").isNotNull()).alias("f3"),
    )
    es = est.select(
        F.lit("estabelecimento").alias("origem"), F.col("cnpj_basico").alias("chave"),
        _flag(F.col("matriz_filial") == 1).alias("f1"),
        _flag(F.col("matriz_filial") == 2).alias("f2"),
        _flag(F.col("codigo_situacao") == 2).alias("f3"),
    )
    so = socio.select(
        F.lit("socio").alias("origem"), F.col("cnpj_basico").alias("chave"),
        _flag(F.col("identificador_socio").isin(1, 2)).alias("f1"),
        _flag(F.col("identificador_socio") == 3).alias("f2"),
        _flag(F.col("representante_legal").isNotNull() & (F.col("representante_legal") != "")).alias("f3"),
    )
    return emp.unionByName(es).unionByName(so)
