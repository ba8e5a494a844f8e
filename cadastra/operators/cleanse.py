"""Cleaning of the four registry entities, and the optional normalisations.

Each function is DataFrame -> DataFrame over raw lines whose fields carry the
layout names of `cadastra.specs`. Cleaning is one narrow projection per entity:
no shuffle, no UDF, so it runs at scan speed and scales with the input splits.
Bad values become NULL; a missing required column raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import (
    blank_to_null,
    digits_only,
    is_all_digits,
    null_tokens,
    one_repeated_char,
    pad_cut,
    pad_left,
    strip_field,
    strip_ws,
    to_int,
    to_long,
)
from cadastra.specs import (
    NO_SPELLINGS,
    PRIVATE_NATURE_CODES,
    STATES,
    YES_SPELLINGS,
)

EMPRESA_COLUMNS = (
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "porte_empresa", "ente_federativo_responsavel", "cpf_extraido",
)
ESTABELECIMENTO_COLUMNS = (
    "cnpj_basico", "matriz_filial", "nome_fantasia", "codigo_situacao", "data_situacao_cadastral",
    "codigo_motivo", "nome_cidade_exterior", "data_inicio_atividades", "codigo_cnae",
    "cnae_secundaria", "cep", "uf", "codigo_municipio", "cnpj_completo", "tipo_situacao_cadastral",
)
SOCIO_COLUMNS = (
    "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio",
    "data_entrada_sociedade", "pais", "representante_legal", "nome_representante",
    "qualificacao_representante_legal", "faixa_etaria",
)
SIMPLES_COLUMNS = (
    "cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
    "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
)

# Eleven consecutive ASCII digits: a person id embedded in an entrepreneur's name.
_PERSON_ID = r"[0-9]{11}"


def extract_person_id(name: Column) -> Column:
    """First run of 11 ASCII digits; NULL when absent or when all eleven are equal."""
    found = F.regexp_extract(name, _PERSON_ID, 0)
    return F.when((found != "") & ~one_repeated_char(found), found)


def parse_capital(c: Column) -> Column:
    """Keep digits, '.' and ','; the first ',' becomes '.'; parse as double ('1.500,50' is NULL)."""
    kept = F.regexp_replace(c, r"[^0-9.,]", "")
    fixed = F.regexp_replace(kept, r"^([^,]*),", "$1.")
    return F.when(fixed.rlike(r"^[0-9]*\.?[0-9]*$") & fixed.rlike(r"[0-9]"), fixed.try_cast("double"))


def upper_clean(c: Column) -> Column:
    return F.upper(strip_ws(c))


def registration_type(status: Column, reason: Column) -> Column:
    """(2,0)->1 active; (8,1)->2 voluntary closure; 8 with another reason ->3; else 0."""
    return (
        F.when((status == 2) & (reason == 0), F.lit(1))
        .when((status == 8) & (reason == 1), F.lit(2))
        .when((status == 8) & reason.isNotNull(), F.lit(3))
        .otherwise(F.lit(0))
    )


def _prepared(lines: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """First stages: every field stripped once, then its null tokens removed; the root only stripped.

    Later rules read these columns as attributes, so no preparation is evaluated
    twice (Catalyst does not merge a projection whose costly results are reused).
    """
    names = [f for f in fields if f != "cnpj_basico"]
    stripped = lines.select(strip_field(F.col("cnpj_basico")).alias("_raiz"),
                            *[strip_field(F.col(f)).alias(f) for f in names], *keep)
    return stripped.select("_raiz", *[null_tokens(F.col(f)).alias(f) for f in names], *keep)


def clean_empresa(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    p = _prepared(lines, ("razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
                          "porte_empresa", "ente_federativo_responsavel"), keep)
    typed = p.select(
        to_long(F.col("_raiz")).alias("cnpj_basico"),
        F.col("razao_social").alias("_nome"),
        to_int(F.col("natureza_juridica")).alias("natureza_juridica"),
        to_int(F.col("qualificacao_responsavel")).alias("qualificacao_responsavel"),
        parse_capital(F.col("capital_social")).alias("capital_social"),
        to_int(F.col("porte_empresa")).alias("_porte"),
        upper_clean(F.col("ente_federativo_responsavel")).alias("ente_federativo_responsavel"),
        F.regexp_extract(F.col("razao_social"), _PERSON_ID, 0).alias("_pid"),
        *keep,
    )
    pid = F.col("_pid")
    return typed.select(
        "cnpj_basico",
        upper_clean(F.regexp_replace(F.col("_nome"), _PERSON_ID, "")).alias("razao_social"),
        "natureza_juridica", "qualificacao_responsavel", "capital_social",
        F.when(F.col("_porte").between(1, 5), F.col("_porte")).alias("porte_empresa"),
        "ente_federativo_responsavel",
        F.when((pid != "") & ~one_repeated_char(pid), pid).alias("cpf_extraido"),
        *keep,
    )


def postcode_rule(digits: Column) -> Column:
    """From the postcode's digits: padded to 8 without cutting; NULL if none, 00000000 or 99999999."""
    padded = pad_left(digits, 8)
    return F.when((digits != "") & ~padded.isin("00000000", "99999999"), padded)


def clean_postcode(c: Column) -> Column:
    """Digits only, padded to 8 without cutting; NULL if empty, 00000000 or 99999999."""
    return postcode_rule(digits_only(c))


def trade_name_rule(name: Column) -> Column:
    """From the stripped, upper-cased name: NULL if only digits and spaces or shorter than 3."""
    return F.when(~name.rlike(r"^[0-9 ]*$") & (F.length(name) >= 3), name)


def clean_trade_name(c: Column) -> Column:
    """Stripped, upper-cased; NULL if only digits and spaces or shorter than 3 characters."""
    return trade_name_rule(upper_clean(c))


def compose_company_id(root: Column, ordem: Column, dv: Column) -> Column:
    """pad8(root) + pad4(digits(ordem)) + pad2(digits(dv)); NULL if any part is NULL.

    (The staged establishment cleaner computes the padded parts in an earlier
    projection and concatenates them the same way.)"""
    return F.concat(
        pad_left(root.cast("string"), 8),
        pad_left(digits_only(ordem), 4),
        pad_left(digits_only(dv), 2),
    )


_EST_FIELDS = ("matriz_filial", "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
               "motivo_situacao_cadastral", "nome_cidade_exterior", "data_inicio_atividade", "cnae_fiscal_principal",
               "cnae_fiscal_secundaria", "cep", "uf", "municipio", "cnpj_ordem", "cnpj_dv")


def clean_estabelecimento(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15 cleaned establishment columns (plus `keep`, raw columns carried through)."""
    p = _prepared(lines, _EST_FIELDS, keep)
    c = F.col
    typed = p.select(
        to_long(c("_raiz")).alias("cnpj_basico"),
        to_int(c("matriz_filial")).alias("_matriz"),
        upper_clean(c("nome_fantasia")).alias("_fantasia"),
        to_int(c("situacao_cadastral")).alias("_situacao"),
        c("data_situacao_cadastral"),
        to_int(c("motivo_situacao_cadastral")).alias("codigo_motivo"),
        F.upper(c("nome_cidade_exterior")).alias("nome_cidade_exterior"),
        c("data_inicio_atividade").alias("data_inicio_atividades"),
        to_int(c("cnae_fiscal_principal")).alias("codigo_cnae"),
        c("cnae_fiscal_secundaria").alias("cnae_secundaria"),
        digits_only(c("cep")).alias("_cep"),
        F.upper(c("uf")).alias("_uf"),
        to_int(c("municipio")).alias("codigo_municipio"),
        pad_left(digits_only(c("cnpj_ordem")), 4).alias("_ordem"),
        pad_left(digits_only(c("cnpj_dv")), 2).alias("_dv"),
        *keep,
    )
    status = F.when(c("_situacao").between(1, 99), c("_situacao"))
    out = typed.select(
        "cnpj_basico",
        F.when(c("_matriz").isin(1, 2), c("_matriz")).alias("matriz_filial"),
        trade_name_rule(c("_fantasia")).alias("nome_fantasia"),
        status.alias("codigo_situacao"),
        "data_situacao_cadastral", "codigo_motivo", "nome_cidade_exterior", "data_inicio_atividades",
        "codigo_cnae", "cnae_secundaria",
        postcode_rule(c("_cep")).alias("cep"),
        F.when(c("_uf").isin(*STATES), c("_uf")).alias("uf"),
        "codigo_municipio",
        F.concat(pad_left(c("cnpj_basico").cast("string"), 8), c("_ordem"), c("_dv")).alias("cnpj_completo"),
        *keep,
    )
    out = out.withColumn("tipo_situacao_cadastral", registration_type(c("codigo_situacao"), c("codigo_motivo")))
    return out.select(*ESTABELECIMENTO_COLUMNS, *keep)


def clean_partner_qualification(q: Column) -> Column:
    """A parsed qualification code; 0 and 99 mean "none" and become NULL."""
    return F.when(~q.isin(0, 99), q)


def clean_socio(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    p = _prepared(lines, SOCIO_COLUMNS, keep)
    c = F.col
    typed = p.select(
        to_long(c("_raiz")).alias("cnpj_basico"),
        to_long(c("identificador_socio")).alias("identificador_socio"),
        upper_clean(c("nome_socio")).alias("nome_socio"),
        digits_only(c("cnpj_cpf_socio")).alias("_id"),
        to_long(c("qualificacao_socio")).alias("_q"),
        "data_entrada_sociedade", "pais",
        digits_only(c("representante_legal")).alias("_rep"),
        upper_clean(c("nome_representante")).alias("nome_representante"),
        to_long(c("qualificacao_representante_legal")).alias("_qr"),
        "faixa_etaria",
        *keep,
    )
    return typed.select(
        "cnpj_basico", "identificador_socio", "nome_socio",
        F.when(c("_id") != "", c("_id")).alias("cnpj_cpf_socio"),
        clean_partner_qualification(c("_q")).alias("qualificacao_socio"),
        "data_entrada_sociedade", "pais",
        F.when((F.length(c("_rep")) == 11) & ~c("_rep").rlike(r"^0+$"), c("_rep")).alias("representante_legal"),
        "nome_representante",
        clean_partner_qualification(c("_qr")).alias("qualificacao_representante_legal"),
        "faixa_etaria",
        *keep,
    )


def clean_simples(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Types the root only; options and dates stay as prepared text (no recoding)."""
    p = _prepared(lines, SIMPLES_COLUMNS, keep)
    return p.select(to_long(F.col("_raiz")).alias("cnpj_basico"), *SIMPLES_COLUMNS[1:], *keep)


CLEANERS = {
    "empresa": clean_empresa,
    "estabelecimento": clean_estabelecimento,
    "socio": clean_socio,
    "simples": clean_simples,
}


def clean_entity(lines: DataFrame, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw lines of one entity; `keep` names raw columns carried through unchanged."""
    if entity not in CLEANERS:
        raise ValueError(f"unknown entity {entity!r}")
    return CLEANERS[entity](lines, keep)


# ---------------------------------------------------------------- optional steps


def normalize_option(c: Column, as_int: bool = False) -> Column:
    """Map yes/no spellings (case and outer blanks ignored) to S/N, or to '1'/'0'."""
    u = F.upper(strip_ws(c))
    yes, no = ("1", "0") if as_int else ("S", "N")
    return F.when(u.isin(*YES_SPELLINGS), F.lit(yes)).when(u.isin(*NO_SPELLINGS), F.lit(no))


def normalize_simples_options(simples: DataFrame, as_int: bool = False) -> DataFrame:
    return simples.withColumns({
        "opcao_simples": normalize_option(F.col("opcao_simples"), as_int),
        "opcao_mei": normalize_option(F.col("opcao_mei"), as_int),
    })


def regime_flag(c: Column) -> Column:
    return F.when(c == "S", F.lit("ATIVO")).when(c == "N", F.lit("INATIVO")).otherwise(F.lit("INDEFINIDO"))


def regime_flags(simples: DataFrame) -> DataFrame:
    return simples.select(
        "cnpj_basico",
        regime_flag(F.col("opcao_simples")).alias("status_simples"),
        regime_flag(F.col("opcao_mei")).alias("status_mei"),
    )


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def regime_situation_expr(option: Column, opt_in: Column, exclusion: Column, variant: str = "entity") -> Column:
    if variant == "entity":
        return (
            F.when(option.isNull() | (option == "N"), F.lit("Não optante"))
            .when(_present(opt_in) & ~_present(exclusion), F.lit("Ativo"))
            .when(_present(exclusion), F.lit("Excluído"))
            .otherwise(F.lit("Optante (sem data de opção)"))
        )
    if variant == "panel":
        return (
            F.when((option == "S") & ~_present(exclusion), F.lit("Ativo"))
            .when(option == "S", F.lit("Excluído"))
            .when(option.isNull() | (option == "N"), F.lit("Não optante"))
            .otherwise(F.lit("Indefinido"))
        )
    raise ValueError(f"unknown variant {variant!r}")


def regime_situation(simples: DataFrame, variant: str = "entity") -> DataFrame:
    return simples.select(
        "cnpj_basico",
        regime_situation_expr(F.col("opcao_simples"), F.col("data_opcao_simples"),
                              F.col("data_exclusao_simples"), variant).alias("situacao_simples"),
        regime_situation_expr(F.col("opcao_mei"), F.col("data_opcao_mei"),
                              F.col("data_exclusao_mei"), variant).alias("situacao_mei"),
    )


def _upper_not_digits(c: Column) -> Column:
    u = upper_clean(c)
    return F.when(_present(c), F.when(~is_all_digits(u), u)).otherwise(c)


def normalize_partner_records(socio: DataFrame) -> DataFrame:
    """Partner normalisation: padded ids, upper-case names; all-digit names and countries removed."""
    pid = digits_only(F.col("cnpj_cpf_socio"))
    rep = digits_only(F.col("representante_legal"))
    return socio.withColumns({
        "cnpj_cpf_socio": F.when(
            _present(F.col("cnpj_cpf_socio")),
            F.when(F.length(pid) <= 11, F.lpad(pid, 11, "0")).otherwise(pad_cut(pid, 14)),
        ).otherwise(F.col("cnpj_cpf_socio")),
        "representante_legal": F.when(_present(F.col("representante_legal")), pad_cut(rep, 11))
        .otherwise(F.col("representante_legal")),
        "nome_socio": _upper_not_digits(F.col("nome_socio")),
        "nome_representante": _upper_not_digits(F.col("nome_representante")),
        "pais": _upper_not_digits(F.col("pais")),
    })


def normalize_establishment_records(lines: DataFrame, min_root: int = 1) -> DataFrame:
    """Establishment normalisation on raw lines: numeric root in range, padded ids and postcode."""
    def s(c):
        return strip_field(F.col(c))

    def padded(c, n, cut):
        d = digits_only(s(c))
        return F.when(s(c) != "", pad_cut(d, n) if cut else pad_left(d, n))

    root_digits = digits_only(s("cnpj_basico"))
    root = F.when(root_digits != "", root_digits.try_cast("bigint"))
    name = F.upper(s("nome_fantasia"))
    return lines.select(
        F.when(root.between(min_root, 99_999_999), root).alias("cnpj_basico"),
        padded("cnpj_ordem", 4, False).alias("cnpj_ordem"),
        padded("cnpj_dv", 2, False).alias("cnpj_dv"),
        padded("cep", 8, True).alias("cep"),
        blank_to_null(F.when(~is_all_digits(name), name)).alias("nome_fantasia"),
        blank_to_null(F.upper(s("uf"))).alias("uf"),
    )


def private_companies(empresa: DataFrame, rule: str = "codes") -> DataFrame:
    """Companies counted as private: literal nature codes, the 2000s band, or a person id."""
    if rule == "codes":
        return empresa.where(F.col("natureza_juridica").isin(*PRIVATE_NATURE_CODES))
    if rule == "band":
        return empresa.where(F.col("natureza_juridica").between(2000, 2999))
    if rule == "cpf":
        return empresa.where(F.col("cpf_extraido").isNotNull())
    raise ValueError(f"unknown rule {rule!r}")


def state_subset(estabelecimento: DataFrame, uf: str = "SP") -> DataFrame:
    """Establishments of one state; the argument is stripped and upper-cased first."""
    return estabelecimento.where(F.col("uf") == F.lit(uf.strip().upper()))
