"""The panel: one labelled row per establishment that has a company.

Plan shape. The two per-root tables (companies, tax regime) are joined first and
stored; the largest table, establishments, is then joined once to that company
side. Both inputs of this join have a shuffle of their own, so adaptive execution
splits a root that holds many establishments. The fixed-size lookups are joined
after the shuffle, so their text columns never travel through it.

Row semantics: establishments join every company row of their root (none:
dropped) and every regime row (none: regime columns NULL); repeats multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.rules import first_failure
from cadastra.functions.text import label
from cadastra.operators.cleanse import registration_type
from cadastra.operators.lookups import join_lookup
from cadastra.session import stored
from cadastra.specs import (
    FALLBACK_NATURE_LABELS,
    FALLBACK_REASON_LABELS,
    HEAD_OFFICE_LABELS,
    NOT_INFORMED,
    OPTION_LABELS,
    PANEL_COLUMNS,
    SIZE_LABELS,
    STATUS_LABELS,
    STATUS_TYPE_DEFAULT,
    STATUS_TYPE_LABELS,
)

_EST_COLUMNS = (
    "cnpj_basico", "matriz_filial", "codigo_situacao", "tipo_situacao_cadastral", "codigo_motivo",
    "data_situacao_cadastral", "data_inicio_atividades", "codigo_cnae", "codigo_municipio",
)
_SIMPLES_COLUMNS = (
    "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
    "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
)
_MATCHED = "_tem_simples"


def establishment_side(est: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The establishment columns of the panel, of rows with a root. `extra` names more to carry through."""
    if "tipo_situacao_cadastral" not in est.columns:
        est = est.withColumn("tipo_situacao_cadastral",
                             registration_type(F.col("codigo_situacao"), F.col("codigo_motivo")))
    return est.select(*_EST_COLUMNS, *extra).where(F.col("cnpj_basico").isNotNull())


def company_side(empresa: DataFrame, simples: DataFrame) -> DataFrame:
    """Companies with the tax regime of their root."""
    sim_p = simples.select("cnpj_basico", *_SIMPLES_COLUMNS, F.lit(True).alias(_MATCHED)) \
        .where(F.col("cnpj_basico").isNotNull())
    emp_p = empresa.select("cnpj_basico", "natureza_juridica", "porte_empresa") \
        .where(F.col("cnpj_basico").isNotNull())
    return emp_p.join(sim_p, "cnpj_basico", "left")


def join_panel(est: DataFrame, simples: DataFrame, empresa: DataFrame,
               municipio: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """The unlabelled panel join: options as stored, municipality columns attached.

    `extra` names establishment columns to carry through (e.g. a foreign flag).
    """
    return join_sides(establishment_side(est, extra), stored(company_side(empresa, simples), "empresas-regime"), municipio)


def join_sides(establishments: DataFrame, companies: DataFrame, municipio: DataFrame | None = None) -> DataFrame:
    """Both sides of the panel joined on the root, with municipality columns."""
    joined = establishments.join(companies, "cnpj_basico", "inner")
    if municipio is not None:
        mun = municipio.select(
            F.col("cod_mn_dados_abertos").alias("_cod_mun"),
            F.col("codigo").cast("int").alias("codigo_ibge"),
            F.col("nome").alias("nome_municipio"),
            F.col("uf").cast("int").alias("uf"),
            F.col("sigla_uf").alias("sigla_uf"),
        )
        joined = join_lookup(joined, mun, "codigo_municipio", "_cod_mun")
    else:
        joined = joined.withColumns({
            "codigo_ibge": F.lit(None).cast("int"),
            "nome_municipio": F.lit(None).cast("string"),
            "uf": F.lit(None).cast("int"),
            "sigla_uf": F.lit(None).cast("string"),
        })
    return joined


def _option_label(c: Column) -> Column:
    return F.when(F.col(_MATCHED), label(c, OPTION_LABELS, NOT_INFORMED))


def label_panel(joined: DataFrame, motivo: DataFrame | None = None,
                natureza: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Code-to-label columns and the 26 columns in published order (plus `extra`)."""
    df = joined
    if motivo is not None:
        mot = motivo.select(F.col("codigo").alias("_cod_mot"), F.col("descricao").alias("_desc_mot"))
        df = join_lookup(df, mot, "codigo_motivo", "_cod_mot")
        reason = F.coalesce(F.col("_desc_mot"), F.lit(NOT_INFORMED))
    else:
        reason = label(F.col("codigo_motivo"), FALLBACK_REASON_LABELS, NOT_INFORMED)
    if natureza is not None:
        nat = natureza.select(F.col("codigo").alias("_cod_nat"), F.col("descricao").alias("_desc_nat"))
        df = join_lookup(df, nat, "natureza_juridica", "_cod_nat")
        nature = F.coalesce(F.col("_desc_nat"), F.lit(NOT_INFORMED))
    else:
        nature = label(F.col("natureza_juridica"), FALLBACK_NATURE_LABELS, NOT_INFORMED)

    exprs = {
        "cnpj_basico": F.col("cnpj_basico").cast("bigint"),
        "matriz_filial": F.col("matriz_filial").cast("int"),
        "descricao_matriz_filial": label(F.col("matriz_filial"), HEAD_OFFICE_LABELS, NOT_INFORMED),
        "codigo_situacao": F.col("codigo_situacao").cast("int"),
        "descricao_situacao": label(F.col("codigo_situacao"), STATUS_LABELS, NOT_INFORMED),
        "tipo_situacao_cadastral": F.col("tipo_situacao_cadastral").cast("int"),
        "descricao_tipo_situacao": label(F.col("tipo_situacao_cadastral"), STATUS_TYPE_LABELS, STATUS_TYPE_DEFAULT),
        "codigo_motivo": F.col("codigo_motivo").cast("int"),
        "descricao_motivo": reason,
        "data_situacao_cadastral": F.col("data_situacao_cadastral"),
        "data_inicio_atividades": F.col("data_inicio_atividades"),
        "codigo_cnae": F.col("codigo_cnae").cast("int"),
        "natureza_juridica": F.col("natureza_juridica").cast("int"),
        "descricao_natureza_juridica": nature,
        "porte_empresa": F.col("porte_empresa").cast("int"),
        "descricao_porte": label(F.col("porte_empresa"), SIZE_LABELS, NOT_INFORMED),
        "opcao_simples": _option_label(F.col("opcao_simples")),
        "data_opcao_simples": F.col("data_opcao_simples"),
        "data_exclusao_simples": F.col("data_exclusao_simples"),
        "opcao_mei": _option_label(F.col("opcao_mei")),
        "data_opcao_mei": F.col("data_opcao_mei"),
        "data_exclusao_mei": F.col("data_exclusao_mei"),
        "codigo_ibge": F.col("codigo_ibge"),
        "nome_municipio": F.col("nome_municipio"),
        "uf": F.col("uf"),
        "sigla_uf": F.col("sigla_uf"),
    }
    return df.select(*[exprs[c].alias(c) for c in PANEL_COLUMNS], *extra)


def build_panel(est: DataFrame, simples: DataFrame, empresa: DataFrame,
                motivo: DataFrame | None = None, natureza: DataFrame | None = None,
                municipio: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned establishments + regime + companies + lookups -> the 26-column panel."""
    joined = join_panel(est, simples, empresa, municipio, extra)
    return label_panel(joined, motivo, natureza, extra)


def filter_panel(panel: DataFrame, uf: str | None = None, status: int | None = None,
                 regime: bool | None = None, include_inactive: bool = True,
                 exclude_foreign: bool = False, foreign_flag: str = "estrangeiro",
                 activity: int | None = None) -> DataFrame:
    """Panel filters, each off by default (the defaults return the whole panel).

    Written as plain predicates so they push into the scan of a stored panel.
    """
    df = panel
    if uf is not None:
        df = df.where(F.col("sigla_uf") == F.lit(uf.strip().upper()))
    if status is not None:
        df = df.where(F.col("codigo_situacao") == F.lit(status))
    if regime is True:
        df = df.where(F.col("opcao_simples") == "Sim")
    elif regime is False:
        df = df.where(F.col("opcao_simples").isNull() | (F.col("opcao_simples") != "Sim"))
    if not include_inactive:
        df = df.where(F.col("codigo_situacao") == 2)
    if exclude_foreign:
        df = df.where(~F.coalesce(F.col(foreign_flag), F.lit(False)))
    if activity is not None:
        df = df.where(F.col("codigo_cnae") == F.lit(activity))
    return df


def format_panel_export(panel: DataFrame) -> DataFrame:
    """Human-readable panel: Sim/Não flags and dates as 8 padded digits."""
    def pad_date(c: str) -> Column:
        d = F.regexp_replace(F.col(c), r"[^0-9]", "")
        return F.when(F.length(d) >= 8, d).otherwise(F.lpad(d, 8, "0"))

    def yes_no(c: str) -> Column:
        col = F.col(c)
        return F.when(col.isin("S", "Sim"), F.lit("Sim")).when(col.isin("N", "Não"), F.lit("Não")).otherwise(col)

    changed = {
        "matriz_filial": F.when(F.col("matriz_filial") == 1, F.lit("Sim"))
        .when(F.col("matriz_filial") == 0, F.lit("Não")).otherwise(F.lit(NOT_INFORMED)),
        "opcao_simples": yes_no("opcao_simples"),
        "opcao_mei": yes_no("opcao_mei"),
    }
    for c in ("data_situacao_cadastral", "data_inicio_atividades", "data_opcao_simples",
              "data_exclusao_simples", "data_opcao_mei", "data_exclusao_mei"):
        changed[c] = pad_date(c)
    listed = ["cnpj_basico", "matriz_filial", "opcao_simples", "opcao_mei", "data_situacao_cadastral",
              "data_inicio_atividades", "data_opcao_simples", "data_exclusao_simples", "data_opcao_mei",
              "data_exclusao_mei"]
    rest = [c for c in panel.columns if c not in listed]
    return panel.select(*[changed.get(c, F.col(c)).alias(c) for c in listed], *rest)


def _within(name: str, low: int, high: int) -> Column:
    return F.when(F.col(name).between(low, high), F.col(name)).alias(name)


def _regime_words(option: Column, exclusion: Column) -> Column:
    left = F.coalesce(exclusion, F.lit("")) != ""
    return (F.when(F.coalesce(option, F.lit("")).isin("", "N"), "Não optante").when((option == "S") & left, "Excluído")
            .when(option == "S", "Ativo").otherwise("Indefinido"))


def status_summary(joined: DataFrame) -> DataFrame:
    """Each row of the unlabelled panel join in plain words. Codes out of range become NULL; flags are never NULL."""
    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return joined.select(
        _within("cnpj_basico", 10_000_000, 99_999_999),
        F.when(F.col("matriz_filial") == 1, "Matriz").when(F.col("matriz_filial") == 2, "Filial").otherwise("Indefinido").alias("tipo_estabelecimento"),
        flag(F.col("codigo_situacao") == 2).alias("estabelecimento_ativo"),
        _regime_words(F.col("opcao_simples"), F.col("data_exclusao_simples")).alias("situacao_simples"),
        _regime_words(F.col("opcao_mei"), F.col("data_exclusao_mei")).alias("situacao_mei"),
        _within("natureza_juridica", 1, 9999),
        _within("porte_empresa", 1, 5),
        flag(F.col("porte_empresa") == 1).alias("is_microempresa"),
        flag(F.col("porte_empresa") == 2).alias("is_pequena_empresa"),
    )


def business_rules(joined: DataFrame) -> DataFrame:
    """First failing business rule of each row of the unlabelled panel join. Missing values skip all rules but the root's."""
    rules = [
        (F.col("cnpj_basico").isNull() | ~F.col("cnpj_basico").between(10_000_000, 99_999_999), "cnpj_basico"),
        *[(~F.col(c).isin("", "S", "N"), c) for c in ("opcao_simples", "opcao_mei")],
        (~F.col("natureza_juridica").between(1, 9999), "natureza_juridica"),
        (~F.col("porte_empresa").between(1, 5), "porte_empresa"),
    ]
    return joined.select("cnpj_basico", first_failure(rules).alias("primeiro_erro"))
