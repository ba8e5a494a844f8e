"""Validate, repair what fails, validate again: for partners, tax-regime rows and establishment lines.

A row and its repaired copy stand side by side in one projection, so nothing is joined or shuffled.
Each row gets an `outcome`: `valid`, `corrected` (with repaired values) or `invalid` (as it was).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import pad_cut, strip_ws
from cadastra.operators import quality
from cadastra.operators.cleanse import clean_estabelecimento, normalize_option

VALID, CORRECTED, INVALID = "valid", "corrected", "invalid"


def with_outcomes(df: DataFrame, errors: Callable[[str], Column], repairs: dict[str, Column], attempt_correction: bool = True) -> DataFrame:
    """Add `outcome` and `corrigidos`, the names of the columns that a successful repair changed.

    `errors(prefix)` lists what is wrong with the columns `<prefix><name>`; `repairs` has a new value per column.
    """
    columns = df.columns
    both = df.select("*", (F.size(errors("")) == 0).alias("_ok"), *[repairs.get(c, F.col(c)).alias(f"_r_{c}") for c in columns])
    repaired = F.lit(attempt_correction) & ~F.col("_ok") & (F.size(errors("_r_")) == 0)
    both = both.withColumn("_corrected", repaired)
    changed = [F.when(F.col("_corrected") & ~F.col(c).eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in sorted(repairs)]
    return both.select(
        *[F.when(F.col("_corrected"), F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        F.when(F.col("_ok"), VALID).when(F.col("_corrected"), CORRECTED).otherwise(INVALID).alias("outcome"),
        F.array_compact(F.array(*changed)).alias("corrigidos"),
    )


def _usual_repairs(df: DataFrame) -> dict[str, Column]:
    """Roots outside their range and blank texts become NULL."""
    texts = {f.name: F.when(strip_ws(F.col(f.name)) != "", F.col(f.name)) for f in df.schema if f.dataType.typeName() == "string"}
    return {**texts, "cnpj_basico": F.when(F.col("cnpj_basico").between(10_000_000, 99_999_999), F.col("cnpj_basico"))}


def partner_outcomes(socio: DataFrame, attempt_correction: bool = True) -> DataFrame:
    """Cleaned partners. Ids of up to 11 digits are padded to a person's, longer ones to a company's."""
    usual = _usual_repairs(socio)
    pid = usual["cnpj_cpf_socio"]
    repairs = {**usual, "cnpj_cpf_socio": F.when(F.length(pid) <= 11, pad_cut(pid, 11)).otherwise(pad_cut(pid, 14))}
    return with_outcomes(socio, quality.socio_errors, repairs, attempt_correction)


def regime_outcomes(simples: DataFrame, attempt_correction: bool = True) -> DataFrame:
    """Cleaned tax-regime rows. Options are read in any known spelling."""
    repairs = _usual_repairs(simples) | {c: normalize_option(F.col(c)) for c in ("opcao_simples", "opcao_mei")}
    return with_outcomes(simples, quality.simples_errors, repairs, attempt_correction)


def establishment_outcomes(lines: DataFrame, attempt_correction: bool = True) -> DataFrame:
    """Raw establishment lines, cleaned after their repair: the 15 cleaned columns and `outcome`."""
    repaired = quality.repaired_line_fields()
    used = sorted({*repaired, *quality.TYPED_EST_FIELDS, "data_situacao_cadastral", "data_inicio_atividade", "cnae_fiscal_secundaria"})
    judged = with_outcomes(lines.select(*used), quality.line_type_errors, repaired, attempt_correction)
    return clean_estabelecimento(judged, keep=("outcome",))


def error_rows(df: DataFrame, entity: str, errors: Column, root: Column, values: dict[str, Column]) -> DataFrame:
    """One row per error of each row: entidade, cnpj_basico, campo, tipo and valor, the failing field as text."""
    by_field = F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value.cast("string"))])
    found = df.select(root.cast("string").alias("cnpj_basico"), by_field.alias("_valores"), F.explode(errors).alias("_erro"))
    field = F.split_part("_erro", F.lit(":"), F.lit(1))
    return found.select(F.lit(entity).alias("entidade"), "cnpj_basico", field.alias("campo"),
                        F.split_part("_erro", F.lit(":"), F.lit(2)).alias("tipo"), F.try_element_at("_valores", field).alias("valor"))


def error_log(socio: DataFrame, simples: DataFrame, lines: DataFrame) -> DataFrame:
    """Every validation error of cleaned partners, cleaned tax-regime rows and raw establishment lines."""
    def own(*names: str) -> dict[str, Column]:
        return {n: F.col(n) for n in names}

    root = F.col("cnpj_basico")
    return (
        error_rows(socio, "socio", quality.socio_errors(), root, own("cnpj_basico", "cnpj_cpf_socio", "nome_socio", "nome_representante", "representante_legal"))
        .unionByName(error_rows(simples, "simples", quality.simples_errors(), root, own("cnpj_basico", "opcao_simples", "opcao_mei")))
        .unionByName(error_rows(lines, "estabelecimento", quality.line_type_errors(), quality.line_value("cnpj_basico"),
                                {n: quality.line_value(n) for n in ("cnpj_basico", *quality.TYPED_EST_FIELDS)}))
    )
