"""Masking personal ids, for tables that leave the organisation.

A masked person id keeps the six middle digits, the part the registry itself publishes: ***456789**.
Masking a masked value changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import digits_only, prep_field, strip_field, to_long
from cadastra.operators.cleanse import upper_clean

# Eleven digits in a row or as 123.456.789-01, with no further digit on either side.
PERSON_ID = r"(?<![0-9])(?:[0-9]{3}([0-9]{6})[0-9]{2}|[0-9]{3}\.([0-9]{3})\.([0-9]{3})-[0-9]{2})(?![0-9])"


def mask_text(text: Column) -> Column:
    """Mask every person id inside a text."""
    return F.regexp_replace(text, PERSON_ID, "***$1$2$3**")


def mask_document(number: Column, is_company: Column | None = None) -> Column:
    """A masked person id; a company's 14 digits stay where `is_company` is true; anything else is NULL."""
    digits = digits_only(number)
    out = F.when(F.length(digits) == 11, F.concat(F.lit("***"), F.substring(digits, 4, 6), F.lit("**"))) \
        .when(F.length(digits) == 6, F.concat(F.lit("***"), digits, F.lit("**")))
    return out if is_company is None else out.when((F.length(digits) == 14) & is_company, digits)


def shareable_companies(lines: DataFrame) -> DataFrame:
    """Raw company lines as shareable rows; the columns about partners are NULL."""
    none = F.lit(None).cast("string")
    return lines.select(F.lit("empresa").alias("origem"), to_long(strip_field(F.col("cnpj_basico"))).alias("cnpj_basico"),
                        mask_text(upper_clean(prep_field(F.col("razao_social")))).alias("nome"), none.alias("documento"),
                        none.alias("representante"), none.alias("documento_representante"))


def shareable_partners(lines: DataFrame) -> DataFrame:
    """Raw partner lines as shareable rows."""
    def name(field: str) -> Column:
        return mask_text(upper_clean(prep_field(F.col(field))))

    company = to_long(prep_field(F.col("identificador_socio"))) == 1
    return lines.select(F.lit("socio").alias("origem"), to_long(strip_field(F.col("cnpj_basico"))).alias("cnpj_basico"), name("nome_socio").alias("nome"),
                        mask_document(prep_field(F.col("cnpj_cpf_socio")), company).alias("documento"), name("nome_representante").alias("representante"),
                        mask_document(prep_field(F.col("representante_legal"))).alias("documento_representante"))
