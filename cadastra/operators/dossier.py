"""One nested document per company, with everything recorded under its root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPANY = ("cnpj_basico", "razao_social", "natureza_juridica", "porte_empresa", "capital_social")
ESTABLISHMENT = ("cnpj_completo", "matriz_filial", "codigo_situacao", "uf", "codigo_municipio", "codigo_cnae")
PARTNER = ("nome_socio", "cnpj_cpf_socio", "qualificacao_socio", "data_entrada_sociedade")
REGIME = ("situacao_simples", "situacao_mei")


def listed(df: DataFrame, fields: tuple[str, ...], name: str) -> DataFrame:
    """Per root the distinct elements of a table, sorted field by field, NULL first.

    Repeats go before the lists are made, map-side, so a list holds each element once from the start.
    """
    elements = df.where(F.col("cnpj_basico").isNotNull()).select("cnpj_basico", F.struct(*fields).alias("_e")).distinct()
    return elements.groupBy("cnpj_basico").agg(F.array_sort(F.collect_list("_e")).alias(name))


def company_documents(companies: DataFrame, establishments: DataFrame, partners: DataFrame, regimes: DataFrame) -> DataFrame:
    """Distinct companies, each with the lists `estabelecimentos`, `socios` and `regimes` of its root.

    Every list is complete before the join, so the join moves one row per root from each table. A root
    with conflicting company lines gives a document for each.
    """
    out = companies.where(F.col("cnpj_basico").isNotNull()).select(*COMPANY).distinct()
    for df, fields, name in ((establishments, ESTABLISHMENT, "estabelecimentos"), (partners, PARTNER, "socios"), (regimes, REGIME, "regimes")):
        out = out.join(listed(df, fields, name), "cnpj_basico", "left").withColumn(name, F.coalesce(name, F.array()))
    return out
