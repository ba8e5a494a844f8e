"""Exchange jobs: JSON records and user-defined entity specifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators.spec import EntitySpec, apply_spec
from cadastra.plans.entities import cleaned
from cadastra.sources.records import records_to_json
from cadastra.sources.tables import latest_snapshot, read_table


def company_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned company rows as JSON objects."""
    return records_to_json(cleaned(spark, root, "empresa"))


# A compact company layout: root, name and capital, with a chosen subset of steps.
COMPANY_SUMMARY_SPEC = EntitySpec(
    name="empresa_resumo",
    layout=("cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
            "capital_social", "porte_empresa", "ente_federativo_responsavel"),
    types={"cnpj_basico": "bigint", "natureza_juridica": "int", "capital_social": "double",
           "cpf_no_nome": "string"},
    steps={
        "cnpj_basico": ("strip", "digits"),
        "razao_social": ("strip", "null_tokens", "remove_person_id", "upper"),
        "natureza_juridica": ("strip", "null_tokens"),
        "capital_social": ("strip", "null_tokens", "capital"),
    },
    keep=("cnpj_basico", "razao_social", "natureza_juridica", "capital_social"),
)


def apply_custom_spec(spark: SparkSession, root: str, spec: EntitySpec = COMPANY_SUMMARY_SPEC,
                      entity: str = "empresa") -> DataFrame:
    """Run a user-supplied specification over the latest snapshot of an entity's lines."""
    return apply_spec(latest_snapshot(read_table(spark, root, entity)), spec)
