"""Entity rows to and from JSON objects, for exchange with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the cleaned tables, whose rows are exchanged.
SCHEMAS = {
    "empresa": "cnpj_basico bigint, razao_social string, natureza_juridica int, qualificacao_responsavel int, capital_social double, "
               "porte_empresa int, ente_federativo_responsavel string, cpf_extraido string",
    "estabelecimento": "cnpj_basico bigint, matriz_filial int, nome_fantasia string, codigo_situacao int, data_situacao_cadastral string, "
                       "codigo_motivo int, nome_cidade_exterior string, data_inicio_atividades string, codigo_cnae int, cnae_secundaria string, "
                       "cep string, uf string, codigo_municipio int, cnpj_completo string, tipo_situacao_cadastral int",
    "socio": "cnpj_basico bigint, identificador_socio bigint, nome_socio string, cnpj_cpf_socio string, qualificacao_socio bigint, "
             "data_entrada_sociedade string, pais string, representante_legal string, nome_representante string, "
             "qualificacao_representante_legal bigint, faixa_etaria string",
    "simples": "cnpj_basico bigint, opcao_simples string, data_opcao_simples string, data_exclusao_simples string, "
               "opcao_mei string, data_opcao_mei string, data_exclusao_mei string",
}


def records_to_json(df: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """One JSON object per row (`registro`), NULLs written as JSON null."""
    obj = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(key, obj.alias("registro"))


def records_from_json(df: DataFrame, entity: str = "empresa", column: str = "registro") -> DataFrame:
    """Typed rows from JSON objects: unknown keys ignored, missing keys and misfit values NULL."""
    schema = T.StructType.fromDDL(SCHEMAS[entity])
    parsed = F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})
    return df.select(parsed.alias("_r")).select(*[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields])
