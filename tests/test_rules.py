"""Boundary cases of the cleaning, labelling, validation and identifier rules.

All rows here are made up for the test; person and company ids are synthetic
numbers chosen for their check digits.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.functions.ids import cnpj_valid, cpf_valid
from cadastra.operators import cleanse, panel, quality
from conftest import raw_lines


def one(df, col):
    return [r[col] for r in df.collect()]


def test_person_id_extracted_from_name(spark):
    df = cleanse.clean_empresa(raw_lines(spark, "empresa", [
        {"cnpj_basico": "12345678", "razao_social": "ana lima 52998224725"},
        {"cnpj_basico": "12345679", "razao_social": "X 11111111111"},
        {"cnpj_basico": "12345680", "razao_social": ' "  maria  " '},
    ]))
    rows = df.collect()
    assert (rows[0]["cpf_extraido"], rows[0]["razao_social"]) == ("52998224725", "ANA LIMA")
    assert (rows[1]["cpf_extraido"], rows[1]["razao_social"]) == (None, "X")
    assert rows[2]["razao_social"] == '"  MARIA  "'


def test_capital_parsing(spark):
    df = cleanse.clean_empresa(raw_lines(spark, "empresa", [
        {"cnpj_basico": "1", "capital_social": c} for c in ("1500,50", "1.500,50", "abc", "1500.00", "", "NULL")
    ]))
    assert one(df, "capital_social") == [1500.5, None, None, 1500.0, None, None]


def test_root_is_parsed_not_repaired(spark):
    df = cleanse.clean_empresa(raw_lines(spark, "empresa", [
        {"cnpj_basico": "00000000"}, {"cnpj_basico": "12.345.678"}, {"cnpj_basico": '"191"'},
        {"cnpj_basico": " 191 "}, {"cnpj_basico": ' "191" '},
    ]))
    # Quotes are stripped before white space, so quotes inside outer blanks stay.
    assert one(df, "cnpj_basico") == [0, None, 191, 191, None]


def test_size_and_state_domains(spark):
    emp = cleanse.clean_empresa(raw_lines(spark, "empresa", [
        {"cnpj_basico": "1", "porte_empresa": p} for p in ("00", "01", "05", "07", "x")]))
    assert one(emp, "porte_empresa") == [None, 1, 5, None, None]
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "1", "cnpj_ordem": "1", "cnpj_dv": "5", "uf": u} for u in (" sp ", "EX", "zz", "")]))
    assert one(est, "uf") == ["SP", None, None, None]


def test_company_id_composition(spark):
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "191", "cnpj_ordem": "1", "cnpj_dv": "5"},
        {"cnpj_basico": "191", "cnpj_ordem": "NULL", "cnpj_dv": "5"},
        {"cnpj_basico": "123456789", "cnpj_ordem": "0001", "cnpj_dv": "05"},
    ]))
    assert one(est, "cnpj_completo") == ["00000191000105", None, "123456789000105"]


def test_postcode_and_trade_name(spark):
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "1", "cep": c, "nome_fantasia": n}
        for c, n in (("1310-100", "12 34"), ("0", "ab"), ("123456789", " loja "), ("99999999", "loja 2"))
    ]))
    assert one(est, "cep") == ["01310100", None, "123456789", None]
    assert one(est, "nome_fantasia") == [None, None, "LOJA", "LOJA 2"]


def test_registration_type(spark):
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "1", "situacao_cadastral": s, "motivo_situacao_cadastral": m}
        for s, m in (("02", "00"), ("08", "01"), ("08", "05"), ("08", ""), ("02", "01"))
    ]))
    assert one(est, "tipo_situacao_cadastral") == [1, 2, 3, 0, 0]


def test_partner_cleaning(spark):
    soc = cleanse.clean_socio(raw_lines(spark, "socio", [
        {"cnpj_basico": "1", "cnpj_cpf_socio": "***123456**", "qualificacao_socio": "00",
         "representante_legal": "***000000**"},
        {"cnpj_basico": "1", "cnpj_cpf_socio": "529.982.247-25", "qualificacao_socio": "99",
         "representante_legal": "52998224725"},
        {"cnpj_basico": "1", "cnpj_cpf_socio": "***", "qualificacao_socio": "49", "representante_legal": "0"},
    ]))
    rows = soc.collect()
    assert [r["cnpj_cpf_socio"] for r in rows] == ["123456", "52998224725", None]
    assert [r["qualificacao_socio"] for r in rows] == [None, None, 49]
    assert [r["representante_legal"] for r in rows] == [None, "52998224725", None]


def test_option_spellings(spark):
    sim = cleanse.clean_simples(raw_lines(spark, "simples", [
        {"cnpj_basico": "1", "opcao_simples": o, "opcao_mei": o} for o in (" sim", "falso", "x", "NÃO", "1")]))
    assert one(sim, "opcao_simples") == ["sim", "falso", "x", "NÃO", "1"]
    norm = cleanse.normalize_simples_options(sim)
    assert one(norm, "opcao_simples") == ["S", "N", None, "N", "S"]
    assert one(cleanse.normalize_simples_options(sim, as_int=True), "opcao_mei") == ["1", "0", None, "0", "1"]


def test_panel_joins_and_labels(spark):
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "10000001", "cnpj_ordem": "1", "cnpj_dv": "1", "situacao_cadastral": "2"},
        {"cnpj_basico": "10000002", "cnpj_ordem": "1", "cnpj_dv": "1", "situacao_cadastral": "8"},
        {"cnpj_basico": "10000003", "cnpj_ordem": "1", "cnpj_dv": "1"},
    ]))
    emp = cleanse.clean_empresa(raw_lines(spark, "empresa", [
        {"cnpj_basico": "10000001", "porte_empresa": "01"}, {"cnpj_basico": "10000002"}]))
    sim = cleanse.clean_simples(raw_lines(spark, "simples", [{"cnpj_basico": "10000002", "opcao_simples": ""}]))
    out = panel.build_panel(est, sim, emp).orderBy("cnpj_basico").collect()
    assert [r["cnpj_basico"] for r in out] == [10000001, 10000002]
    assert out[0]["opcao_simples"] is None
    assert out[1]["opcao_simples"] == "Não informado"
    assert (out[0]["descricao_situacao"], out[1]["descricao_situacao"]) == ("Ativa", "Baixada")
    assert out[0]["descricao_porte"] == "Micro"
    assert out[1]["descricao_motivo"] == "Não informado"


def test_capital_versus_size_rule(spark):
    df = spark.createDataFrame(
        [(12345678, "EMPRESA A", 2062, 49, 1_000_000.0, 1, None, None),
         (12345679, "EMPRESA B", 2062, 49, 1_000_001.0, 1, None, None)],
        "cnpj_basico long, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
        "capital_social double, porte_empresa int, ente_federativo_responsavel string, cpf_extraido string")
    v = quality.validate_empresa(df).collect()
    assert [r["valido"] for r in v] == [True, False]
    assert v[1]["erros"] == ["capital_social:value_error"]


def test_check_digits(spark):
    df = spark.createDataFrame([("12345678000195", "52998224725"), ("12345678000112", "12345678901"),
                                (None, "11111111111")], "cnpj string, cpf string")
    out = df.select(cnpj_valid(F.col("cnpj")).alias("a"), cpf_valid(F.col("cpf")).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in out] == [(True, True), (False, False), (False, False)]


def test_validate_repair_validate(spark):
    df = spark.createDataFrame(
        [(12345678, "EMPRESA", 2062, 49, 10.0, 1, None, None),
         (123456789, " empresa b ", 2062, 49, 10.0, 1, None, None),
         (123, "EMPRESA C", 2062, 49, 10.0, 1, None, None)],
        "cnpj_basico long, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
        "capital_social double, porte_empresa int, ente_federativo_responsavel string, cpf_extraido string")
    out = quality.clean_validated_empresa(df, remove_invalid=False).orderBy("outcome").collect()
    by = {r["outcome"]: r for r in out}
    assert by["valid"]["cnpj_basico"] == 12345678
    assert by["corrected"]["cnpj_basico"] == 12345678 and by["corrected"]["razao_social"] == "EMPRESA B"
    assert by["invalid"]["cnpj_basico"] == 123
    assert quality.clean_validated_empresa(df).count() == 2


def test_repair_is_idempotent(spark, sf001):
    from cadastra.sources.tables import latest_snapshot, read_table
    lines = latest_snapshot(read_table(spark, sf001, "estabelecimento"))
    once = quality.repair_estabelecimento_lines(lines)
    twice = quality.repair_estabelecimento_lines(once.drop("corrigidos"))
    assert twice.where(F.size("corrigidos") > 0).count() == 0
    assert twice.drop("corrigidos").exceptAll(once.drop("corrigidos")).isEmpty()
    assert once.drop("corrigidos").exceptAll(twice.drop("corrigidos")).isEmpty()


def test_panel_without_lookups_keeps_all_columns(spark):
    from cadastra.specs import PANEL_COLUMNS
    est = cleanse.clean_estabelecimento(raw_lines(spark, "estabelecimento", [
        {"cnpj_basico": "10000001", "cnpj_ordem": "1", "cnpj_dv": "1", "situacao_cadastral": "8",
         "motivo_situacao_cadastral": "01", "municipio": "7107"}]))
    emp = cleanse.clean_empresa(raw_lines(spark, "empresa", [{"cnpj_basico": "10000001", "natureza_juridica": "2"}]))
    sim = cleanse.clean_simples(raw_lines(spark, "simples", [{"cnpj_basico": "10000001", "opcao_simples": "S"}]))
    out = panel.build_panel(est, sim, emp)
    assert tuple(out.columns) == PANEL_COLUMNS
    row = out.first()
    assert row["descricao_motivo"] == "Extinção por Encerramento"
    assert row["descricao_natureza_juridica"] == "Entidade Empresarial"
    assert row["opcao_simples"] == "Sim" and row["sigla_uf"] is None and row["codigo_ibge"] is None
