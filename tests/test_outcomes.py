"""Rows are validated, repaired and validated again; every outcome is reported, and repairs touch failing rows only. All lines are made up."""

from __future__ import annotations

import logging
import re

import pytest
from conftest import raw_lines, rows_of

from cadastra.operators import outcomes
from cadastra.operators.cleanse import clean_entity
from cadastra.plans import outcomes as jobs
from cadastra.plans.entities import cleaned
from cadastra.plans.quality import clean_validated_empresa
from cadastra.sources.records import SCHEMAS, records_from_json, records_to_json
from cadastra.specs import ENTITIES


def test_outcome_counts_add_up_to_the_input(spark, odd, caplog):
    with caplog.at_level(logging.INFO, logger="cadastra.plans.quality"):
        kept = clean_validated_empresa(spark, odd).count()
    valid, corrected, invalid = (int(n) for n in re.findall(r"[0-9]+", caplog.messages[-1]))
    assert valid + corrected == kept
    assert kept + invalid == cleaned(spark, odd, "empresa").count()


@pytest.mark.parametrize("entity", ["socio", "simples", "estabelecimento"])
def test_every_row_has_an_outcome(spark, odd, caplog, entity):
    job = getattr(jobs, f"clean_validated_{entity}")
    with caplog.at_level(logging.INFO, logger="cadastra.plans.outcomes"):
        kept = job(spark, odd).count()
        every = job(spark, odd, remove_invalid=False)
        untouched = job(spark, odd, remove_invalid=False, attempt_correction=False)
    valid, corrected, invalid = (int(n) for n in re.findall(r"[0-9]+", caplog.messages[0]))
    rows = cleaned(spark, odd, entity)
    assert valid + corrected == kept and kept + invalid == every.count() == rows.count()
    assert rows_of(untouched.select(rows.columns)) == rows_of(rows)


def test_repairs_of_partners(spark):
    lines = [{"cnpj_basico": "12345678", "nome_socio": "ANA", "cnpj_cpf_socio": c} for c in ("***123456**", "12345678000195", "123456780001", "123456789012345")]
    lines += [{"cnpj_basico": "00000123", "nome_socio": "ANA", "cnpj_cpf_socio": "1"}, {"cnpj_basico": "123", "nome_socio": "ANA"}]
    got = outcomes.partner_outcomes(clean_entity(raw_lines(spark, "socio", lines), "socio")).collect()
    assert [(r.cnpj_basico, r.cnpj_cpf_socio, r.outcome, r.corrigidos) for r in got] == [
        (12345678, "00000123456", "corrected", ["cnpj_cpf_socio"]), (12345678, "12345678000195", "valid", []),
        (12345678, "00123456780001", "corrected", ["cnpj_cpf_socio"]), (12345678, "12345678901234", "corrected", ["cnpj_cpf_socio"]),
        (123, "1", "invalid", []), (123, None, "valid", [])]


def test_repairs_of_establishments(spark):
    base = {"cnpj_ordem": "0001", "cnpj_dv": "95", "situacao_cadastral": "02", "uf": "sp "}
    lines = [{**base, "cnpj_basico": "12.345.678"}, {**base, "cnpj_basico": "12345678"}, {**base, "cnpj_basico": "12345678", "situacao_cadastral": "ativa"},
             {**base, "cnpj_basico": "00.000.000"}]
    got = outcomes.establishment_outcomes(raw_lines(spark, "estabelecimento", lines)).collect()
    assert [(r.cnpj_completo, r.codigo_situacao, r.outcome) for r in got][:3] == [
        ("12345678000195", 2, "corrected"), ("12345678000195", 2, "valid"), ("12345678000195", None, "invalid")]
    assert got[3].outcome == "invalid"


@pytest.mark.parametrize("entity", ENTITIES)
def test_records_survive_a_round_trip_through_json(spark, odd, entity):
    rows = cleaned(spark, odd, entity)
    back = records_from_json(records_to_json(rows), entity)
    assert set(SCHEMAS) == set(ENTITIES) and back.schema.simpleString() == rows.schema.simpleString()
    assert rows_of(back) == rows_of(rows)
