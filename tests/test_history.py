"""Merging snapshots into the current-state table, on small made-up lines."""

from __future__ import annotations

import pytest

from cadastra.operators.history import merge_snapshots, snapshot_changes
from cadastra.plans.history import upsert_current_establishments
from tests.conftest import rows_of

LINES = "cnpj_completo string, snapshot string, _arquivo_fonte string, _linha long, codigo_situacao int, codigo_motivo int, cep string, uf string"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([
        ("a", "2024-03", "f", 0, 2, 0, "01000000", "SP"),
        ("a", "2024-04", "f", 1, 2, 0, "02000000", "SP"),
        ("a", "2024-04", "f", 9, 8, 1, None, "SP"),  # the last line of its month counts
        ("b", "2024-03", "f", 3, 2, 0, "03000000", "RJ"),  # absent later: stays
        ("c", "2024-04", "f", 2, 3, 5, "04000000", "MG"),
        ("d", "2024-03", "f", 4, 2, 0, None, None),
        ("d", "2024-04", "f", 5, 2, 0, None, "BA"),  # neither status nor postcode changes
        (None, "2024-04", "f", 6, 2, 0, None, None),
    ], LINES)


def test_newest_month_wins_in_any_order_of_arrival(spark, lines):
    once = merge_snapshots(None, lines)
    assert {r.cnpj_completo: (r.codigo_situacao, r.cep, r.uf, r.ultimo_snapshot) for r in once.collect()} == {
        "a": (8, None, "SP", "2024-04"), "b": (2, "03000000", "RJ", "2024-03"),
        "c": (3, "04000000", "MG", "2024-04"), "d": (2, None, "BA", "2024-04")}
    march, april = (lines.where(f"snapshot = '2024-{m}'") for m in ("03", "04"))
    for first, second in ((march, april), (april, march), (lines, april)):
        assert rows_of(merge_snapshots(merge_snapshots(None, first), second)) == rows_of(once)
    corrected = april.where("_linha = 1")
    assert merge_snapshots(once, corrected).where("cnpj_completo = 'a'").first().cep == "02000000"


def test_changes_between_two_months(lines):
    got = {r.cnpj_completo: tuple(r)[1:] for r in snapshot_changes(lines, "2024-03", "2024-04").collect()}
    assert got == {"a": ("alterado", 2, 8, "01000000", None), "b": ("removido", 2, None, "03000000", None),
                   "c": ("novo", None, 3, None, "04000000")}


def test_merging_into_a_stored_table_again_changes_nothing(spark, sf001, tmp_path):
    first = upsert_current_establishments(spark, sf001, f"file://{tmp_path}")
    again = upsert_current_establishments(spark, sf001, f"file://{tmp_path}")
    assert first.inputFiles() != again.inputFiles()
    assert rows_of(first) == rows_of(again)
