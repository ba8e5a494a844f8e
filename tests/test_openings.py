"""New establishments are announced once, whatever the order of arrival and wherever a run stops. All lines are made up."""

from __future__ import annotations

import pytest
from conftest import raw_lines, rows_of

from cadastra.streaming import openings


def line(root: int, opened: str, **other) -> dict:
    return {"cnpj_basico": f"{root:08d}", "cnpj_ordem": "0001", "cnpj_dv": "10", "situacao_cadastral": "02", "data_inicio_atividade": opened, "uf": "SP", **other}


ARCHIVES = [
    [line(1, "20240501"), line(1, "20240501"), line(2, "20240401"), line(3, "20240331"), line(4, "20240502", situacao_cadastral="08"), line(5, "20240599")],
    [line(1, "20240501"), line(1, "20240501", uf="RJ"), line(6, "20240601"), line(7, "")],
    [line(2, "20240401", snapshot="2024-04"), line(3, "20240331", snapshot="2024-04"), line(8, "20240301", snapshot="2024-04"), line(9, "20240229", snapshot="2024-04")],
]
WANT = {("1", "SP", "ONE"), ("1", "SP", "UNO"), ("1", "RJ", "ONE"), ("1", "RJ", "UNO"), ("2", "SP", "TWO"), ("3", "SP", None), ("8", "SP", None)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_announced_once_after_restarts(spark, tmp_path, order):
    companies = spark.createDataFrame([(1, "ONE"), (1, "UNO"), (1, "ONE"), (2, "TWO"), (99, "OTHER")], "cnpj_basico long, razao_social string")
    out, landing = str(tmp_path / "out"), tmp_path / "landing"

    def announce() -> None:
        openings.stream_new_openings(spark, str(landing), companies, out, str(tmp_path / "checkpoint"))

    for i in order:  # each run ends with its batch committed; the next one starts from there
        lines = raw_lines(spark, "estabelecimento", ARCHIVES[i]).selectExpr("*", "timestamp '2024-05-20' AS recebido")
        lines.write.parquet(str(landing / f"archive-{i}"))
        announce()
    before = rows_of(spark.read.parquet(out))
    assert {(str(int(r[0][:8])), r[2], r[4]) for r in before} == WANT and set(before.values()) == {1}

    # A run that stopped after it had planned its last batch, but before it noted the commit, does the batch again.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for note in (last, last.with_name(f".{last.name}.crc")):
        note.unlink(missing_ok=True)
    announce()
    assert rows_of(spark.read.parquet(out)) == before


def test_waiting_archives_share_a_batch(spark, tmp_path):
    companies = spark.createDataFrame([(1, "ONE")], "cnpj_basico long, razao_social string")
    landing, commits = tmp_path / "landing", tmp_path / "checkpoint" / "commits"

    def announce(archives: range) -> int:
        """Land archives of one line each; returns how many batches there were so far."""
        for i in archives:
            raw_lines(spark, "estabelecimento", [line(i, "20240501")]).selectExpr("*", "timestamp '2024-05-20' AS recebido").write.parquet(str(landing / f"archive-{i}"))
        openings.stream_new_openings(spark, str(landing), companies, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return len(list(commits.glob("[0-9]*")))

    assert announce(range(1, 6)) == 1
    assert announce(range(6, 7)) == 2  # one that lands later doesn't wait for others
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
