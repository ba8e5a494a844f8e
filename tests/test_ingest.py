"""Archives that wait for a stream are read together. All lines are made up."""

from __future__ import annotations

import pytest
from conftest import raw_lines

from cadastra.streaming import ingest


def land(spark, landing, entity: str, archives: range) -> None:
    """One archive for each number, with a single line."""
    for i in archives:
        lines = raw_lines(spark, entity, [{"cnpj_basico": f"{i:08d}", "situacao_cadastral": "02"}]).selectExpr("*", "timestamp '2024-05-20' AS recebido")
        lines.write.parquet(str(landing / f"archive-{i}"))


def batches(checkpoint) -> int:
    return len(list((checkpoint / "commits").glob("[0-9]*")))


def test_counts_of_waiting_archives_take_one_batch(spark, tmp_path):
    land(spark, tmp_path / "landing", "estabelecimento", range(1, 5))
    ingest.stream_status_counts(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert batches(tmp_path / "checkpoint") == 1
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [("2024-05", 2, 4)]


@pytest.mark.parametrize("entity", ["estabelecimento", "socio"])
def test_cleaning_waiting_archives_takes_one_batch(spark, tmp_path, entity):
    land(spark, tmp_path / "landing", entity, range(1, 5))
    ingest.stream_clean(spark, str(tmp_path / "landing"), entity, str(tmp_path / "out"), str(tmp_path / "checkpoint"), "2024-05")
    assert batches(tmp_path / "checkpoint") == 1
    assert {r.cnpj_basico for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {1, 2, 3, 4}
