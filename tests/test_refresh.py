"""The monthly refresh over two months in one output folder. All archives here are made up for the test."""

from __future__ import annotations

import zipfile

import pytest

from cadastra.plans import pipeline, refresh
from cadastra.sources.sinks import read_current
from cadastra.specs import LAYOUTS

from conftest import duck_for, rows_of, sql_rows

PREFIXES = {"empresa": "Empresas0", "estabelecimento": "Estabelecimentos0", "socio": "Socios0", "simples": "Simples"}


def line(entity: str, root: int) -> str:
    values = {"cnpj_basico": f"{root:08d}", "cnpj_ordem": "0001", "cnpj_dv": "00", "matriz_filial": "1"}
    return ";".join(f'"{values.get(f, "")}"' for f in LAYOUTS[entity]) + "\n"


def land(landing, month: str, roots: list[int]) -> None:
    """One archive per entity; its two members share a file name and hold half of the lines each."""
    folder = landing / month
    folder.mkdir(parents=True)
    for entity, prefix in PREFIXES.items():
        with zipfile.ZipFile(folder / f"{prefix} é.zip", "w") as archive:
            for part in (0, 1):
                archive.writestr(f"parte{part}/dados.csv", "".join(line(entity, r) for r in roots[part::2]))


def roots_of(spark, out, table: str) -> list[int]:
    return sorted(int(r[0]) for r in read_current(spark, str(out), table).select("cnpj_basico").collect())


def test_second_month_replaces_the_first_after_a_stop(spark, tmp_path, monkeypatch):
    landing, out = tmp_path / "pasta de entrada", tmp_path / "saída do mês"

    def run():
        rows = pipeline.run_monthly_refresh(spark, str(landing), str(out), str(tmp_path / "base"), database="teste_mensal").collect()
        return {r["etapa"]: (r["status"], r["linhas"]) for r in rows}

    def roots(table: str) -> list[int]:
        return roots_of(spark, out, table)

    land(landing, "2024-04", [1, 2, 3, 4])
    assert run()["empresa"] == ("limpa", 4)
    assert roots("socio") == [1, 2, 3, 4]
    assert run()["painel"] == ("ja_concluida", None)

    land(landing, "2024-05", [3, 4, 5, 6, 7])
    write = pipeline.write_entity

    def stops_at_partners(df, root, entity, **options):
        written = write(df, root, entity, **options)
        if root.endswith("socio"):
            raise OSError("stopped for the test")
        return written

    monkeypatch.setattr(pipeline, "write_entity", stops_at_partners)
    with pytest.raises(OSError, match="stopped for the test"):
        run()
    monkeypatch.setattr(pipeline, "write_entity", write)
    assert roots("socio") == [1, 2, 3, 4]  # the earlier version, although the new one was written

    resumed = run()
    assert resumed["empresa"] == ("ja_concluida", None)
    assert resumed["socio"] == ("limpa", 5)
    assert resumed["painel"] == ("construido", 5)
    for table in PREFIXES:
        assert roots(table) == [3, 4, 5, 6, 7]


def test_broken_repaired_and_late_archives_lose_no_line(spark, tmp_path):
    """One archive is damaged in the middle, one is no archive, one lands late; the landing folder is given as a URI."""
    landing, out = tmp_path / "landing", tmp_path / "saida"

    def run() -> dict:
        rows = pipeline.run_monthly_refresh(spark, landing.as_uri(), str(out), str(tmp_path / "base"), database="teste_arquivos").collect()
        return {r["etapa"]: (r["status"], r["linhas"]) for r in rows}

    def add(month: str, name: str, entity: str, roots: list[int]) -> None:
        with zipfile.ZipFile(landing / month / name, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a.csv", "".join(line(entity, r) for r in roots))
            archive.writestr("b.csv", "".join(line(entity, r + 1000) for r in roots))

    land(landing, "2024-05", [1, 2, 3])
    add("2024-05", "Empresas1.zip", "empresa", list(range(10, 60)))
    whole = (landing / "2024-05/Empresas1.zip").read_bytes()
    hurt = bytearray(whole)
    second = whole.index(b"b.csv") + 5
    hurt[second : second + 40] = bytes(40)
    (landing / "2024-05/Empresas1.zip").write_bytes(hurt)
    (landing / "2024-05/Socios1.zip").write_text("<html>not found</html>")
    first = run()
    assert first["landing/2024-05/Empresas1.zip"] == first["landing/2024-05/Socios1.zip"] == ("quebrado", 0)
    assert first["mes 2024-05"] == ("aberto", None)
    assert roots_of(spark, out, "empresa") == [1, 2, 3]

    (landing / "2024-05/Empresas1.zip").write_bytes(whole)
    add("2024-05", "Socios1.zip", "socio", [7])
    add("2024-05", "Simples1.zip", "simples", [8])
    second_run = run()
    assert second_run["mes 2024-05"] == ("completo", None) and second_run["estabelecimento"] == ("ja_concluida", None)
    assert roots_of(spark, out, "empresa") == [1, 2, 3, *range(10, 60), *range(1010, 1060)]
    assert roots_of(spark, out, "socio") == [1, 2, 3, 7, 1007] and roots_of(spark, out, "simples") == [1, 2, 3, 8, 1008]

    (landing / "2024-04").mkdir()
    add("2024-04", "Empresas0.zip", "empresa", [5])
    third = run()
    assert all(third[t] == ("ja_concluida", None) for t in (*PREFIXES, "painel"))
    assert refresh.archive_lines(spark, str(out), "empresa", "2024-04").count() == 2
    add("2024-05", "Socios1.zip", "socio", [9])
    run()
    assert roots_of(spark, out, "socio") == [1, 2, 3, 9, 1009]


def test_refresh_from_tables_equals_sql_and_runs_once(spark, sf001, odd, tmp_path):
    for name, folder in (("a", sf001), ("b", odd)):
        out = str(tmp_path / name)
        first = refresh.refresh_by_archive(spark, folder, out)
        assert rows_of(first) == sql_rows(duck_for(folder), refresh.REFRESH_BY_ARCHIVE_SQL)[1]
        entries = refresh.read_ledger(spark, out).count()
        new = {r["caminho"]: r["linhas"] for r in first.where("estado = 'processado'").collect()}
        again = {r["caminho"]: (r["estado"], r["linhas"]) for r in refresh.refresh_by_archive(spark, folder, out).collect()}
        assert new and all(again[c] == ("concluído", n) for c, n in new.items())
        assert refresh.read_ledger(spark, out).count() == entries
        assert sum(refresh.archive_lines(spark, out, e).count() for e in PREFIXES) == sum(new.values())
