"""Owners, documents, status periods and survival on small made-up tables, against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import deque

from cadastra.operators import dossier, graph, history

SOCIO = "cnpj_basico long, identificador_socio long, nome_socio string, cnpj_cpf_socio string"


def owned_by(company: int, owner: int) -> tuple:
    return (company, 1, f"HOLDING {owner}", f"{owner:08d}000100")


def nearest_owners(rows: list[tuple]) -> dict:
    above, people = {}, {}
    for company, kind, name, number in rows:
        if kind == 1 and number and len(number) == 14:
            above.setdefault(company, set()).add(int(number[:8]))
        elif kind in (2, 3) and name is not None:
            people.setdefault(company, set()).add((name, number))
    found = {}
    for company in {r[0] for r in rows} - {None}:
        steps, queue = {company: 1}, deque([company])
        while queue:
            at = queue.popleft()
            for person in people.get(at, ()):
                found.setdefault((company, *person), steps[at])
            for owner in above.get(at, ()):
                if owner not in steps:
                    steps[owner] = steps[at] + 1
                    queue.append(owner)
    return found


def test_final_owners_equal_breadth_first_search(spark):
    """A chain of 70 companies that ends in a loop, a hub above 400, self-ownership, random links, repeats and odd rows."""
    rng = random.Random(2)
    rows = [owned_by(i, i + 1) for i in range(1, 70)] + [owned_by(70, 60), owned_by(65, 65)]
    rows += [owned_by(1000 + i, 500) for i in range(400)] + [owned_by(500, 1), owned_by(500, 501)]
    rows += [owned_by(rng.randrange(2000, 2060), rng.randrange(2000, 2060)) for _ in range(150)]
    rows += [(i, rng.choice((2, 3)), f"P{i % 7}", rng.choice((None, "123456"))) for i in (66, 500, 501, 1003, *range(2000, 2060, 4))]
    rows += [(66, 2, None, "1"), (None, 2, "X", "1"), (7, 1, "SHORT ID", "12345"), (7, None, "Y", None)]
    socio = spark.createDataFrame([*rows, *rows[::3]], SOCIO)
    got = {(r.cnpj_basico, r.nome_socio, r.cnpj_cpf_socio): r.niveis for r in graph.final_owners(socio).collect()}
    assert got == nearest_owners(rows) and max(got.values()) == 68
    assert graph.final_owners(socio).count() == len(got)


def test_status_periods_bridge_gaps_and_ignore_order(spark):
    lines = [("A", "2024-01", "20200101", 2), ("A", "2024-02", "20200101", 2), ("A", "2024-04", "20200101", 2), ("A", "2024-05", "20240501", 8),
             ("A", "2024-06", None, None), ("A", "2024-07", None, None), ("A", "2024-08", "20240801", 2),
             ("B", "2024-03", "20200101", 4), ("B", "2024-03", "20210101", 3), ("B", "2024-03", "20210101", None), (None, "2024-03", "20210101", 2)]
    want = {("A", 2, "2024-01", "2024-04", False), ("A", 8, "2024-05", "2024-05", False), ("A", None, "2024-06", "2024-07", False),
            ("A", 2, "2024-08", "2024-08", True), ("B", 3, "2024-03", "2024-03", True)}
    for rows in (lines, lines[::-1] + lines[:4]):
        df = spark.createDataFrame(rows, "cnpj_completo string, snapshot string, data_situacao_cadastral string, codigo_situacao int")
        got = [tuple(r) for r in history.status_periods(df).collect()]
        assert set(got) == want and len(got) == len(want)


def test_dossier_lists_every_branch_once(spark):
    companies = spark.createDataFrame([(1, "A", 1, 1, 1.0), (1, "A", 1, 1, 1.0), (1, "B", 1, 1, None), (2, "C", None, None, None), (None, "N", 1, 1, 1.0)],
                                      "cnpj_basico long, razao_social string, natureza_juridica int, porte_empresa int, capital_social double")
    est = spark.range(5000).selectExpr("1L AS cnpj_basico", "IF(id = 7, NULL, lpad(id % 4000, 14, '0')) AS cnpj_completo", "1 AS matriz_filial",
                                       "2 AS codigo_situacao", "'SP' AS uf", "1 AS codigo_municipio", "1 AS codigo_cnae")
    partners = spark.createDataFrame([(1, "Z", None, 5, "1"), (1, None, "1", 5, "1"), (1, "É", "1", 5, "1"), (9, "W", "1", 5, "1")],
                                     "cnpj_basico long, nome_socio string, cnpj_cpf_socio string, qualificacao_socio long, data_entrada_sociedade string")
    regimes = spark.createDataFrame([(1, "Ativo", "Ativo")], "cnpj_basico long, situacao_simples string, situacao_mei string")
    got = {(r.cnpj_basico, r.razao_social): r for r in dossier.company_documents(companies, est, partners, regimes).collect()}
    assert set(got) == {(1, "A"), (1, "B"), (2, "C")}
    numbers = [e.cnpj_completo for e in got[1, "A"].estabelecimentos]
    assert numbers == [None, *(f"{i:014d}" for i in range(4000))]
    assert [p.nome_socio for p in got[1, "B"].socios] == [None, "Z", "É"]
    assert got[2, "C"].estabelecimentos == got[2, "C"].socios == got[2, "C"].regimes == []
