"""Stock, surroundings, people, contacts, masking and name matching on small made-up tables, against plain Python."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from cadastra.operators import diligence, market, matching, sharing
from conftest import raw_lines


def test_stock_has_no_gaps_and_never_falls_below_zero(spark):
    rows = [("SP", "20230115", 2, "20230115"), ("SP", "20230101", 8, "20230131"), ("SP", "20230101", 8, "20230401"), ("SP", "20230101", 8, "20221231"),
            ("SP", "20230101", 8, "0"), ("SP", "20230230", 2, None), (None, "20230301", None, None), ("RJ", "20991231", 2, None), ("RJ", "20230201", 8, "20991231")]
    est = spark.createDataFrame(rows, "uf string, data_inicio_atividades string, codigo_situacao int, data_situacao_cadastral string")
    latest = F.lit(datetime.date(2023, 4, 1))
    got = {(r.uf, r.mes): (r.aberturas, r.baixas, r.estoque) for r in market.business_stock(est, latest).collect()}
    assert len(got) == 12
    assert [got["SP", f"2023-0{m}"] for m in range(1, 5)] == [(3, 1, 2), (0, 0, 2), (0, 0, 2), (0, 1, 1)]
    assert [got[None, f"2023-0{m}"][2] for m in range(1, 5)] == [0, 0, 1, 1]
    assert [got["RJ", f"2023-0{m}"][2] for m in range(1, 5)] == [0, 1, 1, 1]
    assert market.business_stock(est.limit(0), latest).isEmpty()


def test_places_within_equals_all_pairs(spark):
    """Random places, a crowd around both poles and both sides of the date line, for short and very long distances."""
    rng = random.Random(4)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(120)]
    points += [(s * rng.uniform(88, 90), rng.uniform(-180, 180)) for s in (-1, 1) for _ in range(20)]
    points += [(rng.uniform(-1, 1), s * rng.uniform(179, 180)) for s in (-1, 1) for _ in range(20)] + [(10.0, 10.0), (10.0, 10.0)]

    def km(a, b):
        (p, x), (q, y) = (map(math.radians, v) for v in (a, b))
        return 6371 * 2 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2)))

    places = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "codigo int, latitude double, longitude double")
    for reach in (0.0, 50.0, 900.0, 12000.0, 30000.0):
        got = [tuple(r) for r in market.places_within(places, reach).collect()]
        assert len(got) == len(set(got))
        assert set(got) == {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if km(a, b) <= reach}


def test_full_and_masked_ids_of_a_person_meet(spark):
    empresa = spark.createDataFrame([(1, "ANA  LIMA", "12345678901"), (1, "ANA LIMA", "12345678901"), (2, "", "12345678901"), (3, "ANA LIMA", None)],
                                    "cnpj_basico long, razao_social string, cpf_extraido string")
    socio = spark.createDataFrame([(1, 2, " ana\tlima ", "456789"), (4, 2, "ANA LIMA", "12345678901"), (5, 1, "ANA LIMA", "456789"), (6, 2, "ANA LIMA", "4567"),
                                   (7, 2, "ANA LIMA", "000000"), (None, 2, "ANA LIMA", "456789"), (8, 2, "RUI", "456789")],
                                  "cnpj_basico long, identificador_socio long, nome_socio string, cnpj_cpf_socio string")
    got = {tuple(r) for r in diligence.person_businesses(empresa, socio).collect()}
    assert got == {("ANA LIMA", "456789", 1, True, True, 2), ("ANA LIMA", "456789", 4, False, True, 2), ("RUI", "456789", 8, False, True, 1)}


def test_shared_contacts_ignore_case_blanks_and_own_branches(spark):
    street = {"municipio": "7107", "tipo_logradouro": "Rua", "numero": "12 A"}
    rows = [{"cnpj_basico": "1", "ddd_1": "11", "telefone_1": "5550-1000", "correio_eletronico": "A@x.test", "logradouro": "das  Flores", **street},
            {"cnpj_basico": "2", "ddd_2": "(11)", "telefone_2": "55501000", "correio_eletronico": " a@X.test ", "logradouro": "DAS FLORES", **street},
            {"cnpj_basico": "3", "telefone_1": "55501000", "correio_eletronico": "none", "logradouro": "DAS FLORES", **street, "numero": "SN"},
            {"cnpj_basico": "4", "correio_eletronico": "b@x.test"}, {"cnpj_basico": "4", "correio_eletronico": "B@x.test"}, {"cnpj_basico": "", "correio_eletronico": "b@x.test"}]
    got = sorted(tuple(r) for r in diligence.shared_contacts(raw_lines(spark, "estabelecimento", rows + rows[:2])).collect())
    contacts = (("email", "a@x.test"), ("endereco", "7107|RUA|DAS FLORES|12 A|"), ("telefone", "1155501000"))
    assert got == [(*c, i, 2) for c in contacts for i in (1, 2)]


def test_masking_twice_changes_nothing(spark):
    """The ids are made up for the test."""
    cases = {"ANA 12345678901": "ANA ***456789**", "123.456.789-01 98765432109": "***456789** ***654321**", "123456789012": "123456789012",
             "12345678901234": "12345678901234", "X12345678901Y123.456.789-012": "X***456789**Y123.456.789-012", "": "", None: None}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "t string, want string").withColumn("once", sharing.mask_text(F.col("t")))
    for r in df.withColumn("twice", sharing.mask_text(F.col("once"))).collect():
        assert r.once == r.want and r.twice == r.want
    numbers = {("123.456.789-01", False): "***456789**", ("***456789**", False): "***456789**", ("12345678000199", True): "12345678000199", ("12345678000199", False): None, ("123", True): None}
    df = spark.createDataFrame([(n, c, w) for (n, c), w in numbers.items()], "n string, c boolean, want string")
    assert all(r.got == r.want for r in df.withColumn("got", sharing.mask_document(F.col("n"), F.col("c"))).collect())


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_matching_misses_no_near_name(spark):
    """Short names over few letters, so that slips fall on every place and names are near to many others."""
    rng = random.Random(9)
    names = [("".join(rng.choice("abç ") for _ in range(rng.randrange(1, 14))), rng.randrange(2), i) for i in range(150)]
    wanted = [("".join(rng.choice("AbC ") for _ in range(rng.randrange(1, 16))), rng.randrange(3)) for _ in range(150)]
    companies = spark.createDataFrame(names, "razao_social string, codigo_municipio int, cnpj_basico long")
    got = matching.match_names(spark.createDataFrame(wanted + wanted[:9], "nome string, codigo_municipio int"), companies).collect()
    assert {(r.nome, r.codigo_municipio) for r in got} == set(wanted) and len(got) == len(set(wanted))
    for r in got:
        near = [(edit_distance(r.nome.lower(), n.replace("ç", "c")), i) for n, m, i in names if m == r.codigo_municipio]
        best = min(near, default=(9, None))
        assert (r.edicoes, r.cnpj_basico) == (best if best[0] <= 2 else (None, None))


def test_name_matching_sends_each_name_a_few_times(spark):
    """A registry name goes out once, a wanted one for each length that its match can have."""
    names = spark.createDataFrame([(f"made up company {i}", 1, i) for i in range(100, 300)], "nome string, codigo_municipio int, cnpj_basico long")
    sent = matching.by_length(names.drop("cnpj_basico"), names, edits=2)
    assert {r.procurado: r["count"] for r in sent.groupBy("procurado").count().collect()} == {False: 200, True: 1000}
