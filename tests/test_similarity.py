"""Near-identical company names, against a brute-force comparison. All names are made up."""

from __future__ import annotations

from cadastra.operators.similarity import one_letter_apart, similar_company_names


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_one_letter_apart_equal_brute_force(spark):
    stems = ["PADARIA", "PADARIAS", "PADRIA", "PEDARIA", "BADARIA", "PADAIRA", "LOJA", "LOJAS", "LOJB", "AAAAA", "AAAAAA", "CASA9", "CASA8"]
    names = {s for s in stems} | {f"{s} SILVA" for s in stems} | {f"CENTRAL {s}" for s in stems}
    want = set()
    for a in names:
        for b in names:
            x, y = a.split(), b.split()
            changed = [(p, q) for p, q in zip(x, y) if p != q]
            if a < b and len(x) == len(y) and len(changed) == 1:
                p, q = changed[0]
                if _distance(p, q) == 1 and max(len(p), len(q)) >= 5 and not any(c.isdigit() for c in p + q):
                    want.add((a, b))
    got = one_letter_apart(spark.createDataFrame([(n,) for n in names], "nome_normalizado string")).collect()
    assert {(r.nome_a, r.nome_b) for r in got} == want and len(got) == len(want) > 10


def test_similar_names_link_groups_and_stay_linear(spark):
    rows = [(i, "Padaria Central Ltda") for i in range(10, 2010)] + [(1, "PADARIA CENTRAL"), (2, "Padaria Centrau ME"), (3, None), (4, "S/A"), (5, "Outra Coisa")]
    got = similar_company_names(spark.createDataFrame(rows, "cnpj_basico long, razao_social string")).collect()
    assert len(got) == 2001
    assert {(r.cnpj_basico, r.cnpj_referencia) for r in got if r.letras_diferentes == 1} == {(2, 1)}
    assert {r.cnpj_referencia for r in got if r.letras_diferentes == 0} == {1}
