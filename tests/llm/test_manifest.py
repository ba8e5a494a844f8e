"""The Merkle manifest against a tree built in plain Python. All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadastra.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, slot string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for level in tree[:-1]:
        beside = level[at ^ 1] if at ^ 1 < len(level) else ""
        steps.append((beside, "") if at & 1 else ("", beside))
        at >>= 1
    return steps


def expected(rows) -> tuple[dict, str]:
    """For each leaf its subroot and proof, and the root."""
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r.lang == lang), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        trees[lang] = levels([leaf(r) for r in own])
    top = levels([trees[lang][-1][0] for lang in langs])
    found = {}
    for k, lang in enumerate(langs):
        for i, node in enumerate(trees[lang][0]):
            found.setdefault(node, []).append((trees[lang][-1][0], siblings(trees[lang], i) + siblings(top, k)))
    return found, top[-1][0]


@pytest.mark.parametrize("step", [1, 977])
def test_manifest_equals_a_plain_tree(spark, step):
    """Odd rows: null ids, languages and texts, an id that three rows share, an exact copy, negative and far ids; columns named like results."""
    rows = [(i * step - 300, f"s{i % 3}", ("pt", "é", "zz", None)[min(i % 7, 3)], i, f"text {i}", "r", "s") for i in range(2600)]
    rows += [(5, "a", "pt", 1, "same id", "r", "s"), (5, None, "pt", None, None, "r", "s"), (5, None, "pt", None, None, "r", "s")]
    rows += [(None, "n", "pt", 1, "", "r", "s"), (None, "n", "alone", 1, "x" * 100_000, "r", "s"), (1 << 50, "n", "é", 1, "far", "r", "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    want, root = expected(docs.collect())
    got = manifest.verified_rows(docs).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root} and all(r.verified for r in got)
    for r in got:
        assert (r.subroot, [tuple(step) for step in r.proof]) in want[r.leaf]


def test_changed_values_are_found(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'web' AS source", "'pt' AS lang", "id AS n_chars", "string(id) AS text", "IF(id % 9 = 4, 'other', string(id)) AS read")
    got = manifest.verified_rows(docs, found=["doc_id", "source", "lang", "n_chars", "read"]).collect()
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(50) if i % 9 == 4}


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(7, None, None, None, None, "r", "s")], SCHEMA)
    only = manifest.verified_rows(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(docs.first()) and only.proof == []
    assert not manifest.verified_rows(docs.filter("false")).count()


def test_groups_of_one_row(spark):
    docs = spark.createDataFrame([(i, None, f"l{i}", None, None, "r", "s") for i in range(5)], SCHEMA)
    want, root = expected(docs.collect())
    got = manifest.dataset_manifest(docs.withColumn("leaf", manifest.row_digest(*map(F.col, manifest.FIELDS)))).collect()
    assert {(r.leaf, r.root, tuple(map(tuple, r.proof))) for r in got} == {(k, root, tuple(v[0][1])) for k, v in want.items()}
    assert got[0].slot == "s"
