"""The corpus pipeline from end to end on a small made-up corpus; personal data in it is invented."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "rt", "") for c in ("a", "el", "ov", "i", "um")]


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def write_tables(spark, folder, rows: list[tuple], items: list[tuple]) -> None:
    labelled = [(i, int(not (text or "").isupper())) for i, text, *_ in rows if i is not None and text]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labelled, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {i: prose(i).upper() if i % 4 == 3 else prose(i) for i in range(160)}
    item = prose(900, 40)
    texts[0] = f"{prose(901)} write to someone@mail.example.com {prose(902)}"
    texts[4], texts[8] = texts[12], texts[12].replace(texts[12].split()[60], "other", 1)
    texts[16] = f"{prose(903)} {item} {prose(904)}"
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    rows += [(None, prose(905), None, None, None), (200, None, "en", "web", None), rows[20]]
    write_tables(spark, tmp_path, rows, [(1, item)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = docs.collect()
    shouting = {i for i in range(160) if i % 4 == 3}
    assert not shouting & {r.doc_id for r in kept["quality"]} and len(kept["quality"]) >= 120
    ids = [r.doc_id for r in kept["near_copies"]]
    assert {4, 8, 12} & set(ids) == {4} and ids.count(20) == 2 and ids.count(None) == 1
    assert {r.doc_id for r in kept["near_copies"]} - {r.doc_id for r in kept["benchmark"]} == {16}
    hidden = {r.doc_id: r.text for r in kept["private_data"]}
    assert "someone@" not in hidden[0] and hidden[24] == texts[24]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(hidden)


def test_empty_tables_stay_empty(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).count()
