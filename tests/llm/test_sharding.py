"""Shards by rendezvous hashing. All rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cadastra.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null ids and texts, one id on a third of the rows, repeated rows; columns that clash with results."""
    rows = [(i if i % 3 else 3, f"tëxt {i}" if i % 5 else None, "s", "x") for i in range(6000)] + [(None, "", "s", "x")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, size string").repartition(5)


def test_every_row_has_a_slot(docs):
    got = sharding.shard_documents(docs, [1.0] * 7).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 8, crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == texts
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})


def test_rows_follow_the_weights(spark):
    weights = [1.0, 0.0, 2.0, 5.0]
    got = spark.range(40_000).groupBy(sharding.rendezvous_shard(F.col("id"), weights).alias("shard")).count()
    shares = {r["shard"]: r["count"] / 40_000 for r in got.collect()}
    assert 1 not in shares and all(abs(shares[i] - weights[i] / 8) < 0.01 for i in (0, 2, 3))


def test_a_smaller_weight_only_gives_rows_away(spark):
    both = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1, 1, 1]).alias("old"), sharding.rendezvous_shard(F.col("id"), [1, 0.5, 1]).alias("new"))
    assert not both.filter("old <> new AND old <> 1").count() and both.filter("old <> new").count()


def test_weights_must_leave_a_shard():
    for weights in ([], [0.0], [1.0, -1.0]):
        with pytest.raises(ValueError, match="weights"):
            sharding.rendezvous_shard(None, weights)


def test_written_shards_are_a_round_trip(spark, docs, tmp_path):
    rows = docs.drop("shard")
    sharding.write_shards(rows, str(tmp_path / "out"), [1.0] * 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(map(tuple, back.select(rows.columns).collect())) == Counter(map(tuple, rows.collect()))
    assert back.select("shard").distinct().count() == 4


def test_no_rows(docs):
    assert not sharding.shard_documents(docs.filter("false"), [1.0, 1.0]).count()
