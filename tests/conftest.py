"""Shared fixtures: one local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from cadastra.session import build_session, ship_package


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="cadastra-test-ck-")
    session = build_session("local[4]", app="cadastra-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": ck,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ck)
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")


def raw_lines(spark, entity: str, rows: list[dict], snapshot: str = "2024-05"):
    """Raw lines of `entity` with the given fields; other fields are empty strings."""
    from cadastra.specs import LAYOUTS
    fields = LAYOUTS[entity]
    data = [tuple([r.get(f, "") for f in fields] + [r.get("arquivo", "A0.zip"), r.get("snapshot", snapshot)])
            for r in rows]
    schema = ", ".join(f"{f} string" for f in fields) + ", arquivo string, snapshot string"
    return spark.createDataFrame(data, schema)


def duck_for(folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
