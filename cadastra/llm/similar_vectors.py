"""Links between near-equal embeddings of one label, found by comparing all of them.

Each label's distinct vectors are dealt into blocks, and every pair of blocks is one matrix product,
so no link is missed. Links are counted where they are found and never listed: a task returns one row
a vector, however large a group of near copies is. The work grows with the square of a label's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.graph import connected_groups

COSINE, BLOCK_BYTES, ROWS = 0.93, 1 << 23, 256


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from equally long binary vectors of doubles."""
    x = np.frombuffer(b"".join(vectors.to_pylist()), "<f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, kind, vector as bytes) of vectors that can have links; kind joins label and length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.array(v, "<f8").tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("kind"), pa.array(data, pa.binary())], ["vec_id", "kind", "vector"])

    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    kept = rows.filter(F.col(label_col).isNotNull() & F.coalesce(fine, F.lit(False)))
    return kept.select(F.col(id_col).cast("long").alias("vec_id"), F.concat_ws("/", F.size(v), F.col(label_col).cast("string")).alias("kind"), v.alias("vector")).mapInArrow(read, "vec_id long, kind string, vector binary")


def _links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, links, near) from (vec_id, kind, vector, copies): each pair of blocks of a kind is compared by one task.

    `links` counts what the task found, copies included. `near` is a vector of the same component, one for
    all that the task connects, so that these rows are enough to find the components.
    """
    sizes = vectors.groupBy("kind").agg(F.ceil(F.sum(F.octet_length("vector")) / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = vectors.join(sizes, "kind").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sent = sent.select("kind", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "vec_id", "vector", "copies")

    def compare(own: pa.Table) -> pa.Table:
        x, ids, copies, side = _unit(own.column("vector")), *(own.column(c).to_numpy() for c in ("vec_id", "copies", "own"))
        a, b = own.column("a")[0].as_py(), own.column("b")[0].as_py()
        rows, others = np.flatnonzero(side == a), np.flatnonzero(side == b)
        across, links, root = x[others].T, np.zeros(len(ids), np.int64), np.arange(len(ids))
        for part in (rows[i : i + ROWS] for i in range(0, len(rows), ROWS)):
            linked = (x[part] @ across >= cosine) & (part[:, None] != others[None, :])
            part, linked = part[linked.any(axis=1)], linked[linked.any(axis=1)]
            links[part] += linked @ copies[others]
            if a != b:
                links[others] += copies[part] @ linked
            while (apart := linked & (root[part][:, None] != root[others][None, :])).any():
                one, two = root[part], root[others[apart.argmax(axis=1)]]
                one, two = one[apart.any(axis=1)], two[apart.any(axis=1)]
                np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
                while (root[root] != root).any():
                    root = root[root]
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some], "near": ids[root[some]]})

    return sent.groupBy("kind", "a", "b").applyInArrow(compare, "vec_id long, links long, near long")


def linked_vectors(rows: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id reachable by links).

    Vectors that are null, zero or hold null or non-finite values, and those without a label, have no links.
    Vectors of different length never link. Equal vectors are links of each other. Ids are expected to be unique.
    """
    usable = usable_vectors(rows, id_col, vector_col, label_col).checkpoint()
    firsts = usable.groupBy("kind", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    found = _links(firsts.withColumnRenamed("first", "vec_id"), cosine).checkpoint()
    groups = connected_groups(found, "vec_id", "near").select(F.col("cnpj_basico").alias("vec_id"), F.col("grupo").alias("component"))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups, "vec_id")
    equal = usable.join(firsts, ["kind", "vector"]).select("vec_id", "first", "copies")
    known = equal.join(counted.withColumnRenamed("vec_id", "first"), "first", "left")
    known = known.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    every = rows.select(F.col(id_col).cast("long").alias("vec_id"))
    return every.join(known, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it stays, for every embedding."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
