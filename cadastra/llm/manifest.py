"""A Merkle tree over all rows of a dataset, with a proof for every row.

Each group (a language, say) has a tree of its own; the roots of those trees are the leaves of one
more. A row's place in its group is the number of smaller ids there. It comes from a bitmap of the
ids, kept as 64-bit words of which only those with ids are stored: the ids in the words before, by
running popcounts, and the set bits before its own. So rows are never sorted. Nodes then meet in
slot arrays of 1,024, each of which climbs ten levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 10
_SMALLEST = -(1 << 63)
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of the fields, each as its UTF-8 length, ':' and its text, or '-' if null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def counted_before(counts: DataFrame, last: int) -> DataFrame:
    """Add `before`: the sum of `n` at smaller `at` (0 to `last`) of the same group.

    Sums run within 1,024 neighbours and then over the sums of those, so no window grows with the data.
    """
    near = Window.partitionBy("g", "up").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    out = counts.withColumn("up", F.shiftright("at", LEVELS)).withColumn("before", F.coalesce(F.sum("n").over(near), F.lit(0)))
    if last >> LEVELS:
        above = counts.groupBy("g", F.shiftright("at", LEVELS).alias("at")).agg(F.sum("n").alias("n"))
        above = counted_before(above, last >> LEVELS).select("g", F.col("at").alias("up"), F.col("before").alias("start"))
        out = out.join(above, ["g", "up"]).withColumn("before", F.col("before") + F.col("start")).drop("start")
    return out.drop("up")


def with_slots(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add to leaves (g, id, digest, any others) `slot`, their place by id in the group, and `size`, the group's rows; also the largest size.

    Rows with the same id follow each other by digest. Only the words that hold such ids are sorted.
    """
    low, high = leaves.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return leaves.withColumns({"slot": F.lit(0).cast("long"), "size": F.lit(0).cast("long")}), 0
    first, bit = low >> 6, F.expr("cast(id & 63 AS int)")
    leaves = leaves.withColumn("at", F.shiftright("id", 6) - F.lit(first))
    bitmap = leaves.groupBy("g", "at").agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 AS int)))").alias("bits"), F.count("*").alias("n"))
    bitmap = stored(counted_before(stored(bitmap, "bitmap"), (high >> 6) - first), "bitmap")
    sizes = bitmap.groupBy("g").agg(F.sum("n").alias("size"))
    placed = leaves.join(bitmap, ["g", "at"]).withColumn("_bit", bit)
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, _bit)"))
    if bitmap.filter("n > bit_count(bits)").isEmpty():
        placed = placed.withColumn("slot", F.col("before") + lower)
    else:
        own = F.row_number().over(Window.partitionBy("g", "at").orderBy("id", "digest")) - 1
        placed = placed.filter("n = bit_count(bits)").withColumn("slot", F.col("before") + lower).unionByName(
            placed.filter("n > bit_count(bits)").withColumn("slot", F.col("before") + own))
    return placed.join(sizes, "g").select(*(c for c in leaves.columns if c != "at"), "slot", "size"), sizes.agg(F.max("size")).first()[0]


def _tree(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level from these up: every two neighbours, or a last one alone, become one."""
    tree = [digests]
    for _ in range(levels):
        below = tree[-1]
        tree.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return tree


def _levels(size: int, risen: int) -> int:
    """Levels that a slot array climbs, if its nodes are `risen` levels above the leaves."""
    return max(0, min(LEVELS, (size - 1).bit_length() - risen))


def climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Nodes (g, slot, size, digest) of every tenth level, from the given ones to one root per group."""
    found = [nodes]
    for risen in range(0, (largest - 1).bit_length() if largest else 0, LEVELS):

        def rise(own: pa.Table, *, risen: int = risen) -> pa.Table:
            own = own.sort_by("slot")
            top = _tree(own["digest"].to_pylist(), _levels(own["size"][0].as_py(), risen))[-1]
            return own.slice(0, 1).select(["g", "block", "size"]).rename_columns(["g", "slot", "size"]).append_column("digest", pa.array(top, pa.string()))

        blocks = found[-1].select("g", "slot", "size", "digest", F.shiftright("slot", LEVELS).alias("block")).groupBy("g", "block")
        found.append(stored(blocks.applyInArrow(rise, "g string, slot long, size long, digest string"), "nodes"))
    return found


def _proofs(tree: list[list[str]], above: pa.Array) -> pa.Array:
    """For each node of the lowest level, what stands before and after it at each level, and then what stands above."""
    rows, levels = len(tree[0]), len(tree) - 1
    nodes = pa.array([d for level in tree for d in level] + [""], pa.string())
    starts, none = np.cumsum([0, *map(len, tree)]), len(nodes) - 1
    before, after = np.full((rows, levels), none), np.full((rows, levels), none)
    for k in range(levels):
        at = np.arange(rows) >> k
        before[:, k] = np.where(at & 1, starts[k] + at - 1, none)
        after[:, k] = np.where(~at & 1 & (at + 1 < len(tree[k])), starts[k] + at + 1, none)
    steps = pa.StructArray.from_arrays([nodes.take(pa.array(before.ravel())), nodes.take(pa.array(after.ravel()))], fields=list(_STEP))
    steps, wide = pa.concat_arrays([steps, above.cast(_STEP)]), levels + len(above)
    order = np.concatenate([np.arange(rows * levels).reshape(rows, levels), np.tile(np.arange(len(above)) + rows * levels, (rows, 1))], axis=1)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * wide, pa.int32()), steps.take(pa.array(order.ravel())))


def descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Add `proof` to the lowest nodes. `proofs` (g, slot, proof) has those of the highest."""
    for risen in range((len(levels) - 2) * LEVELS, -1, -LEVELS):

        def sink(own: pa.Table, above: pa.Table, *, risen: int = risen) -> pa.Table:
            own = own.sort_by("slot")
            tree = _tree(own["digest"].to_pylist(), _levels(own["size"][0].as_py(), risen))
            return own.drop_columns(["block"]).append_column("proof", _proofs(tree, above["proof"].combine_chunks().flatten()))

        nodes = levels[risen // LEVELS]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", proof {_PROOF}"
        blocks = nodes.withColumn("block", F.shiftright("slot", LEVELS)).groupBy("g", "block")
        above = proofs.select("g", F.col("slot").alias("block"), "proof").groupBy("g", "block")
        proofs = blocks.cogroup(above).applyInArrow(sink, schema)
    return proofs


def dataset_manifest(rows: DataFrame, digest_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Add to each row its group's root (`subroot`), the dataset's `root` and the `proof` that leads from its digest to it.

    `id_col` is an integer. Groups ascend bytewise, a null group first. A null id counts as the
    smallest. Rows with the same id in a group are leaves of their own, in order of their digests;
    all rows of one such id are sorted in one task. Columns named subroot, root or proof are replaced.
    An empty table gives no rows. One row per group passes through a single task, to order them.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("g"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_SMALLEST)).alias("id"),
        F.col(digest_col).alias("digest"),
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept))).alias("row"),
    ), "leaves")
    placed, largest = with_slots(leaves)
    trees = climb(stored(placed.drop("id"), "leaves"), largest)
    subroots = trees[-1].select("g", F.col("digest").alias("subroot"))
    groups = subroots.count()
    ordered = subroots.select(
        F.lit("").alias("g"), (F.row_number().over(Window.orderBy("g")) - 1).cast("long").alias("slot"),
        F.lit(groups).cast("long").alias("size"), F.col("subroot").alias("digest"), F.col("g").alias("own"))
    upper = climb(stored(ordered, "subroots"), groups)
    top = upper[-1].select("g", "slot", F.array().cast(_PROOF).alias("proof"))
    tops = stored(descend(upper, top).select(F.col("own").alias("g"), F.lit(0).cast("long").alias("slot"), "proof"), "subroots") if groups > 1 else \
        subroots.select("g", F.lit(0).cast("long").alias("slot"), F.array().cast(_PROOF).alias("proof"))
    root = upper[-1].first()
    proven = descend(trees, tops) if largest > 1 else trees[0].join(tops.drop("slot"), "g")
    root = F.lit(root["digest"] if root else None).cast("string").alias("root")
    return proven.join(subroots, "g").select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)), "subroot", root, "proof")


def verified_rows(rows: DataFrame, recorded: Sequence[str] = FIELDS, found: Sequence[str] = FIELDS, group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Build the manifest from the `recorded` columns and check the `found` ones against it.

    One row per input row: the id, leaf, subroot, root, proof, folded_root (from the found values and
    the proof) and verified, which is false where a found value differs from the recorded one.
    """
    digests = rows.select(
        F.col(id_col).alias("doc_id"), F.col(group_col).alias("lang"),
        row_digest(*map(F.col, recorded)).alias("leaf"), row_digest(*map(F.col, found)).alias("found_leaf"))
    proven = dataset_manifest(digests).withColumn("folded_root", folded_root(F.col("found_leaf"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
