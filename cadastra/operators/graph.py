"""Ownership graph: company partners link a company root to its owner's root.

Connected groups use the large-star / small-star iteration (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): each round is a
few aggregates and joins over the edge list and the number of rounds grows
with log² of the component size, not with its diameter. Every round's edge
list is checkpointed, so lineage stays short and a lost executor only redoes
one round.

Chain depth enumerates simple upward paths, one hop per round, deduplicated
on (start, current node, visited set): exact longest simple paths, with the
visited set stopping every path at a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EDGES_PER_FILE = 250_000


def ownership_edges(socio: DataFrame) -> DataFrame:
    """(cnpj_basico, dono) for company partners with a 14-digit id; NULL roots skipped."""
    owner = F.substring(F.col("cnpj_cpf_socio"), 1, 8).try_cast("bigint")
    return socio.where(
        (F.col("identificador_socio") == 1) & F.col("cnpj_cpf_socio").rlike(r"^[0-9]{14}$")
        & F.col("cnpj_basico").isNotNull()
    ).select("cnpj_basico", owner.alias("dono"))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """One edge out for each edge in; repeats are left to the small star."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = ordered.groupBy("u").agg(F.min("v").alias("m"))
    linked = ordered.join(mins, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")) \
        .unionByName(linked.select("u", F.col("m").alias("v")))
    return out.distinct()


def _digest(edges: DataFrame) -> tuple:
    """A fingerprint of a set of edges: equal sets have equal ones."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def connected_groups(edges: DataFrame, src: str = "cnpj_basico", dst: str = "dono") -> DataFrame:
    """Per node of any edge: `grupo` (smallest node of its component) and `tamanho`. Runs until no edge changes."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = _checkpoint(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    last, now = None, _digest(e)
    # As many tasks as the edges need: a shuffle writes files for each task before it, however few its rows.
    tasks = 1 + now[0] // EDGES_PER_FILE
    e = e.coalesce(tasks)
    nodes = e.select(F.col("u").alias("n")).unionByName(e.select(F.col("v").alias("n"))).distinct()
    while now != last:
        e = _checkpoint(_small_star(_large_star(e).coalesce(tasks)).coalesce(tasks))
        last, now = now, _digest(e)
    # At the fixed point every non-minimal node points straight at its component's minimum.
    parent = e.groupBy("u").agg(F.min("v").alias("grupo"))
    labelled = nodes.join(parent, nodes["n"] == parent["u"], "left").select(
        F.col("n").alias("cnpj_basico"), F.coalesce(F.col("grupo"), F.col("n")).alias("grupo")).coalesce(tasks)
    sizes = labelled.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamanho"))
    return labelled.join(sizes, "grupo").select("cnpj_basico", "grupo", "tamanho")


def chain_depth(edges: DataFrame, src: str = "cnpj_basico", dst: str = "dono") -> DataFrame:
    """For each node with an owner: longest simple upward path length and whether it reaches itself.

    Ends by itself: every step lengthens all open paths by a node that they have not visited.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    e = _checkpoint(e)
    frontier = e.select(
        F.col("a").alias("inicio"), F.col("b").alias("atual"),
        F.array_sort(F.array("a", "b")).alias("visitados"), F.lit(1).alias("passos"))
    frontier = _checkpoint(frontier)
    best = frontier.groupBy("inicio").agg(F.max("passos").alias("profundidade"))
    cycles = None
    while True:
        step = frontier.join(e, frontier["atual"] == e["a"])
        back = step.where(F.col("b") == F.col("inicio")).select("inicio").distinct()
        cycles = back if cycles is None else cycles.unionByName(back).distinct()
        grown = step.where(~F.array_contains("visitados", F.col("b"))).select(
            "inicio", F.col("b").alias("atual"),
            F.array_sort(F.array_union("visitados", F.array("b"))).alias("visitados"),
            (F.col("passos") + 1).alias("passos"),
        ).dropDuplicates(["inicio", "atual", "visitados"])
        grown = _checkpoint(grown)
        cycles = _checkpoint(cycles)
        if grown.isEmpty():
            break
        best = _checkpoint(best.unionByName(grown.groupBy("inicio").agg(F.max("passos").alias("profundidade")))
                           .groupBy("inicio").agg(F.max("profundidade").alias("profundidade")))
        frontier = grown
    flagged = best.join(cycles.withColumn("em_ciclo", F.lit(True)), "inicio", "left")
    return flagged.select(
        F.col("inicio").alias("cnpj_basico"),
        F.col("profundidade").cast("int").alias("profundidade"),
        F.coalesce(F.col("em_ciclo"), F.lit(False)).alias("em_ciclo"),
    )


def owners_above(edges: DataFrame, src: str = "cnpj_basico", dst: str = "dono") -> DataFrame:
    """Every company above each company, at any depth: (cnpj_basico, acima, passos), with the fewest steps.

    Each round doubles the distance covered: pairs exactly as far apart as the last round reached are
    joined with all pairs found so far. A chain of a thousand owners takes ten rounds, and a pair is
    met again only by another shortest way. A company is never above itself, so loops end.
    """
    pairs = edges.select(F.col(src).alias("cnpj_basico"), F.col(dst).alias("acima"), F.lit(1).alias("passos")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))).distinct()
    pairs, reach = _checkpoint(pairs), 1
    while not (far := pairs.where(F.col("passos") == reach)).isEmpty():
        onward = pairs.select(F.col("cnpj_basico").alias("acima"), F.col("acima").alias("_topo"), F.col("passos").alias("_mais"))
        more = far.join(onward, "acima").where(F.col("_topo") != F.col("cnpj_basico")).select(
            "cnpj_basico", F.col("_topo").alias("acima"), (F.col("passos") + F.col("_mais")).alias("passos"))
        pairs = _checkpoint(pairs.unionByName(more).groupBy("cnpj_basico", "acima").agg(F.min("passos").alias("passos")))
        reach *= 2
    return pairs


def final_owners(socio: DataFrame) -> DataFrame:
    """The people and foreign partners behind each company, through any number of owning companies.

    `niveis` is the fewest steps to an owner, 1 for the company's own partners. Partners are reduced
    to distinct owners per company before they are joined, and both sides of that join are stored, so
    that a holding above very many companies can be split over tasks.
    """
    own = socio.where(F.col("cnpj_basico").isNotNull() & F.col("identificador_socio").isin(2, 3) & F.col("nome_socio").isNotNull())
    own = _checkpoint(own.select("cnpj_basico", "nome_socio", "cnpj_cpf_socio").distinct())
    above = owners_above(ownership_edges(socio))
    behind = above.join(own.withColumnRenamed("cnpj_basico", "acima"), "acima").select(
        "cnpj_basico", "nome_socio", "cnpj_cpf_socio", (F.col("passos") + 1).alias("niveis"))
    return own.withColumn("niveis", F.lit(1)).unionByName(behind).groupBy("cnpj_basico", "nome_socio", "cnpj_cpf_socio").agg(
        F.min("niveis").alias("niveis"))
