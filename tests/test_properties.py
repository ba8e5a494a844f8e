"""Properties checked against brute-force versions, exact counts or round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cadastra.operators import graph, learn, quality
from cadastra.plans import analytics, entities, panel
from cadastra.sources.archives import read_raw
from cadastra.sources.records import records_from_json, records_to_json
from cadastra.specs import LAYOUTS
from cadastra.streaming import ingest


def _brute_components(edges):
    adj = {}
    for a, b in edges:
        if a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = {}
    for start in adj:
        if start in out:
            continue
        seen, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        for n in seen:
            out[n] = (min(seen), len(seen))
    return out


def _brute_depth(edges):
    up = {}
    for a, b in edges:
        if a != b:
            up.setdefault(a, set()).add(b)

    def longest(node, visited):
        best = 0
        for o in up.get(node, ()):
            if o not in visited:
                best = max(best, 1 + longest(o, visited | {o}))
        return best

    def reaches_self(start):
        seen, stack = set(), list(up.get(start, ()))
        while stack:
            n = stack.pop()
            if n == start:
                return True
            if n not in seen:
                seen.add(n)
                stack.extend(up.get(n, ()))
        return False

    return {n: (longest(n, {n}), reaches_self(n)) for n in up}


# Made up for the test: a chain, a star, a 3-cycle with a tail, a self loop and a repeated edge.
EDGES = [(1, 2), (2, 3), (3, 4), (10, 11), (12, 11), (13, 11), (20, 21), (21, 22), (22, 20), (23, 20),
         (30, 30), (1, 2), (40, 41), (41, 40)]


def test_connected_groups_match_brute_force(spark):
    df = spark.createDataFrame(EDGES, "cnpj_basico long, dono long")
    got = {r["cnpj_basico"]: (r["grupo"], r["tamanho"]) for r in graph.connected_groups(df).collect()}
    assert got == _brute_components(EDGES)


def test_chain_depth_matches_brute_force(spark):
    df = spark.createDataFrame(EDGES, "cnpj_basico long, dono long")
    got = {r["cnpj_basico"]: (r["profundidade"], r["em_ciclo"]) for r in graph.chain_depth(df).collect()}
    assert got == _brute_depth(EDGES)


def test_graph_on_registry_matches_brute_force(spark, sf001):
    edges_df = graph.ownership_edges(entities.cleaned(spark, sf001, "socio"))
    edges = [(r[0], r[1]) for r in edges_df.collect()]
    got = {r["cnpj_basico"]: (r["grupo"], r["tamanho"]) for r in graph.connected_groups(edges_df).collect()}
    assert got == _brute_components(edges)
    depth = {r["cnpj_basico"]: (r["profundidade"], r["em_ciclo"]) for r in graph.chain_depth(edges_df).collect()}
    assert depth == _brute_depth(edges)


def test_outcomes_partition_the_input(spark, sf001):
    emp = entities.cleaned(spark, sf001, "empresa")
    out = quality.clean_validated_empresa(emp, remove_invalid=False)
    counts = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == emp.count()


def test_panel_rows_are_establishments_with_a_company(spark, sf001):
    est = entities.cleaned(spark, sf001, "estabelecimento")
    emp = entities.cleaned(spark, sf001, "empresa")
    sim = entities.cleaned(spark, sf001, "simples")
    per_root_emp = emp.groupBy("cnpj_basico").count().withColumnRenamed("count", "ne")
    per_root_sim = sim.groupBy("cnpj_basico").count().withColumnRenamed("count", "ns")
    expected = est.join(per_root_emp, "cnpj_basico").join(per_root_sim, "cnpj_basico", "left") \
        .agg(F.sum(F.col("ne") * F.coalesce(F.col("ns"), F.lit(1)))).first()[0]
    assert panel.panel_frame(spark, sf001).count() == expected


def test_json_round_trip(spark, sf001):
    emp = entities.cleaned(spark, sf001, "empresa")
    back = records_from_json(records_to_json(emp), "empresa")
    assert back.exceptAll(emp).isEmpty() and emp.exceptAll(back).isEmpty()


def test_unknown_keys_and_misfit_values(spark):
    # Made-up records: one with an unknown key, one with a missing key, one with a misfit value.
    df = spark.createDataFrame([('{"cnpj_basico": 12345678, "origem": "x", "capital_social": 1.5}',),
                                ('{"cnpj_basico": 12345679}',),
                                ('{"cnpj_basico": 12345680, "porte_empresa": "grande"}',)], "registro string")
    rows = records_from_json(df).orderBy("cnpj_basico").collect()
    assert [r["cnpj_basico"] for r in rows] == [12345678, 12345679, 12345680]
    assert rows[0]["capital_social"] == 1.5 and rows[1]["capital_social"] is None
    assert rows[2]["porte_empresa"] is None


def test_csv_reader_round_trip(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "simples.parquet")).select(*LAYOUTS["simples"])
    folder = tempfile.mkdtemp(prefix="cadastra-csv-")
    path = os.path.join(folder, "simples")
    lines.write.option("sep", ";").option("quoteAll", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_raw(spark, path, "simples").drop("_arquivo_fonte")
    filled = lines.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in lines.columns])
    assert back.exceptAll(filled).isEmpty() and filled.exceptAll(back).isEmpty()


def _land(spark, sf001, entity, landing):
    lines = spark.read.parquet(os.path.join(sf001, f"{entity}.parquet"))
    archives = lines.select("snapshot", "arquivo", "recebido").distinct().orderBy("recebido").collect()
    for i, a in enumerate(archives):
        folder = os.path.join(landing, f"{i:04d}")
        lines.where((F.col("snapshot") == a["snapshot"]) & (F.col("arquivo") == a["arquivo"])) \
            .coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (a["recebido"].timestamp(), a["recebido"].timestamp()))
    return len(archives)


def test_stream_equals_batch_after_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="cadastra-stream-")
    landing, out, ck = (os.path.join(base, d) for d in ("landing", "out", "ck"))
    _land(spark, sf001, "estabelecimento", landing)
    # First run stops after the first archive; the restart processes the rest.
    first = ingest.stream_clean(spark, landing, "estabelecimento", out, ck, "2024-05", files_per_batch=1, available_now=False)
    first.stop()
    ingest.stream_clean(spark, landing, "estabelecimento", out, ck, "2024-05", files_per_batch=1)
    ingest.stream_clean(spark, landing, "estabelecimento", out, ck, "2024-05", files_per_batch=1)
    streamed = spark.read.parquet(out)
    batch = entities.cleaned(spark, sf001, "estabelecimento", "2024-05")
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_status_counts_stream_equals_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="cadastra-counts-")
    landing, out, ck = (os.path.join(base, d) for d in ("landing", "out", "ck"))
    _land(spark, sf001, "estabelecimento", landing)
    ingest.stream_status_counts(spark, landing, out, ck, files_per_batch=1)
    ingest.stream_status_counts(spark, landing, out, ck, files_per_batch=1)
    from cadastra.operators.cleanse import clean_estabelecimento
    raw = spark.read.parquet(os.path.join(sf001, "estabelecimento.parquet"))
    batch = clean_estabelecimento(raw, keep=("snapshot",)).groupBy("snapshot", "codigo_situacao").agg(
        F.count(F.lit(1)).alias("linhas"))
    got = spark.read.parquet(out)
    assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()


def test_size_predictions_follow_the_feature_that_tells_the_size(spark, sf001):
    """On the tables, and on made-up companies where each feature in turn decides the size alone."""
    scores = [learn.size_holdout_accuracy(entities.cleaned(spark, sf001, "empresa"), entities.cleaned(spark, sf001, "estabelecimento"))]
    size = "element_at(array(1, 3, 5), 1 + int(pmod(xxhash64({}), 3))) AS porte_empresa"
    noise = ("int(pmod(xxhash64(id, 1), 40)) AS natureza_juridica", "int(6200000 + pmod(xxhash64(id, 2), 90)) AS codigo_cnae",
             "power(10D, pmod(xxhash64(id, 3), 9)) AS capital_social")
    for feature in ("natureza_juridica", "codigo_cnae", "capital_social"):
        made = spark.range(6000).selectExpr("id AS cnpj_basico", *noise).selectExpr("*", size.format(feature), "1 AS matriz_filial")
        scores.append(learn.size_holdout_accuracy(made.drop("codigo_cnae", "matriz_filial"), made.select("cnpj_basico", "codigo_cnae", "matriz_filial")))
        assert scores[-1]["modelo"] > 0.98
    assert all(s["modelo"] >= max(s.values()) - 0.01 for s in scores)


def test_capital_totals_that_do_not_fit_are_null(spark):
    rows = [(1, 2062, 9e19), (1, 2062, 9e19), (3, 2062, 1e21), (3, 2062, 5.0), (5, 2062, 1e40), (None, 2062, 1.005), (None, 2062, None)]
    got = {r.porte_empresa: r for r in analytics.capital_totals(spark.createDataFrame(rows, "porte_empresa int, natureza_juridica int, capital_social double")).collect()}
    assert all(got[k].capital_total is None and got[k].capital_medio is None for k in (1, 3, 5)) and got[1].com_capital == 2
    assert float(got[None].capital_total) == 1.01 and got[None].com_capital == 1


def test_panel_writer_caps_row_groups(spark):
    import glob

    import pyarrow.parquet as pq

    from cadastra.sources.sinks import write_panel
    path = os.path.join(tempfile.mkdtemp(prefix="cadastra-rg-"), "painel")
    rows = write_panel(spark.range(0, 250_000, numPartitions=1).selectExpr("id", "cast(id as string) AS t"), path)
    assert rows == 250_000
    for f in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))
        assert meta.row_group(0).column(0).compression == "ZSTD"
        assert meta.row_group(0).column(0).statistics is not None
