"""Plan checks: cleaning, validation and enrichment stay JVM-side; lookups are broadcast;
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadastra.operators import quality as quality_ops
from cadastra.operators.learn import train_size_model
from cadastra.operators.panel import build_panel, join_sides
from cadastra.operators.spec import EntitySpec, apply_spec
from cadastra.plans import analytics, entities, panel, quality
from cadastra.sources.sinks import EmptyInputError, write_entity


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_row_jobs(spark, sf001):
    jobs = [entities.cleaned(spark, sf001, e) for e in ("empresa", "estabelecimento", "socio", "simples")]
    jobs += [quality.validate_empresa(spark, sf001), quality.business_rules_socio(spark, sf001),
             quality.repair_estabelecimento(spark, sf001), analytics.enrich_activity(spark, sf001),
             analytics.enrich_geography(spark, sf001), panel.panel_frame(spark, sf001)]
    for df in jobs:
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookups_are_broadcast(spark, sf001):
    text = plan_of(panel.panel_frame(spark, sf001))
    assert text.count("BroadcastExchange") >= 3


def test_scan_prunes_columns_and_pushes_snapshot(spark, sf001):
    text = plan_of(panel.panel_frame(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,ScalarSubquery" in text
    assert "logradouro" not in text.split("ReadSchema")[1].split("\\n")[0]


def test_an_empty_input_leaves_the_written_table(spark, tmp_path):
    write_entity(spark.range(5), str(tmp_path), "empresa")
    with pytest.raises(EmptyInputError):
        write_entity(spark.range(0), str(tmp_path), "empresa")
    assert spark.read.parquet(f"{tmp_path}/empresa").count() == 5


def test_a_state_subset_leaves_the_full_table_readable(spark, sf001, tmp_path):
    entities.clean_estabelecimento_table(spark, sf001, str(tmp_path))
    full = spark.read.parquet(f"{tmp_path}/estabelecimento").count()
    assert 0 < entities.write_state_subsets(spark, sf001, str(tmp_path)).count() < full
    assert spark.read.parquet(f"{tmp_path}/estabelecimento").count() == full


def test_extreme_capitals_do_not_stop_validation(spark, sf001):
    companies = entities.cleaned(spark, sf001, "empresa").limit(40).withColumn("capital_social", F.lit(1e30)).withColumn("razao_social", F.lit(""))
    assert quality_ops.clean_validated_empresa(companies, remove_invalid=False).count() == 40
    assert quality_ops.error_details(companies).count() >= 40
    assert quality_ops.double_text(F.lit(1e7)) is not None


def test_a_custom_specification_keeps_large_capitals(spark):
    lines = spark.createDataFrame([("12000000,50",), ("1500,00",)], "capital string")
    spec = EntitySpec("t", ["capital"], {"capital": "double"}, {"capital": ["strip", "capital"]})
    assert sorted(r.capital for r in apply_spec(lines, spec).collect()) == [1500.0, 12000000.5]


def test_size_model_takes_many_legal_natures(spark):
    rows = spark.range(600).select(F.col("id").alias("cnpj_basico"), F.element_at(F.array(F.lit(1), F.lit(3), F.lit(5)), (F.col("id") % 3 + 1).cast("int")).alias("porte_empresa"),
                                   F.lit(1.0).alias("log_capital"), F.lit(0.0).alias("sem_capital"), (F.col("id") % 200).cast("string").alias("natureza"), F.lit("1").alias("divisao"))
    assert train_size_model(rows).transform(rows).count() == 600


def test_a_root_with_most_establishments_is_split(spark):
    """Adaptive execution reads one hot root in several tasks; limits are lowered to the size of the test."""
    lowered = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.shuffle.partitions": "16",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in lowered}
    root = F.when(F.col("id") % 4 > 0, F.lit(7)).otherwise(F.col("id") % 500)
    est = spark.range(0, 60_000, 1, 8).select(
        root.alias("cnpj_basico"), F.lit(1).alias("matriz_filial"), F.lit(2).alias("codigo_situacao"), F.lit(0).alias("codigo_motivo"),
        F.lit("20200101").alias("data_situacao_cadastral"), F.col("id").cast("string").alias("data_inicio_atividades"),
        F.lit(1).alias("codigo_cnae"), F.lit(1).alias("codigo_municipio"))
    companies = spark.range(500).select(F.col("id").alias("cnpj_basico"), F.lit(2062).alias("natureza_juridica"), F.lit(1).alias("porte_empresa"))
    regime = spark.range(500).select(F.col("id").alias("cnpj_basico"), *[F.lit("S").alias(c) for c in (
        "opcao_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei", "data_opcao_mei", "data_exclusao_mei")])
    try:
        for k, v in lowered.items():
            spark.conf.set(k, v)
        joined = build_panel(est, regime, companies)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_reports_over_stored_buckets_move_no_row_by_root(spark, odd, tmp_path):
    """The join of both sides and a count per root read matching buckets, without any exchange."""
    from conftest import rows_of

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for _ in range(2):
        panel.store_panel_by_root(spark, odd, str(tmp_path), "teste_baldes", buckets=4)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sides = [spark.table(f"teste_baldes.painel_{side}") for side in ("estabelecimento", "empresa")]
        report = plan_of(join_sides(*sides).groupBy("cnpj_basico", "porte_empresa").count())
        assert "SortMergeJoin" in report and "Exchange" not in report
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows_of(panel.panel_by_root(spark, odd, "teste_baldes")) == rows_of(panel.panel_frame(spark, odd))
