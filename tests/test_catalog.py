"""Catalog publishing: replacing tables, unreadable files, and failures of single tables."""

from __future__ import annotations

from cadastra.plans.files import publish_catalog, publish_tables


def test_publish_replaces_and_keeps_the_earlier_table_on_failure(spark, tmp_path):
    april, may = str(tmp_path / "abril"), str(tmp_path / "maio")
    spark.range(3).coalesce(1).write.parquet(april)
    spark.range(5).selectExpr("id", "id * 2 AS dobro").coalesce(1).write.parquet(may)

    def publish(**tables):
        return {r["tabela"]: r["publicada"] for r in publish_tables(spark, tables, "teste_catalogo").collect()}

    assert publish(a=april, b=april) == {"a": True, "b": True}
    assert publish(a=str(tmp_path / "ausente"), b=may) == {"a": False, "b": True}
    assert spark.table("teste_catalogo.a").count() == 3
    assert spark.table("teste_catalogo.b").columns == ["id", "dobro"]
    assert spark.table("teste_catalogo.b").count() == 5
    assert {t.name for t in spark.catalog.listTables("teste_catalogo")} == {"a", "b"}

    (tmp_path / "maio" / "part-cortado.parquet").write_bytes(b"PAR1 cut short")  # deliberately corrupted for the test
    publish(b=may)
    assert spark.table("teste_catalogo.b").count() == 5


def test_publish_catalog_makes_the_listed_tables(spark, tmp_path):
    rows = [("saida/empresa/part-0.parquet", 5000, b"xxxxPAR1"), ("saida/socio/part-0.parquet", 500, b"xxxxPAR1"),
            ("saida/simples/part-0.parquet", 5000, b"xxxxPAR1"), ("saida/base/motivo.parquet", 5000, b"xxxxPAR1")]
    spark.createDataFrame(rows, "caminho string, tamanho long, fim binary").write.parquet(str(tmp_path / "arquivos.parquet"))
    spark.range(4).write.parquet(str(tmp_path / "saida" / "empresa"))
    spark.range(2).write.parquet(str(tmp_path / "saida" / "base" / "motivo.parquet"))
    got = publish_catalog(spark, str(tmp_path), str(tmp_path / "saida"), "teste_listagem")
    assert {(r.tabela, r.publicada) for r in got.collect()} == {("empresa", True), ("socio", False), ("simples", False), ("motivo", True)}
    assert spark.table("teste_listagem.empresa").count() == 4 and spark.table("teste_listagem.motivo").count() == 2
