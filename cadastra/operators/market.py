"""The market in time and space: establishments in stock month by month, and those near every municipality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.dates import parse_yyyymmdd
from cadastra.operators.enrich import activity_lookup, parse_number
from cadastra.session import stored

EARTH_KM = 6371.0


def business_stock(est: DataFrame, latest: Column) -> DataFrame:
    """Per month and state the establishments opened, closed, and in stock at the month's end.

    Months run without a gap from the first opening to that of `latest`. Closed establishments without a
    real closing date, or closed before they opened, are left out. Lines are reduced to one row per state
    and month before anything else, so the running total sees some thousand rows at most a state.
    """
    opened, closed = parse_yyyymmdd(F.col("data_inicio_atividades")), parse_yyyymmdd(F.col("data_situacao_cadastral"))
    rows = est.select("uf", opened.alias("abriu"), F.coalesce(F.col("codigo_situacao") == 8, F.lit(False)).alias("fechada"), closed.alias("fechou"))
    rows = rows.where(F.col("abriu").isNotNull() & (~F.col("fechada") | (F.col("fechou") >= F.col("abriu"))))
    events = F.array(F.struct(F.col("abriu").alias("dia"), F.lit(1).alias("a"), F.lit(0).alias("b")),
                     F.struct(F.when(F.col("fechada"), F.col("fechou")).alias("dia"), F.lit(0).alias("a"), F.lit(1).alias("b")))
    counts = rows.select("uf", F.inline(events)).where("dia IS NOT NULL").groupBy("uf", F.trunc("dia", "MM").alias("inicio")) \
        .agg(F.sum("a").alias("aberturas"), F.sum("b").alias("baixas"))
    counts = stored(counts, "estoque")
    last = F.trunc(latest, "MM")
    months = F.sequence(F.least(counts.select(F.min("inicio")).scalar(), last), last, F.expr("INTERVAL 1 MONTH"))
    empty = counts.select("uf").distinct().select("uf", F.explode(months).alias("inicio"), F.lit(0).alias("aberturas"), F.lit(0).alias("baixas"))
    first = counts.select(F.min("inicio")).scalar()
    full = counts.unionByName(empty).where((F.col("inicio") <= last) & (F.col("inicio") >= first)).groupBy("uf", "inicio") \
        .agg(F.sum("aberturas").alias("aberturas"), F.sum("baixas").alias("baixas"))
    return full.selectExpr("date_format(inicio, 'yyyy-MM') AS mes", "uf", "aberturas", "baixas",
                           "sum(aberturas - baixas) OVER (PARTITION BY uf ORDER BY inicio) AS estoque")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def places_within(places: DataFrame, km: float) -> DataFrame:
    """Pairs (codigo, perto) of places at most `km` apart, each place with itself included.

    Places are dealt into cubes as wide as the straight line between two points that far apart. So a place
    meets only those of its own and the 26 neighbouring cubes, at the poles and the date line as well.
    """
    side = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2) * 1.001 + 0.001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = places.select("*", *[F.floor(v * EARTH_KM / side).alias(k) for k, v in axes.items()])
    around = cells
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    other = around.select(*axes, F.col("codigo").alias("perto"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= km
    return cells.join(other, list(axes)).where(near).select("codigo", "perto")


def nearby_market(est: DataFrame, municipio: DataFrame, cnae: DataFrame, km: float = 50.0) -> DataFrame:
    """Active establishments per activity section within `km` of every municipality with coordinates, its own included.

    Establishments are counted per municipality and activity before any join; what is joined afterwards is
    bounded by the two lookups.
    """
    lookup = activity_lookup(cnae).select("_subclasse", "secao")
    counts = est.where("codigo_situacao = 2").groupBy("codigo_municipio", "codigo_cnae").agg(F.count("*").alias("n"))
    counts = counts.join(lookup, F.col("codigo_cnae") == F.col("_subclasse"), "left").groupBy("codigo_municipio", "secao").agg(F.sum("n").alias("n"))
    places = municipio.select("codigo", "nome", "cod_mn_dados_abertos", parse_number(F.col("latitude")).alias("latitude"),
                              parse_number(F.col("longitude")).alias("longitude")).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    there = counts.join(places.select(F.col("cod_mn_dados_abertos").alias("codigo_municipio"), F.col("codigo").alias("perto")), "codigo_municipio")
    found = places_within(places.select("codigo", "latitude", "longitude"), km).join(there, "perto").groupBy("codigo", "secao") \
        .agg(F.sum("n").alias("estabelecimentos"), F.sum(F.when(F.col("codigo") == F.col("perto"), F.col("n")).otherwise(0)).alias("no_municipio"))
    return found.join(places.select("codigo", "nome"), "codigo").select("codigo", "nome", "secao", "estabelecimentos", "no_municipio")
