"""Market jobs: stock of establishments by month, and the market near every municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import market
from cadastra.plans.analytics import _num_sql
from cadastra.plans.entities import CLEAN_ESTABELECIMENTO_SQL, cleaned
from cadastra.sources.tables import read_table


def business_stock_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many establishments each state had at the end of every month, with the openings and closures behind it."""
    latest = read_table(spark, root, "estabelecimento").select(F.to_date(F.max("snapshot"), "yyyy-MM")).scalar()
    return market.business_stock(cleaned(spark, root, "estabelecimento"), latest)


def nearby_market(spark: SparkSession, root: str, raio_km: float = 50.0) -> DataFrame:
    """Active establishments of each activity section around every municipality, to choose where to open."""
    return market.nearby_market(cleaned(spark, root, "estabelecimento"), read_table(spark, root, "municipio"), read_table(spark, root, "cnae"), raio_km)


# ------------------------------------------------------------------ reference SQL

BUSINESS_STOCK_BY_MONTH_SQL = f"""
WITH d AS (SELECT uf, CASE WHEN data_inicio_atividades NOT LIKE '0000%' THEN try_strptime(data_inicio_atividades, '%Y%m%d')::DATE END AS o,
             CASE WHEN data_situacao_cadastral NOT LIKE '0000%' THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS x,
             coalesce(codigo_situacao = 8, false) AS f FROM ({CLEAN_ESTABELECIMENTO_SQL})),
k AS (SELECT uf, date_trunc('month', o) AS o, CASE WHEN f THEN date_trunc('month', x) END AS x FROM d WHERE o IS NOT NULL AND (NOT f OR x >= o)),
m AS (SELECT unnest(generate_series((SELECT min(o) FROM k)::TIMESTAMP, (SELECT strptime(max(snapshot) || '-01', '%Y-%m-%d') FROM estabelecimento), INTERVAL 1 MONTH))::DATE AS m),
a AS (SELECT uf, o AS m, count(*) AS n FROM k GROUP BY ALL),
b AS (SELECT uf, x AS m, count(*) AS n FROM k WHERE x IS NOT NULL GROUP BY ALL),
g AS (SELECT m.m, u.uf, coalesce(a.n, 0) AS aberturas, coalesce(b.n, 0) AS baixas FROM m CROSS JOIN (SELECT DISTINCT uf FROM k) u
      LEFT JOIN a ON a.m = m.m AND a.uf IS NOT DISTINCT FROM u.uf LEFT JOIN b ON b.m = m.m AND b.uf IS NOT DISTINCT FROM u.uf)
SELECT strftime(m, '%Y-%m') AS mes, uf, aberturas, baixas, CAST(sum(aberturas - baixas) OVER (PARTITION BY uf ORDER BY m) AS BIGINT) AS estoque FROM g
"""

NEARBY_MARKET_SQL = f"""
WITH g AS (SELECT codigo, nome, cod_mn_dados_abertos AS c, {_num_sql('latitude')} AS y, {_num_sql('longitude')} AS x FROM municipio),
p AS (SELECT * FROM g WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT id_subclasse, any_value(id_secao) AS secao FROM cnae GROUP BY id_subclasse),
n AS (SELECT p.codigo, s.secao, count(*) AS n FROM ({CLEAN_ESTABELECIMENTO_SQL}) e JOIN p ON e.codigo_municipio = p.c
      LEFT JOIN s ON e.codigo_cnae = s.id_subclasse WHERE e.codigo_situacao = 2 GROUP BY ALL),
d AS (SELECT a.codigo, a.nome, b.codigo AS perto FROM p a JOIN p b ON abs(a.y - b.y) < 0.5
      WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.y - a.y) / 2), 2) + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)))) <= 50)
SELECT d.codigo, d.nome, n.secao, CAST(sum(n.n) AS BIGINT) AS estabelecimentos, CAST(coalesce(sum(n.n) FILTER (WHERE d.codigo = d.perto), 0) AS BIGINT) AS no_municipio
FROM d JOIN n ON n.codigo = d.perto GROUP BY ALL
"""
