"""Ownership network jobs: corporate groups and ownership chain depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators import graph
from cadastra.plans.entities import CLEAN_SOCIO_SQL, cleaned


def corporate_group_components(spark: SparkSession, root: str) -> DataFrame:
    """Companies grouped into connected corporate groups through company partners."""
    return graph.connected_groups(graph.ownership_edges(cleaned(spark, root, "socio")))


def ownership_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Longest chain of company owners above each owned company, stopping at cycles."""
    return graph.chain_depth(graph.ownership_edges(cleaned(spark, root, "socio")))


def final_owners(spark: SparkSession, root: str) -> DataFrame:
    """The people behind every company, with the fewest steps to each."""
    return graph.final_owners(cleaned(spark, root, "socio"))


# ------------------------------------------------------------------ reference SQL
# DuckDB recursive statements: groups by label propagation over the undirected
# edges, depth by enumerating simple upward paths.


def _edges_sql() -> str:
    return f"""SELECT DISTINCT cnpj_basico AS a, TRY_CAST(substr(cnpj_cpf_socio, 1, 8) AS BIGINT) AS b
FROM ({CLEAN_SOCIO_SQL})
WHERE identificador_socio = 1 AND regexp_full_match(cnpj_cpf_socio, '[0-9]{{14}}') AND cnpj_basico IS NOT NULL"""


CORPORATE_GROUP_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({_edges_sql()}) WHERE a <> b),
u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT DISTINCT x AS n FROM u),
lab(n, g) AS (SELECT n, n FROM nodes UNION SELECT u.y, lab.g FROM lab JOIN u ON lab.n = u.x),
grp AS (SELECT n, min(g) AS grupo FROM lab GROUP BY n)
SELECT n AS cnpj_basico, grupo, count(*) OVER (PARTITION BY grupo) AS tamanho FROM grp
"""

OWNERSHIP_CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE e AS (SELECT a, b FROM ({_edges_sql()}) WHERE a <> b),
p(inicio, atual, visitados, passos) AS (
  SELECT a, b, [a, b], 1 FROM e
  UNION
  SELECT p.inicio, e.b, list_append(p.visitados, e.b), p.passos + 1
  FROM p JOIN e ON p.atual = e.a WHERE NOT list_contains(p.visitados, e.b)),
c AS (SELECT DISTINCT p.inicio FROM p JOIN e ON p.atual = e.a WHERE e.b = p.inicio)
SELECT p.inicio AS cnpj_basico, CAST(max(p.passos) AS INTEGER) AS profundidade,
       max(c.inicio IS NOT NULL) AS em_ciclo
FROM p LEFT JOIN c ON p.inicio = c.inicio GROUP BY p.inicio
"""

FINAL_OWNERS_SQL = f"""
WITH RECURSIVE s AS (SELECT * FROM ({CLEAN_SOCIO_SQL}) WHERE cnpj_basico IS NOT NULL),
e AS (SELECT a, b FROM ({_edges_sql()}) WHERE a <> b),
up(a, b, n) AS (SELECT a, b, 1 FROM e UNION SELECT up.a, e.b, up.n + 1 FROM up JOIN e ON up.b = e.a
                WHERE up.n < 40 AND e.b <> up.a),
o AS (SELECT DISTINCT cnpj_basico, nome_socio, cnpj_cpf_socio FROM s WHERE identificador_socio IN (2, 3) AND nome_socio IS NOT NULL),
f AS (SELECT *, 1 AS niveis FROM o UNION ALL SELECT up.a, o.nome_socio, o.cnpj_cpf_socio, up.n + 1 FROM up JOIN o ON up.b = o.cnpj_basico)
SELECT cnpj_basico, nome_socio, cnpj_cpf_socio, min(niveis) AS niveis FROM f GROUP BY ALL
"""
