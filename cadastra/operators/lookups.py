"""Joining fact tables to code lookups. Spark's size statistics and adaptive execution choose whether a lookup is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, how: str = "left") -> DataFrame:
    """Join on one key; NULL keys never match. The lookup key column is dropped."""
    return fact.join(lookup, fact[fact_key] == lookup[lookup_key], how).drop(lookup[lookup_key])
