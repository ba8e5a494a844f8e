"""Building blocks for rule-based validation.

A rule set turns into one `errors` array per row: every failing rule adds a
'campo:tipo' string. The array is built with `array_compact(array(when(..)))`,
so validation is a single narrow projection with no UDF and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"
INT_PARSING = "int_parsing"
GE = "greater_than_equal"
LE = "less_than_equal"
TOO_SHORT = "string_too_short"
TOO_LONG = "string_too_long"
VALUE_ERROR = "value_error"


def fail(cond: Column, field: str, kind: str) -> Column:
    """'field:kind' when cond is true, else NULL (a NULL condition passes)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(f"{field}:{kind}"))


def required(c: Column, field: str) -> Column:
    return fail(c.isNull(), field, MISSING)


def in_range(c: Column, field: str, lo=None, hi=None) -> list[Column]:
    out = []
    if lo is not None:
        out.append(fail(c < F.lit(lo), field, GE))
    if hi is not None:
        out.append(fail(c > F.lit(hi), field, LE))
    return out


def errors_array(checks: Sequence[Column]) -> Column:
    """Sorted array of the failing checks' messages; empty when all pass."""
    return F.array_sort(F.array_compact(F.array(*checks)))


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """Name of the first rule whose failure condition is true, in order; NULL if none fails."""
    expr = None
    for cond, name in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr
