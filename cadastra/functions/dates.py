"""Registry dates are kept as yyyyMMdd text; these helpers parse them on demand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(c: Column) -> Column:
    """The calendar date of an 8-digit yyyyMMdd text, NULL for anything else ('0', '20231345')."""
    return F.when(c.rlike(r"^[0-9]{8}$") & (F.substring(c, 1, 4) != "0000"), F.try_to_date(c, "yyyyMMdd"))


def is_real_date(c: Column) -> Column:
    return parse_yyyymmdd(c).isNotNull()
