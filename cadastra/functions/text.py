"""Column helpers for text fields. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.specs import NULL_TOKENS

# The characters Python's str.strip() removes (those with str.isspace()), as one trim set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, like Python's str.strip() (no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_field(c: Column) -> Column:
    """Raw-field preparation: strip double quotes at both ends, then white space."""
    return strip_ws(F.btrim(c, F.lit('"')))


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn the registry's "no value" tokens into NULL."""
    return F.when(~c.isin(list(tokens)), c)


def prep_field(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """strip_field then null_tokens in one expression (for single use; jobs that reuse
    the prepared value stage the two steps as separate projections)."""
    return null_tokens(strip_field(c), tokens)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def is_all_digits(c: Column) -> Column:
    """True for a non-empty string of ASCII digits."""
    return c.rlike(r"^[0-9]+$")


def pad_left(c: Column, n: int) -> Column:
    """Left-pad with zeros to n characters without ever cutting a longer value."""
    return F.when(F.length(c) >= n, c).otherwise(F.lpad(c, n, "0"))


def pad_cut(c: Column, n: int) -> Column:
    """Left-pad with zeros to n and keep the first n characters."""
    return F.when(F.length(c) >= n, F.substring(c, 1, n)).otherwise(F.lpad(c, n, "0"))


def to_long(c: Column) -> Column:
    """Parse an optionally signed ASCII integer into bigint; anything else (or overflow) is NULL.

    Under ANSI mode `try_cast` already rejects fractions, exponents and non-ASCII
    digits, so no regex guard is needed on stripped fields.
    """
    return c.try_cast("bigint")


def to_int(c: Column) -> Column:
    """Parse an optionally signed ASCII integer into int; anything else (or overflow) is NULL."""
    return c.try_cast("int")


def one_repeated_char(c: Column) -> Column:
    """True when the string is non-empty and made of one repeated character (no regex)."""
    return (F.length(c) > 0) & (F.repeat(F.substring(c, 1, 1), F.length(c)) == c)


def label(c: Column, mapping: dict, default: str | None) -> Column:
    """Code-to-label lookup from a literal mapping, with a default for other codes and NULL."""
    expr = None
    for code, text in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(text)) if expr is None else expr.when(c == F.lit(code), F.lit(text))
    if default is None:
        return expr
    return expr.otherwise(F.lit(default))


def contains_any(c: Column, words: Iterable[str]) -> Column:
    cond = None
    for w in words:
        t = F.contains(c, F.lit(w))
        cond = t if cond is None else (cond | t)
    return F.coalesce(cond, F.lit(False))
