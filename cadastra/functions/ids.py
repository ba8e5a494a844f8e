"""Registry identifiers: check digits, validity flags and display formats.

Check digit rule (company CNPJ and person CPF): r = sum(digit * weight) mod 11;
the digit is 0 when r < 2, else 11 - r. Computed with unrolled substring
arithmetic so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import one_repeated_char

# CNPJ weights for the first and second check digit.
CNPJ_WEIGHTS_1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
# CPF weights for the first and second check digit.
CPF_WEIGHTS_1 = (10, 9, 8, 7, 6, 5, 4, 3, 2)
CPF_WEIGHTS_2 = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2)


def _digit(c: Column, pos: int) -> Column:
    # ascii() of one character never fails, unlike a cast under ANSI mode.
    return F.ascii(F.substring(c, pos, 1)) - F.lit(48)


def _check_digit(c: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights, start=1):
        term = _digit(c, i) * F.lit(w)
        total = term if total is None else total + term
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def _valid(c: Column, n: int, w1: tuple[int, ...], w2: tuple[int, ...]) -> Column:
    shape = c.rlike(rf"^[0-9]{{{n}}}$")
    ok = (
        shape
        & ~one_repeated_char(c)
        & (_check_digit(c, w1) == _digit(c, n - 1))
        & (_check_digit(c, w2) == _digit(c, n))
    )
    return F.coalesce(F.when(shape, ok), F.lit(False))


def cnpj_valid(c: Column) -> Column:
    """14 ASCII digits, not one repeated digit, with correct check digits. NULL gives false."""
    return _valid(c, 14, CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2)


def cpf_valid(c: Column) -> Column:
    """11 ASCII digits, not one repeated digit, with correct check digits. NULL gives false."""
    return _valid(c, 11, CPF_WEIGHTS_1, CPF_WEIGHTS_2)


def format_cnpj(c: Column) -> Column:
    """XX.XXX.XXX/XXXX-XX when 14 characters long."""
    def s(a, b):
        return F.substring(c, a, b)

    return F.concat(s(1, 2), F.lit("."), s(3, 3), F.lit("."), s(6, 3), F.lit("/"), s(9, 4), F.lit("-"), s(13, 2))


def format_cpf(c: Column) -> Column:
    """XXX.XXX.XXX-XX when 11 characters long."""
    def s(a, b):
        return F.substring(c, a, b)

    return F.concat(s(1, 3), F.lit("."), s(4, 3), F.lit("."), s(7, 3), F.lit("-"), s(10, 2))


def format_cep(c: Column) -> Column:
    """XXXXX-XXX when 8 characters long."""
    return F.concat(F.substring(c, 1, 5), F.lit("-"), F.substring(c, 6, 3))
