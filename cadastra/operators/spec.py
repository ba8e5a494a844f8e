"""User-defined entity specifications.

An `EntitySpec` names a positional layout, the Spark type of each field and an
ordered subset of named column transformations. `apply_spec` turns raw lines
into the typed table in one projection per step, so a user can describe a new
entity (or a variant of a known one) without writing Spark code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import digits_only, null_tokens, pad_left, strip_field, to_int, to_long
from cadastra.operators.cleanse import extract_person_id, parse_capital

# Named column transformations: name -> (column -> column).
TRANSFORMATIONS: dict[str, Callable[[Column], Column]] = {
    "strip": strip_field,
    "null_tokens": null_tokens,
    "upper": F.upper,
    "lower": F.lower,
    "digits": digits_only,
    "pad8": lambda c: pad_left(c, 8),
    "pad11": lambda c: pad_left(c, 11),
    "pad14": lambda c: pad_left(c, 14),
    "capital": parse_capital,
    "person_id": extract_person_id,
    "remove_person_id": lambda c: F.regexp_replace(c, r"[0-9]{11}", ""),
}

_CASTS: dict[str, Callable[[Column], Column]] = {
    "string": lambda c: c,
    "bigint": to_long,
    "int": to_int,
    "double": lambda c: F.when(c.rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), c.try_cast("double")),
}


@dataclass
class EntitySpec:
    """Layout (raw field names in file order), output types and per-column steps."""

    name: str
    layout: Sequence[str]
    types: dict[str, str] = field(default_factory=dict)
    steps: dict[str, Sequence[str]] = field(default_factory=dict)
    keep: Sequence[str] | None = None


def apply_spec(lines: DataFrame, spec: EntitySpec, only_steps: Sequence[str] | None = None) -> DataFrame:
    """Rename positional fields, run the chosen named steps, then cast; failed casts give NULL."""
    missing = [f for f in spec.layout if f not in lines.columns]
    if missing:
        positional = [c for c in lines.columns if c.startswith("_c")]
        if len(positional) < len(spec.layout):
            raise ValueError(f"{spec.name}: input lacks fields {missing}")
        lines = lines.select(*[F.col(p).alias(n) for p, n in zip(positional, spec.layout)])
    out = []
    for name in spec.keep or spec.layout:
        c, parsed = F.col(name), False
        for step in spec.steps.get(name, ()):
            if only_steps is not None and step not in only_steps:
                continue
            if step not in TRANSFORMATIONS:
                raise ValueError(f"unknown transformation {step!r}")
            c, parsed = TRANSFORMATIONS[step](c), step == "capital"
        cast = _CASTS.get(spec.types.get(name, "string"))
        if cast is None:
            raise ValueError(f"unsupported type {spec.types.get(name)!r}")
        # A parsed number needs no check of its text, which may have an exponent.
        out.append((c if parsed and spec.types.get(name) == "double" else cast(c)).alias(name))
    return lines.select(*out)
