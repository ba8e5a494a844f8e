"""Operators over file listings: archive audit, byte probes, input selection,
output gate, pending work and catalog candidates.

A listing has one row per file: `caminho` (path relative to the data root),
`tamanho`, `modificado`, `membros` (archive members), `inicio` (first bytes of
the first member or file) and `fim` (last 8 bytes). Listings are metadata —
one row per file, not per line — so every operator here is cheap; the only
Python is the byte-level text probe, run on executors in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.specs import ARCHIVE_PREFIXES, ENTITIES

PARQUET_MAGIC = b"PAR1"
MIN_VALID_BYTES = 1024


def audit_archives(listing: DataFrame) -> DataFrame:
    """Per ZIP: valid if at least 1,024 bytes with a readable first member; extracted size estimate."""
    zips = listing.where(F.lower(F.col("caminho")).endswith(".zip"))
    members = F.col("membros")
    n = F.coalesce(F.size(members), F.lit(0))
    valid = (F.col("tamanho") >= MIN_VALID_BYTES) & members.isNotNull() & (F.size(members) > 0) \
        & F.col("inicio").isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    total = F.aggregate(members, F.lit(0).cast("bigint"), lambda acc, m: acc + F.coalesce(m["tamanho"], F.lit(0)))
    return zips.select(
        "caminho",
        "tamanho",
        n.cast("int").alias("membros_n"),
        valid.alias("valida"),
        F.when(valid, total * F.lit(1.1)).alias("tamanho_extraido"),
    )


# -------------------------------------------------------------- byte probe

_ENCODINGS = ("utf-8", "utf-8-sig", "latin1", "cp1252")
_DELIMITERS = (";", ",", "|", "\t")
_PROBE_SCHEMA = T.StructType([
    T.StructField("binario", T.BooleanType()),
    T.StructField("codificacao", T.StringType()),
    T.StructField("delimitador", T.StringType()),
])


def _probe_one(sample: bytes | None) -> tuple:
    if sample is None:
        return (None, None, None)
    sample = bytes(sample[:4096])
    high = sum(1 for b in sample if b > 127)
    if b"\x00" in sample or (sample and high > 0.3 * len(sample)):
        return (True, None, None)
    cut = sample.rfind(b"\n")
    body = sample[: cut + 1] if cut >= 0 else sample
    encoding = None
    for enc in _ENCODINGS:
        try:
            body.decode(enc)
        except UnicodeDecodeError:
            continue
        encoding = enc
        break
    first = sample.split(b"\n", 1)[0]
    delimiter = next((d for d in _DELIMITERS if d.encode() in first), None)
    return (False, encoding, delimiter)


@F.pandas_udf(_PROBE_SCHEMA)
def _probe_bytes(samples: pd.Series) -> pd.DataFrame:
    rows = [_probe_one(s) for s in samples]
    return pd.DataFrame(rows, columns=["binario", "codificacao", "delimitador"])


def probe_files(listing: DataFrame) -> DataFrame:
    """Text or binary, encoding and delimiter of each file, from its first 4,096 bytes."""
    probed = listing.where(F.col("inicio").isNotNull()).select(
        "caminho", _probe_bytes(F.substring(F.col("inicio"), 1, 4096)).alias("p"))
    return probed.select("caminho", "p.binario", "p.codificacao", "p.delimitador")


# --------------------------------------------------------- input selection

_LANDING = r"^landing/([0-9]{4}-[0-9]{2})/([^/]+)$"


def entity_of_archive(name) -> F.Column:
    low = F.lower(name)
    expr = None
    for prefix, entity in ARCHIVE_PREFIXES.items():
        cond = low.startswith(prefix)
        expr = F.when(cond, F.lit(entity)) if expr is None else expr.when(cond, F.lit(entity))
    return expr


def select_inputs(listing: DataFrame, snapshot: str | None = None, since: str | None = None,
                  entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Landing archives of the chosen snapshot(s), routed to entities by file-name prefix."""
    landed = listing.where(F.col("caminho").rlike(_LANDING)).select(
        "caminho",
        F.regexp_extract("caminho", _LANDING, 1).alias("snapshot"),
        entity_of_archive(F.regexp_extract("caminho", _LANDING, 2)).alias("entidade"),
        "tamanho",
    )
    if since is not None:
        chosen = landed.where(F.col("snapshot") >= F.lit(since))
    elif snapshot is not None:
        chosen = landed.where(F.col("snapshot") == F.lit(snapshot))
    else:
        chosen = landed.where(F.col("snapshot") == landed.select(F.max("snapshot")).scalar())
    return chosen.where(F.col("entidade").isin(*entities))


# ------------------------------------------------------------- output gate


def _valid_part() -> F.Column:
    tail = F.substring(F.col("fim"), -4, 4)
    return F.coalesce((F.col("tamanho") >= MIN_VALID_BYTES) & (tail == F.lit(PARQUET_MAGIC)), F.lit(False))


def audit_outputs(spark: SparkSession, listing: DataFrame, entities: Sequence[str] = ENTITIES) -> DataFrame:
    """Per expected entity: valid and invalid Parquet parts, bytes, and completeness."""
    parts = listing.where(F.col("caminho").rlike(r"^saida/[^/]+/.+\.parquet$")).select(
        F.regexp_extract("caminho", r"^saida/([^/]+)/", 1).alias("entidade"),
        _valid_part().alias("ok"),
        "tamanho",
    )
    agg = parts.groupBy("entidade").agg(
        F.count_if("ok").alias("partes_validas"),
        F.count_if(~F.col("ok")).alias("partes_invalidas"),
        F.sum(F.when(F.col("ok"), F.col("tamanho"))).alias("bytes"),
    )
    expected = spark.createDataFrame([(e,) for e in entities], "entidade string")
    j = expected.join(agg, "entidade", "left")
    return j.select(
        "entidade",
        F.coalesce("partes_validas", F.lit(0)).cast("bigint").alias("partes_validas"),
        F.coalesce("partes_invalidas", F.lit(0)).cast("bigint").alias("partes_invalidas"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        (F.coalesce("partes_validas", F.lit(0)) > 0).alias("completa"),
    )


def catalog_candidates(listing: DataFrame) -> DataFrame:
    """One row per table to publish: each saida/<name>/ folder and each saida/base/<name>.parquet."""
    files = listing.where(F.col("caminho").rlike(r"^saida/.+\.parquet$"))
    base = F.regexp_extract("caminho", r"^saida/base/([^/]+)\.parquet$", 1)
    folder = F.regexp_extract("caminho", r"^saida/([^/]+)/", 1)
    named = files.select(
        F.when(base != "", base).when(folder != "base", folder).alias("tabela"),
        _valid_part().alias("ok"),
    ).where(F.col("tabela").isNotNull() & (F.col("tabela") != ""))
    agg = named.groupBy("tabela").agg(F.count_if("ok").alias("arquivos_validos"))
    return agg.select("tabela", "arquivos_validos", (F.col("arquivos_validos") > 0).alias("publicada"))


# ------------------------------------------------------------- pending work


def _ancestor_folders(path) -> F.Column:
    """All folder prefixes of a relative path ('a/b/c.parquet' -> ['a', 'a/b'])."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing archives not yet done according to the ledger.

    Done means: a ledger row with the same name, size and modification time,
    state 'completed', no error, and an output folder that holds at least one
    listed file. The folder test is an equi-join on the exploded folder
    prefixes of the listing (bounded by path depth), not a prefix scan.
    """
    landing = listing.where(F.col("caminho").startswith("landing/")).select(
        "caminho", "tamanho", "modificado",
        F.regexp_extract("caminho", r"([^/]+)$", 1).alias("_nome"),
    )
    folders = listing.where(F.col("caminho").contains("/")).select(
        F.explode(_ancestor_folders(F.col("caminho"))).alias("_pasta")).distinct()
    completed = ledger.where(
        (F.col("estado") == "completed") & F.col("erro").isNull() & F.col("saida").isNotNull()
    ).select(
        F.col("arquivo").alias("_nome"), F.col("tamanho").alias("_tam"), F.col("modificado").alias("_mod"),
        F.regexp_replace(F.col("saida"), "/+$", "").alias("_pasta"),
    )
    proven = completed.join(folders, "_pasta", "left_semi").select("_nome", "_tam", "_mod").distinct()
    pending = landing.join(
        proven,
        (landing["_nome"] == proven["_nome"]) & (landing["tamanho"] == proven["_tam"])
        & (landing["modificado"] == proven["_mod"]),
        "left_anti",
    )
    return pending.select("caminho", "tamanho", "modificado")
