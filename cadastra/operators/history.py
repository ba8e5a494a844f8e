"""Snapshot history: ingestion reconciliation, duplicate keys, changes between
snapshots and the current-state merge.

"Last line in file order" is resolved with `max_by` over the line position
(source file, row index): a hash aggregate that combines map-side, so a key
repeated many times is reduced before the shuffle instead of sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import stored
from cadastra.sources.tables import line_order
from cadastra.specs import LAYOUTS

# Last field of each layout: NULL there means the line was cut short.
LAST_FIELD = {entity: fields[-1] for entity, fields in LAYOUTS.items()}


def lines_per_archive(lines_by_entity: dict[str, DataFrame]) -> DataFrame:
    """Lines per (entity, snapshot, archive), ragged lines and the archive's landing time."""
    parts = []
    for entity, df in lines_by_entity.items():
        parts.append(df.groupBy("snapshot", "arquivo").agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(F.col(LAST_FIELD[entity]).isNull()).alias("linhas_incompletas"),
            F.min("recebido").alias("primeiro_recebido"),
        ).select(F.lit(entity).alias("entidade"), "snapshot", "arquivo", "linhas", "linhas_incompletas",
                 "primeiro_recebido"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(lines: DataFrame, entity: str) -> DataFrame:
    """Keys with more than one raw line; `versoes` counts distinct lines over the entity's fields.

    The repeated keys are few and stored first. Spark then knows their size, and broadcasts them if it is
    small, so that only the lines of repeated keys are shuffled in full.
    """
    fields = LAYOUTS[entity]
    if entity == "estabelecimento":
        key = F.concat(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv"))
    else:
        key = F.col("cnpj_basico")
    rows = lines.select(key.alias("chave"), F.struct(*fields).alias("_linha"))
    repeated = stored(rows.groupBy("chave").count().where("count > 1").select(F.col("chave").alias("_repetida")), "repetidas")
    agg = rows.join(repeated, F.col("chave").eqNullSafe(F.col("_repetida")), "left_semi").groupBy("chave").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("_linha").alias("versoes"),
    )
    return agg.select(
        F.lit(entity).alias("entidade"), "chave", "linhas", "versoes", (F.col("versoes") > 1).alias("conflito"))


def snapshot_changes(est: DataFrame, older: str, latest: str) -> DataFrame:
    """Keys added, removed, or with a different status or postcode between two snapshots.

    `est` holds cleaned lines with their snapshot and position. Both snapshots are reduced in one
    aggregate per key: `max_by` skips the lines of the other snapshot, whose position counts as NULL.
    """
    def last_in(month: str) -> Column:
        return F.max_by(F.struct("codigo_situacao", "cep"), F.when(F.col("snapshot") == month, line_order()))

    both = est.where(F.col("snapshot").isin(older, latest) & F.col("cnpj_completo").isNotNull()).groupBy("cnpj_completo").agg(
        last_in(older).alias("_antes"), last_in(latest).alias("_depois"))
    kind = (
        F.when(F.col("_antes").isNull(), F.lit("novo"))
        .when(F.col("_depois").isNull(), F.lit("removido"))
        .when(~F.col("_antes").eqNullSafe(F.col("_depois")), F.lit("alterado"))
    )
    return both.select(
        "cnpj_completo", kind.alias("mudanca"),
        F.col("_antes.codigo_situacao").alias("situacao_antes"), F.col("_depois.codigo_situacao").alias("situacao_depois"),
        F.col("_antes.cep").alias("cep_antes"), F.col("_depois.cep").alias("cep_depois"),
    ).where(F.col("mudanca").isNotNull())


CURRENT_COLUMNS = ("codigo_situacao", "codigo_motivo", "cep", "uf")


def merge_snapshots(current: DataFrame | None, est: DataFrame) -> DataFrame:
    """Upsert cleaned lines of any number of snapshots into the current-state table keyed by cnpj_completo.

    Each key takes its last line of the latest snapshot that holds it, as if the snapshots had been merged
    month by month. Stored keys are replaced unless their month is newer; absent keys stay. Merging a
    snapshot again changes nothing. It is a union and one aggregate per key, however many snapshots there are.
    """
    lines = est.where(F.col("cnpj_completo").isNotNull()).select(
        "cnpj_completo", *CURRENT_COLUMNS, F.col("snapshot").alias("ultimo_snapshot"), line_order().alias("_linha"))
    if current is not None:
        # A stored row has no position, so any line of the same month comes after it.
        stored = current.select("cnpj_completo", *CURRENT_COLUMNS, "ultimo_snapshot", F.lit(None).cast(lines.schema["_linha"].dataType).alias("_linha"))
        lines = stored.unionByName(lines)
    vals = F.struct(*CURRENT_COLUMNS, "ultimo_snapshot")
    agg = lines.groupBy("cnpj_completo").agg(F.max_by(vals, F.struct("ultimo_snapshot", "_linha")).alias("_v"))
    return agg.select("cnpj_completo", *[F.col(f"_v.{c}").alias(c) for c in (*CURRENT_COLUMNS, "ultimo_snapshot")])


def status_periods(est: DataFrame) -> DataFrame:
    """Unbroken periods of equal status per establishment, from cleaned lines of every snapshot with their `snapshot`.

    Of several lines in one snapshot the latest status change counts. A snapshot without the
    establishment neither ends nor starts a period. Rows are dealt out by establishment once, and no
    group is larger than its number of snapshots.
    """
    dealt = est.where(F.col("cnpj_completo").isNotNull()).select(
        "cnpj_completo", "snapshot", "data_situacao_cadastral", "codigo_situacao").repartition("cnpj_completo")
    monthly = dealt.groupBy("cnpj_completo", "snapshot").agg(
        F.max(F.struct("data_situacao_cadastral", "codigo_situacao"))["codigo_situacao"].alias("codigo_situacao"))
    by_month = Window.partitionBy("cnpj_completo").orderBy("snapshot")
    changed = F.row_number().over(by_month).eqNullSafe(1) | ~F.col("codigo_situacao").eqNullSafe(F.lag("codigo_situacao").over(by_month))
    runs = monthly.withColumn("_novo", changed.cast("int")).withColumn("_periodo", F.sum("_novo").over(by_month))
    periods = runs.groupBy("cnpj_completo", "_periodo").agg(
        F.first("codigo_situacao").alias("codigo_situacao"), F.min("snapshot").alias("desde"), F.max("snapshot").alias("ate"))
    last = F.max("_periodo").over(Window.partitionBy("cnpj_completo"))
    return periods.withColumn("atual", F.col("_periodo") == last).select("cnpj_completo", "codigo_situacao", "desde", "ate", "atual")
