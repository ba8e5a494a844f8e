"""Announce new establishments while archives land, each once.

Lines are cleaned and matched with the companies' names as they arrive. The stream keeps every
announcement made in its state, by all its fields, so a repeat is dropped whichever archive or month
carries it and however late it lands. State has no time limit: with very many announcements, set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.functions.dates import parse_yyyymmdd
from cadastra.operators.cleanse import clean_estabelecimento
from cadastra.session import stored
from cadastra.streaming.ingest import line_stream, run_to_end

ANNOUNCEMENT = ("cnpj_completo", "data_inicio_atividades", "uf", "codigo_cnae", "razao_social")


def new_openings(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Active establishments opened in their snapshot's month or the month before, with every name of their company.

    `lines` are raw, as a stream or a table; `companies` are cleaned. Repeats stay in.
    """
    opened, month = parse_yyyymmdd(F.col("data_inicio_atividades")), F.to_date("snapshot", "yyyy-MM")
    recent = F.trunc(opened, "month").isin(month, F.add_months(month, -1))
    est = clean_estabelecimento(lines, keep=("snapshot",)).where(F.col("cnpj_completo").isNotNull() & (F.col("codigo_situacao") == 2) & recent)
    return est.join(companies.select("cnpj_basico", "razao_social"), "cnpj_basico", "left").select(*ANNOUNCEMENT)


def stream_new_openings(spark: SparkSession, landing: str, companies: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the announcements of what has landed to a Parquet table at `out`, and stop.

    The sink commits each batch once, with the state that belongs to it. So a run that stopped midway
    neither loses nor repeats an announcement when it is started again. Every batch reads the companies'
    names once, so archives that wait are taken together.
    """
    names = stored(companies.select("cnpj_basico", "razao_social").distinct(), "nomes")
    once = new_openings(line_stream(spark, landing, "estabelecimento", files_per_batch), names).dropDuplicates(list(ANNOUNCEMENT))
    return run_to_end(once.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                      .outputMode("append").trigger(availableNow=True).start())
