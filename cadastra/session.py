"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI-safe parsing uses try_* functions, AQE re-plans
# joins at run time (skewed roots are split by the skew-join rule), and times are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "cadastra", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (`spark.checkpoint.dir` or the context's checkpoint
    directory); it is the caller's job to set it, e.g. in tests.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return local_path(path)


def local_path(path: str) -> str:
    """A `file:` URI as a plain path (other schemes are returned unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, for one run of one job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it again.

    A join with it then shuffles it on its own, which lets adaptive execution split a hot key of the
    other side. It can't where this side is itself the result of a join or aggregate on that key.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (like `--py-files`).

    Needed only where the package is not installed on the cluster; executor-side
    Python (file probes, archive staging) imports it.
    """
    import shutil
    import tempfile

    if getattr(spark.sparkContext, "_cadastra_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="cadastra-pkg-"), "cadastra"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._cadastra_shipped = True
