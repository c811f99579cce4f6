"""Spark session helpers and the shared folder for stored tables.

Everything a job stores goes to a folder that all machines of the cluster
share: ``spark.areastats.output.dir`` when set, else the folder named in
``spark.checkpoint.dir``.  Nothing here invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.areastats.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "areastats", **conf: str) -> SparkSession:
    """Create or reuse a session with settings suited to this workload.

    Adaptive execution is on so that shuffle partitions are coalesced, skewed
    partitions are split and small join sides are broadcast after their size
    is measured at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of small stored dimensions are removed once no plan refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The folder the session keeps checkpoints in, the same for every session with the same settings."""
    configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    # Spark adds a folder of its own for each session below the one it was given.
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/").rpartition("/")[0] if current else None


def prepare_checkpoints(spark: SparkSession) -> bool:
    """Make sure ``DataFrame.checkpoint`` works; False when no folder is configured."""
    if not spark.sparkContext.getCheckpointDir():
        folder = shared_dir(spark)
        if not folder:
            return False
        spark.sparkContext.setCheckpointDir(folder)
    return True


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the machines of a cluster, once for each application, so that only the driver needs it installed."""
    context = spark.sparkContext
    if context.master.split("[")[0] == "local" or context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    # Spark hands the file on to the executors.
    archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in package.rglob("*.py"):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by the jobs, joined with ``parts``; the same in a restarted session."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or shared_dir(spark)
    if not root:
        raise ValueError(f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a folder that all machines share")
    if not spark.conf.get(OUTPUT_DIR_KEY, None):
        root += "/areastats"
    return "/".join([root.rstrip("/"), *parts])


def stored(df: DataFrame) -> DataFrame:
    """``df`` stored with a reliable checkpoint in the shared folder.

    The stored rows survive the loss of an executor, and belong to this result
    alone: no other query or later run replaces them.
    """
    spark = df.sparkSession
    if not prepare_checkpoints(spark):
        spark.sparkContext.setCheckpointDir(output_dir(spark, "checkpoints"))
    return df.checkpoint()


def publish(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` as a named table, replacing an earlier run's, and return its rows.

    The table keeps its place over restarts.  The returned rows are a copy of
    their own, so they stay readable after the table is written again.
    """
    rows = stored(df)
    rows.write.mode("overwrite").parquet(output_dir(df.sparkSession, *name))
    return rows


def stored_or_none(df: DataFrame) -> DataFrame | None:
    """``df`` stored as ``stored`` does, or None when the session has no checkpoint folder."""
    return stored(df) if prepare_checkpoints(df.sparkSession) else None
