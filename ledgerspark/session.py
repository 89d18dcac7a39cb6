"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_PATHS: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerspark") -> SparkSession:
    """Session with the settings the library assumes.

    UTC session time zone (load timestamps are UTC), adaptive execution with
    partition coalescing and skew-join splitting, and no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    Read from the context's checkpoint dir or the ``spark.checkpoint.dir``
    setting.  Only a local-mode session without either (tests, a laptop) gets
    a fresh local folder; on a cluster the setting is required, since a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="ledgerspark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    _OWN_PATHS.add(path)
    return path


def discard(spark: SparkSession, *paths: str) -> None:
    """Remove intermediate tables that this process made under ``work_path`` and needs no more."""
    for path in _OWN_PATHS.intersection(paths):
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _OWN_PATHS.discard(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used for small intermediate tables that several branches of a job read:
    the expensive upstream plan (a journal scan) then runs exactly once, and
    a lost executor re-reads the table instead of recomputing the lineage.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
