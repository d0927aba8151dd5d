"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHARED_KEY = "clinirank.shared.dir"


def local_session(app_name: str = "clinirank", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, made once per session.
    """
    known = spark.conf.get(_SHARED_KEY, None)
    if known:
        return known
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        folder = configured
    elif sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="clinirank-")
    else:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(_SHARED_KEY, folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, such as ``work_path(spark, "tables", "provider_score")``."""
    return os.path.join(shared_dir(spark), "clinirank", *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    Whatever is built on the result reads the same rows, however often and
    wherever it is computed, and never repeats the work behind them.
    """
    path = work_path(df.sparkSession, "stored", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
