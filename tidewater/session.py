"""Session helpers: a local session for development and reliable checkpoints."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "tidewater", memory: str = "16g"
) -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE, no UI.

    In local mode the driver JVM also runs the tasks, so ``memory`` sizes both. Checkpoint
    files of frames that are no longer referenced are removed by Spark's cleaner.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is configured.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``; a
    machine-local temporary folder is used only for local-mode sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ordered scans")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage, fixing its partitioning and cutting lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default


def conf_bytes(spark: SparkSession, key: str, default: int) -> int:
    """A size setting in bytes; it may carry a unit, like ``64m`` or ``1gb``."""
    value = (spark.conf.get(key, None) or str(default)).lower().removesuffix("b")
    unit = "kmgtp".find(value[-1]) + 1
    return int(value.rstrip("kmgtp")) << 10 * unit


def stored_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Without a ``path``, the table goes to a new folder in the session's checkpoint folder.
    """
    path = path or f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
