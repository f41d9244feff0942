"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs are written for: adaptive execution (runtime
# coalescing, skew splitting, broadcast of sides measured small) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "strata", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for the warehouse jobs (used by tests and local runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    local folder is created and registered as the checkpoint folder. On a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows to as many partitions as ``strata.input.partitions`` says, if it is set.

    A landing export written as one large row group is read, and parsed, by a
    single core. Set the option for such inputs; others need no shuffle.
    """
    partitions = df.sparkSession.conf.get("strata.input.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
