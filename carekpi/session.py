"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import logging
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings this library is tuned for.  Shuffle partitions and file split size
# should be raised with the cluster (about 2-4 tasks per core at 100 TB).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "carekpi", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Every table this library writes for its own use goes below it, and
    ``DataFrame.checkpoint`` uses it to cut lineage.  When the session names
    none, a folder below the session's warehouse directory (shared storage
    on a cluster) is used and a warning is logged.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_carekpi_checkpoints"
        if not sc.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        log.warning("spark.checkpoint.dir is not set; using %s", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/carekpi/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a result feeds two later passes that must see identical rows,
    and to survive executor loss without recomputing a long lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


TASK_ROWS = 250_000  # rows that one task groups, on average


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring equal ``keys`` together in as many tasks as ``rows`` rows need, so that a task's memory stays bounded."""
    return df.repartition(max(1, ceil(rows / TASK_ROWS)), *keys)
