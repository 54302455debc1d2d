"""Session settings and the shared working folder.

Jobs that persist intermediate tables (snapshot logs, history versions,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss
of any one of them. A session without that setting (a laptop, a unit test)
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI arithmetic (overflow raises instead of
# wrapping), adaptive execution for runtime join and partition choices, and
# skew splitting for the hot consolidation server. Script rendering and
# hashing make some small shuffles CPU-heavy, so coalescing may not merge
# them below 16 KB per partition (large shuffles are unaffected). Joins may use a
# partitioning on some of their keys: catalog tables are dealt by table, and
# joining them per index and capture needs no further shuffle.
CO_PARTITION = "spark.sql.requireAllClusterKeysForCoPartition"
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16384",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    CO_PARTITION: "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "dbpulse") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder. A local session without one gets a fresh folder; a cluster must name it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        current = tempfile.mkdtemp(prefix="dbpulse-checkpoints-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
