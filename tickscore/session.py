"""Session settings and the shared work folder.

Jobs that write (sinks, progress tables, streaming checkpoints) place their
files under the folder the cluster names in ``spark.checkpoint.dir``: storage
every executor and the driver share, so a lost executor or a restarted driver
finds them again.  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on; applied by ``local_session`` and
# recommended for clusters (see README).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tickscore") -> SparkSession:
    """A local session for tests and benchmarks, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local (tests), a fresh temporary folder is taken and registered as the
    checkpoint folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    root = tempfile.mkdtemp(prefix="tickscore-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
