"""Session construction and the shared working folder.

Jobs that write (the catalogue, report outputs, streaming checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``. On a local master with no such setting a
fresh folder is made and registered, so that tests and single-machine runs work unchanged; on a
cluster the setting is required, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Stored bytes of input for each shuffle partition, the shuffled bytes that a task reads at most where partitions are merged,
#: and the stored bytes that a task scans. What a scan adds up before the shuffle grows with them.
INPUT_PER_PARTITION = 8 << 20
SHUFFLED_PER_TASK = 8 << 20
SCANNED_PER_TASK = 8 << 20
#: Stored bytes that opening a file counts for, so that a task reads many small files.
OPENING_A_FILE = 256 << 10
#: Stored bytes of a table that joins copy to every task. Columns of ids take many times their stored size in memory.
COPIED_BYTES = 2 << 20
_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


def separate_session(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def session_for(spark: SparkSession, input_bytes: int) -> SparkSession:
    """``spark``, or for a large input a session with its settings, more shuffle partitions and shorter scans, so that tasks stay small.

    The caller's session keeps its own settings.
    """
    given = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(given, math.ceil(input_bytes / INPUT_PER_PARTITION))
    if partitions == given and input_bytes <= SCANNED_PER_TASK * spark.sparkContext.defaultParallelism:
        return spark
    larger = separate_session(spark)
    larger.conf.set("spark.sql.shuffle.partitions", str(partitions))
    larger.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLED_PER_TASK))
    larger.conf.set("spark.sql.files.maxPartitionBytes", str(SCANNED_PER_TASK))
    larger.conf.set("spark.sql.files.openCostInBytes", str(OPENING_A_FILE))
    if spark.conf.get(_BROADCAST) == "10485760b":  # Spark's default; the caller's own choice stays
        larger.conf.set(_BROADCAST, str(COPIED_BYTES))
    return larger


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "filmlake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    # The setting comes first: Spark's own checkpoint folder gets a new name in every session, and
    # written tables have to be found again by the next one.
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints, making one only on a local master."""
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="filmlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return _checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared working folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
