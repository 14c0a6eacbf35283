"""Session settings the ride jobs rely on.

All ride times are UTC. Date and minute boundaries, ``HH:mm`` labels and
zone-less casts follow the session time zone, so every job pins it to UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "fareflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE stays on so batch shuffles are coalesced and skewed partitions split at
    run time. ``shuffle_partitions`` should be sized to the cluster: roughly
    input bytes of the widest shuffle divided by 128 MB. ``rocksdb_state``
    keeps streaming state in RocksDB (off-heap, spills to local disk), the
    choice when de-duplication and window state grow large.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_PROVIDER
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; ride times and dates are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage, or from a checkpoint folder already set on the context. Only a
    local-mode session with neither gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage visible to all executors"
        )
    local = tempfile.mkdtemp(prefix="fareflow-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a writing job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
