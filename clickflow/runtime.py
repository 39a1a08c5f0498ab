"""Session-level helpers: the shared work folder and time-zone handling.

Jobs that persist state (streaming checkpoints, batch-keyed counters, result
tables) keep it under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor or a restarted
query finds its state again. A machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises when none is configured: a job that needs durable state must not
    silently fall back to a local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every day boundary, date key and parsed wall-clock time in this package is
    defined in UTC; the session zone decides how Spark renders and truncates
    timestamps, so the queries set it explicitly.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The default store holds every key of every stateful operator in executor
    memory; RocksDB keeps state on local disk with a bounded memory footprint,
    which long-running de-duplication and never-evicted totals need. Changelog
    checkpointing uploads only the changes of each micro-batch. The choice is
    recorded in a query's checkpoint when it first starts.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_STATE_PROVIDER)
    if current == DEFAULT_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
