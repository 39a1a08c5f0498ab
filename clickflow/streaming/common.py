"""Running Structured Streaming jobs and the batch-keyed tables they write.

Sinks that must survive replays are keyed by micro-batch id: a replayed batch
overwrites exactly its own partition, so the output never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LIVE_TRIGGER = {"processingTime": "5 seconds"}
DRAIN_TRIGGER = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (a 5-second interval by default)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query started with ``DRAIN_TRIGGER`` to stop; re-raise a failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch(df: DataFrame, path: str, batch_id: int, keys: tuple[str, ...] = ()) -> None:
    """Store one micro-batch's rows in a folder of its own, replacing an earlier attempt, also when there are none.

    Other batches are never touched, so a stop at any moment costs only what the replay
    writes again. Within the folder, rows may be partitioned by ``keys``.
    """
    writer = df.drop("batch_id").hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*keys) if keys else writer).parquet(f"{path}/batch_id={batch_id}")


def write_batch_text(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's ``value`` lines into a folder of its own, replacing it."""
    df.select("value").write.mode("overwrite").text(f"{path}/batch_id={batch_id}")
