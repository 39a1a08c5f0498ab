"""Result tables of a streaming job, committed together after each micro-batch.

Each batch writes what it adds to a table into a folder of its own, which a replay replaces.
Once every `SNAPSHOT_BATCHES` batches, all that came before is merged into a snapshot. A reader
opens the latest snapshot and the few folders after it, however long the job has run. The job's
marker names the last batch whose tables are all complete; readers never look beyond it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sinks.markers import read_text, replace_text
from clickflow.sinks.tables import empty_frame
from clickflow.streaming.common import write_batch

SNAPSHOT_BATCHES = 64
#: A filter names the days of a batch one by one up to this number.
MOST_DAYS = 1000


@dataclass(frozen=True)
class BatchTable:
    """A table's schema, how rows of several batches become one state (None for logs, which only grow), and what its folders are partitioned by."""

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partitions: tuple[str, ...] = ()


def summed(*keys: str, value: str = "click_count") -> Callable[[DataFrame], DataFrame]:
    """Merge additions to totals."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def touched(earlier: DataFrame, added: DataFrame, keys: list[str]) -> DataFrame:
    """The earlier rows whose keys a batch adds to. Only the days of the batch are read, unless there are very many."""
    days = [row[0] for row in added.select("date").distinct().limit(MOST_DAYS + 1).collect()]
    if len(days) <= MOST_DAYS:
        earlier = earlier.where(F.col("date").isin(days))
    return earlier.join(added.select(*keys).distinct(), keys, "left_semi")


def highest(*keys: str, value: str = "click_count") -> Callable[[DataFrame], DataFrame]:
    """Merge changed totals that never fall."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(value).alias(value))


class BatchTables:
    """The tables of the job that keeps its state below `path`."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, BatchTable]):
        self.spark, self.path, self.tables = spark, path, tables

    def write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store what a batch adds to a table, and return it as stored."""
        columns = empty_frame(self.spark, self.tables[name].schema).columns
        write_batch(rows.select(*columns), f"{self.path}/{name}", batch_id, self.tables[name].partitions)
        return self.added(name, batch_id)

    def added(self, name: str, batch_id: int) -> DataFrame:
        """What one batch added."""
        return self._read(name, [f"{self.path}/{name}/batch_id={batch_id}"])

    def before(self, name: str, batch_id: int) -> DataFrame:
        """What all batches before `batch_id` added, those before the last snapshot in merged form."""
        first = batch_id - batch_id % SNAPSHOT_BATCHES
        rows = self._read(name, [f"{self.path}/{name}/batch_id={i}" for i in range(first, batch_id)])
        return self._read(name, [f"{self.path}/snapshots/{name}/before={first}"]).union(rows) if first else rows

    def commit(self, batch_id: int) -> None:
        """Let readers see a batch whose tables are all written. Before a new snapshot is due, nothing reads it, so a stop here costs a replay only."""
        following = batch_id + 1
        if following % SNAPSHOT_BATCHES == 0:
            earlier = following - SNAPSHOT_BATCHES
            for name, table in self.tables.items():
                if table.merge is None:
                    continue
                old = self._read(name, [f"{self.path}/snapshots/{name}/before={earlier}"] if earlier else [])
                new = self._read(name, [f"{self.path}/{name}/batch_id={i}" for i in range(earlier, following)])
                merged = table.merge(old.union(new)).select(*old.columns).hint("rebalance", *table.partitions)
                writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
                (writer.partitionBy(*table.partitions) if table.partitions else writer).parquet(f"{self.path}/snapshots/{name}/before={following}")
        replace_text(self.spark, f"{self.path}/committed", str(batch_id))

    def committed(self) -> int:
        """The last committed batch, -1 if there is none."""
        return int(read_text(self.spark, f"{self.path}/committed") or -1)

    def newest(self, name: str, batch_id: int | None = None) -> DataFrame:
        """What the batch before `batch_id`, or the last committed one, wrote; for tables that each batch writes anew."""
        last = self.committed() if batch_id is None else batch_id - 1
        return self._read(name, [f"{self.path}/{name}/batch_id={last}"] if last >= 0 else [])

    def read(self, name: str) -> DataFrame:
        """The state of a table after the last committed batch."""
        return self.tables[name].merge(self.before(name, self.committed() + 1))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.tables[name].schema
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", folders[0].rpartition("/")[0])
        return reader.parquet(*folders).select(*empty_frame(self.spark, schema).columns)
