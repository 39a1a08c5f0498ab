"""Streaming running total of an emitted number feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.numbers import total_of
from clickflow.streaming.common import start
from clickflow.streaming.positions import SEEN, new_records
from clickflow.streaming.tables import BatchTable, BatchTables

TABLES = {"seen": SEEN, "totals": BatchTable("total bigint, numbers bigint")}


def running_sum(feed: DataFrame, out_dir: str, trigger: dict | None = None):
    """Emit the total of all numbers seen so far after every trigger.

    Re-emitted copies of a sequence number are dropped, however late they or the first copy
    arrive. Each batch's total is stored under its batch id and builds on that of the one before.
    """
    tables = BatchTables(feed.sparkSession, out_dir, TABLES)
    placed = feed.select(F.lit("numbers").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"), "*")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        added = total_of(new_records(tables, batch, batch_id))
        both = tables.newest("totals", batch_id).union(added.select("total", "numbers"))
        tables.write("totals", both.agg(F.sum("total").cast("bigint").alias("total"), F.coalesce(F.sum("numbers"), F.lit(0)).cast("bigint").alias("numbers")), batch_id)
        tables.commit(batch_id)

    return start(placed.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint", trigger)


def latest_total(spark, out_dir: str) -> DataFrame:
    return BatchTables(spark, out_dir, TABLES).newest("totals")
