"""Which records has a stream seen? Their positions are kept as ranges without gaps.

A topic without gaps needs one range for each of its partitions, however many records it had,
and a record that comes again after days is still known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.kafka import RECORD_KEY
from clickflow.streaming.tables import BatchTable, BatchTables

SEEN_SCHEMA = "topic string, kafka_partition int, first_offset bigint, last_offset bigint"
#: Offsets lie in blocks of so many (as a power of two), so that no task handles all records of a partition.
BLOCK_BITS = 16
PARTITION = ["topic", "kafka_partition"]


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of one partition that overlap or touch become one."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("begins", F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1))
    numbered = marked.withColumn("range", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("range")


SEEN = BatchTable(SEEN_SCHEMA, joined_ranges)


def block(offset: str):
    return F.shiftright(offset, BLOCK_BITS)


def ranges_of(records: DataFrame) -> DataFrame:
    """The ranges of offsets that records cover."""
    offsets = records.select(*PARTITION, "kafka_offset", block("kafka_offset").alias("block")).distinct()
    order = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    runs = offsets.withColumn("run", F.col("kafka_offset") - F.row_number().over(order))
    return joined_ranges(runs.groupBy(*PARTITION, "block", "run").agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")).drop("block", "run"))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct records whose position lies in none of the ranges `seen`."""
    single = records.dropDuplicates(RECORD_KEY).withColumn("block", block("kafka_offset"))
    blocks = single.select(*PARTITION, "block").distinct()
    touched = (block("first_offset") <= F.col("block")) & (block("last_offset") >= F.col("block"))
    known = blocks.join(seen.withColumnsRenamed({"topic": "seen_topic", "kafka_partition": "seen_partition"}), F.col("topic").eqNullSafe(F.col("seen_topic")) & (F.col("kafka_partition") == F.col("seen_partition")) & touched)
    known = known.select("seen_topic", "seen_partition", F.col("block").alias("seen_block"), "first_offset", "last_offset")
    same = F.col("topic").eqNullSafe(F.col("seen_topic")) & (F.col("kafka_partition") == F.col("seen_partition")) & (F.col("block") == F.col("seen_block"))
    return single.join(known, same & F.col("kafka_offset").between(F.col("first_offset"), F.col("last_offset")), "left_anti").drop("block")


def new_records(tables: BatchTables, batch: DataFrame, batch_id: int, persisted: bool = False) -> DataFrame:
    """The batch's records that no earlier batch had, each once; their positions go to the job's table `seen`.

    With `persisted` they are kept until the caller unpersists them, and their positions are taken
    from there, so the batch itself is not read again. A live broker delivers each position once,
    so jobs on one leave this out.
    """
    fresh = unseen(batch, tables.before("seen", batch_id))
    if persisted:
        fresh = fresh.persist()
    tables.write("seen", ranges_of(fresh if persisted else batch), batch_id)
    return fresh
