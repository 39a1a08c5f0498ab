"""Running totals over an ordered number feed, computed without a global sort.

A cumulative sum over the whole table is a window with no partition, which
Spark runs in a single task. Here the feed is cut into fixed ranges of
sequence numbers instead. Each range gets its own window (bounded by the range
width, since a sequence number occurs once after de-duplication), and adds the
total of all earlier ranges. Ranges are summed up in the same way, level by
level, so no window grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 16


def distinct_numbers(feed: DataFrame) -> DataFrame:
    """One row per emitted sequence number; re-emitted copies (identical rows) collapse."""
    return feed.select("seq", "number").distinct()


def with_earlier(totals: DataFrame, width: int, span: int) -> DataFrame:
    """Add ``earlier``, the sum of ``value`` over all smaller ``place``; places lie within ``span`` of each other."""
    group = F.floor(F.col("place") / width) if span > width else F.lit(0).cast("bigint")
    grouped = totals.withColumn("group", group)
    before = Window.partitionBy("group").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    own = grouped.withColumn("earlier", F.coalesce(F.sum("value").over(before), F.lit(0)))
    if span <= width:
        return own.drop("group")
    sums = grouped.groupBy(F.col("group").alias("place")).agg(F.sum("value").alias("value"))
    above = with_earlier(sums, width, span // width + 2).select(F.col("place").alias("group"), F.col("earlier").alias("above"))
    return own.join(above, "group").withColumn("earlier", F.col("earlier") + F.col("above")).drop("group", "above")


def running_sum_table(feed: DataFrame, range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """``seq, number, running_total``: the sum of numbers up to each seq (NULL as 0)."""
    first, last = feed.agg(F.min("seq"), F.max("seq")).first()
    numbers = distinct_numbers(feed).withColumn("value", F.coalesce("number", F.lit(0))).withColumnRenamed("seq", "place")
    summed = with_earlier(numbers, range_width, (last or 0) - (first or 0) + 1)
    return summed.select(F.col("place").alias("seq"), "number", (F.col("earlier") + F.col("value")).cast("bigint").alias("running_total"))


def total_of(numbers: DataFrame) -> DataFrame:
    """One row: ``total`` of non-NULL numbers and how many there are."""
    return numbers.agg(
        F.coalesce(F.sum("number"), F.lit(0)).cast("bigint").alias("total"),
        F.count("number").cast("bigint").alias("numbers"),
    )
