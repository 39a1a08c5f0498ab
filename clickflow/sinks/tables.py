"""Parquet result tables keyed by partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_partitions(df: DataFrame, path: str, keys: list[str], rebalance: bool = True) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it touches.

    Rows of other keys already in the table stay, so re-running one task or
    replaying one micro-batch replaces exactly its own earlier output. The
    rows are rebalanced on the keys first, so each table partition is written
    by a few tasks of the advisory size instead of every upstream task writing
    a small file into every partition; adaptive execution splits a key that
    holds too many rows and merges small ones. Data read back from a table
    already laid out by the same keys is written as it is (``rebalance=False``).
    """
    (
        (df.hint("rebalance", *keys) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, key: str, value: int | str) -> None:
    """Replace the one partition ``key=value`` by the rows of ``df``, also when there are none."""
    df.drop(key).write.mode("overwrite").parquet(f"{path}/{key}={value}")


def replace_range(df: DataFrame, path: str, key: str, start: str | None, end: str | None) -> None:
    """Replace all partitions whose date ``key`` lies in a range, those included that get no rows.

    A NULL bound is open; without bounds the partition of NULL dates is replaced as well.
    """
    df.limit(0).write.mode("append").partitionBy(key).parquet(path)
    earlier = df.sparkSession.read.schema(df.schema).parquet(path).select(key)
    for bound, inside in ((start, F.col(key) >= F.lit(start)), (end, F.col(key) <= F.lit(end))):
        earlier = earlier if bound is None else earlier.where(inside)
    left = [row[0] for row in earlier.select(F.col(key).cast("string")).distinct().collect()]  # one for each day of the table
    if left:
        written = {row[0] for row in df.select(F.col(key).cast("string")).distinct().collect()}
        left = [day for day in left if day not in written]
    replace_partitions(df, path, [key])
    for day in left:
        replace_partition(df.limit(0), path, key, day or "__HIVE_DEFAULT_PARTITION__")


def read_result(spark, path: str, schema: str) -> DataFrame:
    """Read a result table with its declared schema (empty when no rows were written)."""
    return spark.read.schema(schema).parquet(path)


def empty_frame(spark, schema: str) -> DataFrame:
    """An empty DataFrame with a flat ``name type, ...`` schema, built without Python-side rows."""
    fields = [field.strip().split(" ", 1) for field in schema.split(",")]
    return spark.range(0, numPartitions=1).selectExpr(
        *[f"CAST(NULL AS {kind}) AS {name}" for name, kind in fields]
    )
