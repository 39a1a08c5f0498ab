"""Relational store access through Spark's JDBC source and sink.

Connection settings are passed in, never read from a properties file. Large
tables are read in parallel slices of a numeric column; writes are batched
per partition by the JDBC writer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSettings:
    """Where and how to reach a relational store."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict = field(default_factory=dict)

    def as_options(self) -> dict:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.options)
        return opts


def read_jdbc_table(
    spark: SparkSession,
    store: JdbcSettings,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load a whole table; slice it across tasks when a partition column is given.

    Without explicit bounds, the column's minimum and maximum are looked up
    first (one single-row query), so the slices cover every row; rows outside
    the bounds would still be read, by the first and last slice.
    """
    reader = spark.read.format("jdbc").options(**store.as_options()).option("dbtable", table)
    if schema is not None:
        reader = reader.option("customSchema", schema)
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        lower_bound, upper_bound = column_bounds(spark, store, table, partition_column)
    if partition_column is not None and lower_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def append_jdbc(df: DataFrame, store: JdbcSettings, table: str, batch_size: int = 1000) -> None:
    """Append rows to a table of the store, batching inserts per partition."""
    (
        df.write.format("jdbc")
        .options(**store.as_options())
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .mode("append")
        .save()
    )


def column_bounds(spark: SparkSession, store: JdbcSettings, table: str, column: str) -> tuple:
    """The minimum and maximum of a numeric column, read with one aggregate query in the store."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").options(**store.as_options()).option("query", query).load().collect()[0]
    return row["lo"], row["hi"]
