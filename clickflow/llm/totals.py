"""Running totals over groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written


def running_totals(rows: DataFrame, keys: list[str], order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add a column for each of `values`: its sum over the rows ahead of a row in its group, 0 for the first.

    With the value 1 that is the row's number in the group. Groups share `keys` (nulls are a
    group of their own) and are ordered by `order`, nulls first; rows equal in both may change
    places. Values may not be null. Rows are cut into slices of about equal size along the order,
    so no task holds a large group; a slice then only needs the sums of those before it.
    """
    own = {name: f"own_{name}" for name in values}
    cut = rows.withColumns({own[name]: value for name, value in values.items()}).repartitionByRange(*keys, *order)
    sliced = written(cut.withColumn("slice", F.spark_partition_id()), "slices")
    ahead = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = sliced.withColumns({name: F.sum(column).over(ahead) for name, column in own.items()})
    sums = sliced.groupBy(*(F.col(key).alias(f"of_{key}") for key in [*keys, "slice"])).agg(*(F.sum(column).alias(column) for column in own.values()))
    before = Window.partitionBy(*(f"of_{key}" for key in keys)).orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.withColumns({f"earlier_{name}": F.sum(column).over(before) for name, column in own.items()}).drop(*own.values())
    earlier = earlier.where(F.col(f"earlier_{next(iter(values))}").isNotNull())  # one row a slice at most: only its first group began before it
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in [*keys, "slice"]))
    total = lambda name: (F.coalesce(name, F.lit(0)) + F.coalesce(f"earlier_{name}", F.lit(0))).alias(name)
    return inside.join(F.broadcast(earlier), same, "left").select(*rows.columns, *map(total, values))
