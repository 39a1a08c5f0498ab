"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.runtime import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below `spark.checkpoint.dir` and read it back.

    What reads the result starts from files that all executors share, so a lost executor
    costs no work before this point, and nothing is computed twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_each(docs: DataFrame) -> DataFrame:
    """The documents with one row for each `doc_id`: of several, the one with the greatest text. Rows without an id all stay."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    row = F.struct("text", *(c for c in docs.columns if c != "text"))
    single = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(single)
