"""The blacklist that all ad jobs share.

It is a folder in which every job that bans users has a folder of its own, so jobs never wait for
or overwrite each other. Whoever reads the list gets the bans that all of them have committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sinks.markers import folder_names
from clickflow.streaming.tables import BatchTable, BatchTables

BANS_SCHEMA = "user_id bigint, banned_in_batch bigint"
FIRST_BANS = BatchTable(BANS_SCHEMA, lambda rows: rows.groupBy("user_id").agg(F.min("banned_in_batch").alias("banned_in_batch")))


def bans_of(spark: SparkSession, blacklist_dir: str, job: str) -> BatchTables:
    """The bans of one job."""
    return BatchTables(spark, f"{blacklist_dir}/{job}", {"bans": FIRST_BANS})


def with_shared_bans(listed: DataFrame, blacklist_dir: str | None, but: str | None = None) -> DataFrame:
    """``user_id`` of everyone on the list ``listed`` or banned by a job, save the job ``but``."""
    spark = listed.sparkSession
    jobs = [job for job in (folder_names(spark, blacklist_dir) if blacklist_dir else []) if job != but]
    return reduce(DataFrame.union, (bans_of(spark, blacklist_dir, job).read("bans").select("user_id") for job in jobs), listed.select("user_id"))


def add_bans(users: DataFrame, blacklist_dir: str, job: str) -> DataFrame:
    """Add the users of one run of a batch job to the list, and return them as stored."""
    bans = bans_of(users.sparkSession, blacklist_dir, job)
    run = bans.committed() + 1
    stored = bans.write("bans", users.select("user_id", F.lit(run).cast("bigint").alias("banned_in_batch")), run)
    bans.commit(run)
    return stored.select("user_id")
