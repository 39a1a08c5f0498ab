"""Influence of people in a network where listing somebody as a friend passes influence on.

A person's score is ``1 - FOLLOWED`` of an equal share plus ``FOLLOWED`` of what those who
list them pass on. People who list nobody pass their score to everyone alike, which only
scales all scores; so they are left out of the steps, and scores are scaled to sum to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.relations import listed_friends, listing_users
from clickflow.runtime import new_work_dir

FOLLOWED = 0.85
#: Steps that run as one job between two written results.
STEPS_PER_JOB = 8
#: Longer lists of friends are split into rows of about this many.
FRIENDS_PER_ROW = 1000


def friend_lists(friends: DataFrame) -> DataFrame:
    """``user_id, share, friend_ids``: what each friend receives of a user's score, with the friends in one row or several."""
    sizes = friends.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    row = F.pmod(F.xxhash64("friend_id"), F.ceil(F.col("size") / FRIENDS_PER_ROW))
    return friends.join(sizes, "user_id").groupBy("user_id", (1 / F.col("size")).alias("share"), row.alias("row")).agg(F.collect_list("friend_id").alias("friend_ids")).drop("row")


def one_step(lists: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Pass scores on once: ``user_id, score`` of everyone on a list. Everybody starts at 1, which people on no list keep."""
    score = F.lit(1.0)
    if scores is not None:
        lists, score = lists.join(scores, "user_id", "left"), F.coalesce("score", F.lit(1.0))
    passed = lists.select((F.col("share") * score).alias("score"), F.explode("friend_ids").alias("user_id"))
    return passed.groupBy("user_id").agg(F.sum("score").alias("score")).selectExpr("user_id", f"1 + {FOLLOWED} * score AS score")


def influence(lines: DataFrame, precision: float = 0.005) -> DataFrame:
    """``user_id, score, listed_by`` of everyone who has a list or is on one.

    Steps go on until no score gained more than ``precision``. All later steps together then
    add less than that part to any score, however large the network is. Every few steps are
    written to the shared work folder, so a lost executor costs those steps only. Lists travel
    as one row for each user, and of a score only itself; what the last step of a job added is
    found beside it.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "influence")
    friend_lists(listed_friends(lines).where("user_id <> friend_id")).write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")

    scores, gain, job = None, None, 0
    while gain is None or gain > precision:
        for _ in range(STEPS_PER_JOB - 1):
            scores = one_step(lists, scores)
        before = scores.withColumnRenamed("score", "before")
        one_step(lists, scores).join(before, "user_id").write.parquet(f"{work}/scores-{job}")
        scores = spark.read.parquet(f"{work}/scores-{job}")
        gain = scores.agg(F.max(F.col("score") - F.col("before"))).first()[0] or 0.0
        scores = scores.drop("before")
        job += 1

    friends = lists.select(F.explode("friend_ids").alias("user_id"))
    listed = friends.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed_by"))
    people = listing_users(lines).union(friends).distinct()
    scored = people.join(scores, "user_id", "left").join(listed, "user_id", "left").select(
        "user_id", F.coalesce("score", F.lit(1.0)).alias("score"), F.coalesce("listed_by", F.lit(0)).alias("listed_by")
    )
    scored.write.parquet(f"{work}/people")
    scored = spark.read.parquet(f"{work}/people")
    total = scored.agg(F.sum("score")).first()[0] or 1.0
    return scored.withColumn("score", F.col("score") / total)
