"""What follows or accompanies what: pages viewed in a row, products paid for together, friends of friends.

Rows are made distinct first, so repeated actions and lines change nothing. Pairs of pages and
products are counted with partial counts before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import INTEGER_PATTERN, integer_items
from clickflow.functions.times import strict_timestamp

#: Length of the slices that long sessions are ordered in.
SLICE_SECONDS = 6 * 3600
#: Products of one basket whose pairs may be formed in one task.
BASKET_BLOCK = 1000


def page_conversion(actions: DataFrame) -> DataFrame:
    """Moves between two pages, and their share of the first page's views.

    Within a session, actions are ordered by time, then page id; actions on the same page in a
    row are one view. Actions whose time does not parse are left out. Sessions are cut into
    slices of time, whose first and last pages are put together afterwards, so no task has to
    order all actions of a session that never ends.
    """
    ts = strict_timestamp(F.col("action_time")).alias("ts")
    timed = actions.select("session_id", ts, "page_id").where(F.col("ts").isNotNull()).distinct()
    sliced = timed.withColumn("slice", F.floor(F.unix_timestamp("ts") / SLICE_SECONDS)).repartition("session_id", "slice")
    order = Window.partitionBy("session_id", "slice").orderBy("ts", "page_id")
    within = sliced.select(F.lag("page_id").over(order).alias("before"), "page_id").where("before IS NOT NULL")
    step = F.struct("ts", "page_id")
    ends = sliced.groupBy("session_id", "slice").agg(F.min(step)["page_id"].alias("page_id"), F.max(step)["page_id"].alias("last"))
    between = ends.select(F.lag("last").over(Window.partitionBy("session_id").orderBy("slice")).alias("before"), "page_id")

    views = within.union(between).where("before IS NULL OR before <> page_id")
    counts = views.groupBy("before", "page_id").agg(F.count(F.lit(1)).alias("move_count"))
    all_views = counts.groupBy(F.col("page_id").alias("before")).agg(F.sum("move_count").alias("view_count"))
    share = (F.col("move_count") / F.col("view_count")).alias("conversion_rate")
    return counts.join(all_views, "before").select(
        F.col("before").alias("from_page_id"), F.col("page_id").alias("to_page_id"), "move_count", "view_count", share
    )


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """``product_id, other_product_id``, the smaller first, for all products that share a basket.

    The products of a basket above ``BASKET_BLOCK`` are dealt into blocks, and every two blocks
    meet under a key of their own, so its pairs are spread over many tasks.
    """
    sizes = baskets.groupBy("session_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BASKET_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("size") / BASKET_BLOCK), F.lit(1))
    dealt = baskets.join(sizes, "session_id", "left").select(
        "session_id", "product_id", F.pmod(F.xxhash64("product_id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met")
    )
    others = dealt.select("session_id", F.col("product_id").alias("other_product_id"), F.col("met").alias("own"), F.col("own").alias("met"))
    return dealt.join(others, ["session_id", "own", "met"]).where("product_id < other_product_id").select("product_id", "other_product_id")


def bought_together(actions: DataFrame, n: int = 5) -> DataFrame:
    """For each product paid for, the ``n`` other products most often paid for in the same session.

    Ties go to the smaller product id. ``share`` is the part of the product's sessions that
    also hold the other one.
    """
    paid = actions.where(F.col("pay_product_ids").isNotNull())
    baskets = paid.select("session_id", F.explode(integer_items(F.col("pay_product_ids"))).alias("product_id")).distinct()
    counts = basket_pairs(baskets).groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("pair_count"))
    both_ways = counts.select("pair_count", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )))
    order = Window.partitionBy("product_id").orderBy(F.desc("pair_count"), "other_product_id")
    top = both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("basket_count"))
    share = (F.col("pair_count") / F.col("basket_count")).alias("share")
    return top.join(sizes, "product_id").select("product_id", "rank", "other_product_id", "pair_count", "basket_count", share)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def listing_users(lines: DataFrame) -> DataFrame:
    """``user_id`` of every line ``user,friend friend ...`` that names a user, with or without friends."""
    value = F.col("value")
    return lines.where(value.contains(",")).select(_integer(F.substring_index(value, ",", 1)).alias("user_id")).dropna()


def listed_friends(lines: DataFrame) -> DataFrame:
    """Distinct ``user_id, friend_id`` of lines ``user,friend friend ...``; what is no integer is skipped."""
    value = F.col("value")
    friends = F.split(F.expr("substr(value, instr(value, ',') + 1)"), " ")
    pairs = lines.where(value.contains(",")).select(
        _integer(F.substring_index(value, ",", 1)).alias("user_id"), F.explode(F.transform(friends, _integer)).alias("friend_id")
    )
    return pairs.dropna().distinct()


def friend_suggestions(lines: DataFrame, n: int = 10) -> DataFrame:
    """For each user the ``n`` people whom most of their friends list, but they themselves do not.

    Ties go to the smaller user id. Most suggestions come from one friend only, so a hash table of
    counts would hold nearly all of them. They are sorted instead, and each is counted with its equals.
    """
    friends = listed_friends(lines)
    theirs = friends.select(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("suggested_user_id"))
    candidates = friends.join(theirs, "friend_id").where("suggested_user_id <> user_id").select("user_id", "suggested_user_id")
    equal = Window.partitionBy("user_id", "suggested_user_id").orderBy(F.lit(0))
    all_equal = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = candidates.withColumns({"number": F.row_number().over(equal), "common_count": F.count(F.lit(1)).over(all_equal)})
    counts = counted.where(F.col("number") == 1).drop("number")
    known = friends.withColumnRenamed("friend_id", "suggested_user_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("common_count"), "suggested_user_id")
    ranked = counts.join(known, ["user_id", "suggested_user_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "suggested_user_id", "common_count")
