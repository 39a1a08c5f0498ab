"""What visitors do one after another: ad clicks before payments, steps towards a purchase, what
searches lead to, days on which users come back, and how many users ads reach.

Repeated rows change nothing in any of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import integer_items
from clickflow.functions.times import strict_date, strict_timestamp
from clickflow.operators.categories import explode_categories

#: Events of one user or session are looked at in slices of so many seconds.
SLICE_SECONDS = 3600


def with_latest(events: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` among the events of the same ``keys`` up to an event's own ``second``.

    With a value that begins with the event's time this is an as-of join. Slices of time are
    handled apart, and each only needs the greatest value of those before it, so no task gets all
    events of a very active user.
    """
    sliced = events.withColumns({"slice": F.floor(F.col("second") / SLICE_SECONDS), "value": value})
    so_far = Window.partitionBy(*keys, "slice").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice").agg(F.max("value").alias("greatest"))
    carried = slices.select(*keys, "slice", F.max("greatest").over(before).alias("carried")).where("carried is not null")
    own = sliced.withColumn("own", F.max("value").over(so_far)).join(carried, [*keys, "slice"], "left")
    return own.select(*events.columns, F.coalesce("own", "carried").alias(name))


def credited_payments(clicks: DataFrame, actions: DataFrame, hours: int = 24) -> DataFrame:
    """Per ad: its clicks, the payments credited to it, and the users who made these.

    A payment goes to the paying user's latest ad click within ``hours`` before it; of clicks at
    the same moment, to the one on the smallest ad id. Payments without such a click go to no ad.
    """
    paid = actions.where(F.col("pay_product_ids").isNotNull() & (F.size(integer_items(F.col("pay_product_ids"))) > 0)).distinct()
    payments = paid.select("user_id", F.unix_micros(strict_timestamp(F.col("action_time"))).alias("at"), F.lit(None).cast("bigint").alias("ad_id")).where("at is not null")
    points = clicks.groupBy("user_id", F.unix_micros("ts").alias("at")).agg(F.min("ad_id").alias("ad_id"))
    # Clicks within the second of a payment count up to the payment's own moment, so times stay in microseconds.
    events = points.unionByName(payments).withColumn("second", F.col("at") / 1e6)
    click = F.when(F.col("ad_id").isNotNull(), F.struct("at", "ad_id"))
    found = with_latest(events, ["user_id"], click, "click").where("ad_id is null")
    credited = found.where(F.col("click.at") >= F.col("at") - hours * 3_600_000_000)
    by_user = credited.groupBy(F.col("click.ad_id").alias("ad_id"), "user_id").agg(F.count(F.lit(1)).alias("payments"))
    by_ad = by_user.groupBy("ad_id").agg(F.sum("payments").alias("payment_count"), F.count(F.lit(1)).alias("payer_count"))
    counts = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    none = F.lit(0).cast("bigint")
    return counts.join(by_ad, "ad_id", "left").select("ad_id", "click_count", F.coalesce("payment_count", none).alias("payment_count"), F.coalesce("payer_count", none).alias("payer_count"))


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, then ordered it later, then paid for it later still."""
    timed = actions.withColumn("second", F.unix_seconds(strict_timestamp(F.col("action_time")))).where("second is not null")
    events = explode_categories(timed, ("session_id", "second")).distinct()
    earlier = Window.partitionBy("session_id", "category_id").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    is_kind = lambda kind: F.col("kind") == kind
    clicked = events.withColumn("ordered", is_kind("order") & F.coalesce(F.max(is_kind("click")).over(earlier), F.lit(False)))
    paid = clicked.withColumn("paid", is_kind("pay") & F.coalesce(F.max("ordered").over(earlier), F.lit(False)))
    sessions = paid.groupBy("session_id", "category_id").agg(F.max(is_kind("click")).alias("clicked"), F.max("ordered").alias("ordered"), F.max("paid").alias("paid")).where("clicked")
    counts = sessions.groupBy("category_id").agg(F.count(F.lit(1)).alias("click_sessions"), F.count_if("ordered").alias("order_sessions"), F.count_if("paid").alias("pay_sessions"))
    return counts.select("*", (F.col("order_sessions") / F.col("click_sessions")).alias("order_rate"), (F.col("pay_sessions") / F.col("click_sessions")).alias("pay_rate"))


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per search keyword: searches, how many led to a click, an order or a payment before the session's next search, and the category most of them led to.

    Rows are gathered to one for each session and search time, with the keywords searched for then
    and the categories clicked after it. All counts come from these.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keyword = F.translate(F.trim("search_keyword"), upper, upper.lower())
    has_item = lambda ids: F.coalesce(F.size(integer_items(F.col(ids))) > 0, F.lit(False))
    second = F.unix_seconds(strict_timestamp(F.col("action_time")))
    telling = "search_keyword is not null or click_category_id is not null or order_category_ids is not null or pay_category_ids is not null"
    rows = actions.where("session_id is not null").where(telling).select(
        "session_id", second.alias("second"), F.when(keyword != "", keyword).alias("keyword"), "click_category_id",
        has_item("order_category_ids").alias("ordered"), has_item("pay_category_ids").alias("paid"),
    ).where("second is not null")
    placed = with_latest(rows, ["session_id"], F.when(F.col("keyword").isNotNull(), F.col("second")), "searched_at").where("searched_at is not null")
    outcomes = placed.groupBy("session_id", "searched_at").agg(
        F.collect_set("keyword").alias("keywords"), F.collect_set("click_category_id").alias("category_ids"), F.max("ordered").alias("ordered"), F.max("paid").alias("paid")
    )
    searches = outcomes.select(F.explode("keywords").alias("keyword"), "category_ids", (F.size("category_ids") > 0).alias("clicked"), "ordered", "paid")
    # A search counts once under no category, and once under each that it led to.
    counted_under = F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "category_ids")).alias("category_id")
    counts = searches.select("keyword", counted_under, "clicked", "ordered", "paid").groupBy("keyword", "category_id").agg(
        F.count(F.lit(1)).alias("search_count"), F.count_if("clicked").alias("click_count"), F.count_if("ordered").alias("order_count"), F.count_if("paid").alias("pay_count")
    )
    in_all = [F.max(F.when(F.col("category_id").isNull(), F.col(name))).alias(name) for name in ("search_count", "click_count", "order_count", "pay_count")]
    top = F.max(F.when(F.col("category_id").isNotNull(), F.struct("search_count", F.bitwise_not("category_id").alias("smallest"))))
    return counts.groupBy("keyword").agg(*in_all, F.bitwise_not(top["smallest"]).alias("top_category_id"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Users by the day of their first visit, and how many of them were active on each later day."""
    days = actions.select("user_id", strict_date(F.col("date")).alias("day")).where("day is not null").distinct()
    first = days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max("active_users").over(Window.partitionBy("cohort_date"))  # all of them are active on their first day
    return active.withColumn("cohort_users", cohort).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def ad_reach(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Per ad and day with clicks: users of that day, of the ``days`` days up to it, and those who never clicked the ad before.

    A user counts from a click on until ``days`` days later or the next click, whichever comes
    first. The users of a period are then a running sum of those who start and stop to count.
    """
    seen = clicks.select("ad_id", "user_id", "date").distinct()
    order = Window.partitionBy("ad_id", "user_id").orderBy("date")
    spans = seen.withColumns({"new": F.lag("date").over(order).isNull(), "until": F.least(F.date_add("date", days), F.lead("date").over(order))})
    changes = F.array(
        F.struct("date", F.lit(1).alias("users"), F.lit(1).alias("change"), F.col("new").cast("int").alias("new")),
        F.struct(F.col("until").alias("date"), F.lit(0).alias("users"), F.lit(-1).alias("change"), F.lit(0).alias("new")),
    )
    by_day = spans.select("ad_id", F.inline(changes)).groupBy("ad_id", "date").agg(F.sum("users").alias("day_users"), F.sum("change").alias("change"), F.sum("new").alias("new_users"))
    period = F.sum("change").over(Window.partitionBy("ad_id").orderBy("date"))
    return by_day.withColumn("period_users", period).where("day_users > 0").select("ad_id", "date", "day_users", "period_users", "new_users")
