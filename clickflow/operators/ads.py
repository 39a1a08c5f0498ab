"""Ad clicks: parsing the click log, blacklists, counters and rankings.

A click record is identified by its broker position ``(topic, partition,
offset)``; a record delivered twice is one click. Deduplication is a shuffle on
that identity, which is spread evenly whatever the skew of users or ads; the
counters after it are aggregations with map-side partial counts, so a hot ad
or an abusive user does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import time_keys

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
CLICK_FIELDS = ["epoch_ms", "province_id", "city_id", "user_id", "ad_id"]
_FIELD_PATTERN = r"^-?[0-9]+\z"
# Milliseconds of the years 1 to 9999, the range of dates that every reader can represent.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def distinct_records(log: DataFrame, keep_arrival_time: bool = False) -> DataFrame:
    """One row per broker record; redelivered copies collapse to one.

    Copies of a record are identical rows, so de-duplicating on the record's
    position and value together is a plain hash aggregate on grouping keys,
    with no sort and no per-row buffers. The arrival time is kept only when
    asked for (quarantined records are stored unchanged).
    """
    extra = ["arrival_time"] if keep_arrival_time else []
    return log.select(*RECORD_KEY, *extra, "value").distinct()


def click_struct(fields: Column) -> Column:
    """Parse the fields of a line ``epoch_ms,province_id,city_id,user_id,ad_id`` into a struct, or NULL.

    There must be at least five, the first five integers without spaces, and
    the time must lie in the years 1 to 9999; later fields are ignored.
    """
    parsed = [F.get(fields, i).try_cast("bigint") for i in range(5)]
    valid = F.size(fields) >= 5
    for i in range(5):
        valid = valid & F.get(fields, i).rlike(_FIELD_PATTERN) & parsed[i].isNotNull()
    in_range = parsed[0].between(FIRST_MS, LAST_MS)
    valid = valid & in_range
    ts = F.timestamp_millis(F.when(in_range, parsed[0]))
    return F.when(
        F.coalesce(valid, F.lit(False)),
        F.struct(
            ts.alias("ts"),
            F.to_date(ts).alias("date"),
            *[p.alias(name) for p, name in zip(parsed[1:], CLICK_FIELDS[1:])],
        ),
    )


CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "date", "province_id", "city_id", "user_id", "ad_id"]


def parse_ad_clicks(records: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Typed click rows from distinct records, with the columns to ``keep``; lines that do not parse drop out.

    A generator parses each line once, however many of the columns are used later. It gets the
    fields as a column, as it would split the line again wherever it looks at one of them.
    """
    split = records.select(*keep, F.split("value", ",", -1).alias("fields"))
    return split.select(*keep, F.inline(F.array(click_struct(F.col("fields"))))).where(F.col("ts").isNotNull())


def reject_reason(value: Column) -> Column:
    """Why a click line does not parse, or NULL when it does.

    ``missing`` for NULL or empty text, ``short`` for fewer than five
    comma-separated fields, ``bad_time`` for an integer time outside the years 1
    to 9999 (such as nanoseconds), ``not_integer`` when one of the first five is
    not an integer written without spaces.
    """
    fields = F.split(value, ",", -1)
    integers = F.forall(F.slice(fields, 1, 5), lambda field: field.rlike(_FIELD_PATTERN) & field.try_cast("bigint").isNotNull())
    return (
        F.when(click_struct(fields).isNotNull(), F.lit(None).cast("string"))
        .when(value.isNull() | (value == ""), F.lit("missing"))
        .when(F.size(fields) < 5, F.lit("short"))
        .when(integers, F.lit("bad_time"))
        .otherwise(F.lit("not_integer"))
    )


def rejected_ad_records(records: DataFrame) -> DataFrame:
    """The records ``parse_ad_clicks`` sets aside, unchanged, with a ``reason``."""
    return records.withColumn("reason", reject_reason(F.col("value"))).where(F.col("reason").isNotNull())


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not on the blacklist (an anti join; duplicates are harmless)."""
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti").select(*CLICK_COLUMNS)


def daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day of the click, user and ad."""
    return clicks.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def detect_abusers(daily: DataFrame, threshold: int = 100) -> DataFrame:
    """Distinct users with at least ``threshold`` clicks on one ad on one day."""
    return daily.where(F.col("click_count") >= threshold).select("user_id").distinct()


def city_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day, province, city and ad."""
    return clicks.groupBy("date", "province_id", "city_id", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def province_ad_clicks(city_counts: DataFrame) -> DataFrame:
    """City totals summed to day, province and ad."""
    return city_counts.groupBy("date", "province_id", "ad_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count")
    )


def province_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day, province and ad counted straight from clicks.

    Equal to summing the city totals over cities, with one aggregation and one
    shuffle instead of two.
    """
    return clicks.groupBy("date", "province_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def top_ads_by_province(province_counts: DataFrame, n: int = 3) -> DataFrame:
    """Per province, the ``n`` largest day-and-ad totals, all days competing together.

    Ties go to the earlier date, then the smaller ad id.
    """
    order = Window.partitionBy("province_id").orderBy(
        F.desc("click_count"), F.asc("date"), F.asc("ad_id")
    )
    return (
        province_counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("province_id", "rank", "date", "ad_id", "click_count")
    )


def top_ads_by_province_daily(province_counts: DataFrame, n: int = 3) -> DataFrame:
    """Per day and province, the ``n`` ads with most clicks, ties to the smaller ad id."""
    order = Window.partitionBy("date", "province_id").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (
        province_counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("date", "province_id", "rank", "ad_id", "click_count")
    )


def ad_trend(clicks: DataFrame, size_seconds: int = 3600, slide_seconds: int = 600) -> DataFrame:
    """Clicks per ad in windows of ``size_seconds`` sliding every ``slide_seconds``, aligned to the epoch.

    A window holds the clicks with ``window_start <= ts < window_end``. When
    the size is a whole number of slides, clicks are first counted per ad and
    slide-long bucket (with map-side partial counts), and each bucket's count
    is then added to the windows covering it: the fan-out into overlapping
    windows applies to bucket counts, not to every click.
    """
    if size_seconds % slide_seconds:
        return window_counts(clicks, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    second = F.unix_seconds(F.col("ts"))
    buckets = clicks.groupBy((second - F.pmod(second, F.lit(slide_seconds))).alias("_bucket"), "ad_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    offsets = F.sequence(F.lit(0), F.lit(size_seconds - slide_seconds), F.lit(slide_seconds))
    starts = buckets.select(
        F.explode(F.transform(offsets, lambda offset: F.col("_bucket") - offset)).alias("_start"), "ad_id", "_n"
    )
    return (
        starts.groupBy("_start", "ad_id")
        .agg(F.sum("_n").cast("bigint").alias("click_count"))
        .select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + size_seconds).alias("window_end"),
            "ad_id",
            "click_count",
        )
    )


def window_counts(clicks: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Clicks per ad in Spark's sliding event-time windows (the streaming form, evictable by watermark)."""
    return (
        clicks.groupBy(F.window("ts", size, slide), "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "ad_id",
            "click_count",
        )
    )


def add_time_keys(clicks: DataFrame) -> DataFrame:
    """Hour, day, second, day-key and minute-key grouping columns of each click."""
    keys = time_keys(F.col("ts"))
    return clicks.select("kafka_partition", "kafka_offset", "ts", *[c.alias(n) for n, c in keys.items()])
