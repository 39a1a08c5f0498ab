"""Streaming ad-click jobs: per-batch counters, the self-updating blacklist, running city totals,
the live province ranking, the sliding-window trend, and all of them as one job.

Every job takes a stream of broker records (``topic, kafka_partition, kafka_offset, arrival_time,
value``) and keeps its progress and result tables under ``out_dir``. Copies of a record are dropped
by its position; jobs on a live broker, which delivers each position once, set ``redelivered=False``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators import ads
from clickflow.streaming.blacklist import bans_of, with_shared_bans
from clickflow.streaming.common import start
from clickflow.streaming.positions import SEEN, new_records
from clickflow.streaming.tables import BatchTable, BatchTables, highest, summed, touched

RECORD_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string"
COUNTS_SCHEMA = "date date, user_id bigint, ad_id bigint, click_count bigint"
CITY_SCHEMA = "date date, province_id bigint, city_id bigint, ad_id bigint, click_count bigint"
PROVINCE_SCHEMA = "date date, province_id bigint, ad_id bigint, click_count bigint"
RANKING_SCHEMA = "province_id bigint, rank int, date date, ad_id bigint, click_count bigint"
TREND_SCHEMA = "window_start timestamp, window_end timestamp, ad_id bigint, click_count bigint"

COUNT_KEY = ["date", "user_id", "ad_id"]
CITY_KEY = ["date", "province_id", "city_id", "ad_id"]
PROVINCE_KEY = ["date", "province_id", "ad_id"]
TREND_KEY = ["window_start", "window_end", "ad_id"]

TABLES = {
    "seen": SEEN,
    "records": BatchTable(RECORD_SCHEMA),
    "quarantine": BatchTable(f"{RECORD_SCHEMA}, reason string"),
    "counts": BatchTable(COUNTS_SCHEMA, summed(*COUNT_KEY), ("date",)),
    "totals": BatchTable(CITY_SCHEMA, summed(*CITY_KEY), ("date",)),
    "provinces": BatchTable(PROVINCE_SCHEMA, summed(*PROVINCE_KEY), ("date",)),
    "ranking": BatchTable(RANKING_SCHEMA),
    "trend": BatchTable(TREND_SCHEMA, summed(*TREND_KEY)),
    "windows": BatchTable(TREND_SCHEMA, highest(*TREND_KEY)),
}
#: The name under which the dynamic blacklist and the joint report add their bans to the shared list.
BANNING_JOB = "ad_stream"


def ad_tables(spark, out_dir: str, *names: str) -> BatchTables:
    return BatchTables(spark, out_dir, {name: TABLES[name] for name in names})


def run_batches(records: DataFrame, tables: BatchTables, work: Callable[[DataFrame, int], None], trigger: dict | None, redelivered: bool):
    """Start a query that does ``work`` on the new records of each micro-batch and then commits its tables."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(tables, batch, batch_id, persisted=True) if redelivered else batch.persist()
        work(fresh, batch_id)
        tables.commit(batch_id)
        fresh.unpersist()

    return start(records.writeStream.foreachBatch(per_batch), f"{tables.path}/checkpoint", trigger)


def store_records(records: DataFrame, out_dir: str, trigger: dict | None = None, redelivered: bool = True):
    """Land each distinct record once in ``<out_dir>/records``."""
    tables = ad_tables(records.sparkSession, out_dir, "seen", "records")
    return run_batches(records, tables, lambda batch, batch_id: tables.write("records", batch, batch_id), trigger, redelivered)


def stream_user_ad_clicks(records: DataFrame, out_dir: str, trigger: dict | None = None, redelivered: bool = True):
    """Clicks per day, user and ad within each micro-batch, stored keyed by batch.

    Bad records go to ``<out_dir>/quarantine``; counts to ``<out_dir>/counts``.
    """
    tables = ad_tables(records.sparkSession, out_dir, "seen", "quarantine", "counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tables.write("quarantine", ads.rejected_ad_records(batch), batch_id)
        tables.write("counts", ads.daily_user_ad_clicks(ads.parse_ad_clicks(batch)), batch_id)

    return run_batches(records, tables, per_batch, trigger, redelivered)


def summed_batch_counts(spark, out_dir: str) -> DataFrame:
    """Per-batch click counters summed over all batches."""
    return ad_tables(spark, out_dir, "counts").read("counts")


# --- banning ------------------------------------------------------------------------

def first_bans(clicks: DataFrame, earlier: DataFrame, threshold: int) -> DataFrame:
    """``user_id, banned_in_batch``: the first ``batch`` by whose end a user's clicks on one ad and day reach the threshold.

    ``earlier`` holds the counts from before these clicks.
    """
    added = clicks.groupBy(*COUNT_KEY, "batch").agg(F.count(F.lit(1)).alias("click_count"))
    so_far = F.sum("click_count").over(Window.partitionBy(*COUNT_KEY).orderBy("batch"))
    before = earlier.groupBy(*COUNT_KEY).agg(F.sum("click_count").alias("before"))
    reached = added.withColumn("so_far", so_far).join(before, COUNT_KEY, "left").where(F.col("so_far") + F.coalesce("before", F.lit(0)) >= threshold)
    return reached.groupBy("user_id").agg(F.min("batch").alias("banned_in_batch"))


def not_banned(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """The clicks up to the batch in which their user was banned."""
    until = bans.select(F.col("user_id").alias("banned_user"), "banned_in_batch")
    return clicks.join(until, (F.col("user_id") == F.col("banned_user")) & (F.col("batch") > F.col("banned_in_batch")), "left_anti")


def accept_clicks(batch: DataFrame, batch_id: int, tables: BatchTables, listed: DataFrame, blacklist_dir: str, threshold: int, number: Column) -> DataFrame:
    """The clean clicks of a micro-batch, after bad records, new bans and the clicks per day, user and ad were stored.

    ``number`` tells the batch that a record belongs to when users are banned: a ban holds from
    the next one on. Several of them can lie in one micro-batch. The list of banned users is read
    anew, with what other jobs have added.
    """
    session = batch.sparkSession
    bans = bans_of(session, blacklist_dir, BANNING_JOB)
    tables.write("quarantine", ads.rejected_ad_records(batch), batch_id)
    clicks = ads.parse_ad_clicks(batch.withColumn("batch", number.cast("bigint")), ("kafka_partition", "kafka_offset", "batch"))
    earlier_bans = bans.before("bans", batch_id)
    open_ = not_banned(clicks.join(with_shared_bans(listed, blacklist_dir, but=BANNING_JOB), "user_id", "left_anti"), earlier_bans).persist()
    earlier = tables.before("counts", batch_id)
    if batch_id:
        earlier = touched(earlier, open_, COUNT_KEY)
    new_bans = first_bans(open_, earlier, threshold).join(earlier_bans, "user_id", "left_anti")
    clean = not_banned(open_, bans.write("bans", new_bans, batch_id)).persist()
    tables.write("counts", ads.daily_user_ad_clicks(clean), batch_id)
    bans.commit(batch_id)
    open_.unpersist()
    return clean


def arrival_hour() -> Column:
    """Whole hours from the epoch to the record's arrival."""
    return F.expr("unix_seconds(arrival_time) div 3600")


def stream_dynamic_blacklist(records: DataFrame, seed_blacklist: DataFrame | Callable[[], DataFrame], out_dir: str, threshold: int = 100,
                             trigger: dict | None = None, blacklist_dir: str | None = None, hourly: bool = False, redelivered: bool = True):
    """Drop banned users' clicks, count the rest, and ban users reaching ``threshold`` on one ad and day.

    Before each micro-batch the blacklist is read again: the seed list (give it as a function
    that reads it, so that users added by hand count too), the bans of earlier batches, and
    those of other jobs in ``blacklist_dir``. New bans are added there; without it, they stay
    under ``out_dir``. They hold from the next micro-batch on, or with ``hourly`` from the next
    hour of arrival, whatever the trigger.

    A batch writes only its own folders and reads only earlier ones and its own, so a replay
    gives the same rows, wherever the first attempt stopped.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seed = seed_blacklist() if callable(seed_blacklist) else seed_blacklist
        number = arrival_hour() if hourly else F.lit(batch_id)
        accept_clicks(batch, batch_id, tables, seed, blacklist_dir or f"{out_dir}/blacklist", threshold, number).unpersist()

    tables = ad_tables(records.sparkSession, out_dir, "seen", "quarantine", "counts")
    return run_batches(records, tables, per_batch, trigger, redelivered)


def blacklist_batch(batch: DataFrame, batch_id: int, seed: DataFrame, out_dir: str, threshold: int) -> None:
    """One micro-batch of ``stream_dynamic_blacklist`` over distinct records, for callers that run their own batches."""
    tables = ad_tables(batch.sparkSession, out_dir, "quarantine", "counts")
    accept_clicks(batch, batch_id, tables, seed, f"{out_dir}/blacklist", threshold, F.lit(batch_id)).unpersist()
    tables.commit(batch_id)


def banned_users(spark, out_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Users the stream banned, with the batch that banned them."""
    return bans_of(spark, blacklist_dir or f"{out_dir}/blacklist", BANNING_JOB).read("bans")


# --- totals, ranking and trend ------------------------------------------------------

def stream_city_ad_clicks(records: DataFrame, blacklist: DataFrame, out_dir: str, trigger: dict | None = None, redelivered: bool = True):
    """Running clicks per event day, province, city and ad, without blacklisted users.

    A click of any age raises its own day. Each batch stores the clicks it adds;
    ``city_totals`` reads the totals.
    """
    tables = ad_tables(records.sparkSession, out_dir, "seen", "totals")
    add = lambda batch, batch_id: tables.write("totals", ads.city_ad_clicks(ads.drop_blacklisted(ads.parse_ad_clicks(batch), blacklist)), batch_id)
    return run_batches(records, tables, add, trigger, redelivered)


def city_totals(spark, out_dir: str) -> DataFrame:
    """The current total of every day, province, city and ad."""
    return ad_tables(spark, out_dir, "totals").read("totals")


def publish_ranking(tables: BatchTables, clicks: DataFrame, batch_id: int, n: int) -> None:
    """Add a batch's clicks to the totals of provinces and rank these anew.

    Totals never fall, so what is not among a province's published top ``n`` can only get there
    by a change: the new ranking is the top of the published rows and the changed totals.
    """
    added = tables.write("provinces", ads.province_clicks(clicks), batch_id)
    earlier = tables.before("provinces", batch_id)
    changed = TABLES["provinces"].merge((touched(earlier, added, PROVINCE_KEY) if batch_id else earlier).union(added))
    published = tables.newest("ranking", batch_id).select(*PROVINCE_KEY, "click_count")
    tables.write("ranking", ads.top_ads_by_province(highest(*PROVINCE_KEY)(published.unionByName(changed)), n), batch_id)


def stream_top_ads(records: DataFrame, blacklist: DataFrame, out_dir: str, n: int = 3, trigger: dict | None = None, redelivered: bool = True):
    """After each batch, re-rank day-and-ad totals per province and publish the top ``n``."""
    tables = ad_tables(records.sparkSession, out_dir, "seen", "provinces", "ranking")
    rank = lambda batch, batch_id: publish_ranking(tables, ads.drop_blacklisted(ads.parse_ad_clicks(batch), blacklist), batch_id, n)
    return run_batches(records, tables, rank, trigger, redelivered)


def published_ranking(spark, out_dir: str) -> DataFrame:
    """The ranking of the latest batch."""
    return ad_tables(spark, out_dir, "ranking").newest("ranking")


def stream_ad_trend(records: DataFrame, out_dir: str, size: str = "1 hour", slide: str = "10 minutes",
                    lateness: str = "10 minutes", trigger: dict | None = None):
    """Live clicks per ad over sliding event-time windows; later clicks than ``lateness`` are dropped.

    Window state is evicted once the click-time watermark passes a window's
    end, so state stays bounded. Each batch stores the windows it changed.
    """
    # One watermark, on click time, bounds both the de-duplication state and the
    # window state; copies of a record share its click time. The stream carries
    # one topic, so the partition and offset identify a record.
    clicks = ads.parse_ad_clicks(records).withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"])
    tables = ad_tables(records.sparkSession, out_dir, "windows")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tables.write("windows", batch, batch_id)
        tables.commit(batch_id)

    writer = ads.window_counts(clicks, size, slide).writeStream.outputMode("update")
    return start(writer.foreachBatch(per_batch), f"{out_dir}/checkpoint", trigger)


def trend_windows(spark, out_dir: str) -> DataFrame:
    """The current count of every window and ad."""
    return ad_tables(spark, out_dir, "windows").read("windows")


# --- all reports from the same clicks --------------------------------------------------

def stream_ad_report(records: DataFrame, seed_blacklist: DataFrame | Callable[[], DataFrame], out_dir: str, blacklist_dir: str | None = None,
                     threshold: int = 100, n: int = 3, trigger: dict | None = None, redelivered: bool = True):
    """Ban abusers, and build the city totals, the ranking of provinces and the trend from the same clean clicks.

    Bans hold from the hour of arrival after the one in which the threshold was reached, and go to
    the shared list in ``blacklist_dir``. All tables of a micro-batch become visible together.
    Records must arrive in the order of their hours, apart from those within one micro-batch.
    """
    tables = ad_tables(records.sparkSession, out_dir, "seen", "quarantine", "counts", "totals", "provinces", "ranking", "trend")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seed = seed_blacklist() if callable(seed_blacklist) else seed_blacklist
        report_batch(batch, batch_id, tables, seed, blacklist_dir or f"{out_dir}/blacklist", threshold, n)

    return run_batches(records, tables, per_batch, trigger, redelivered)


def report_batch(batch: DataFrame, batch_id: int, tables: BatchTables, seed: DataFrame, blacklist_dir: str, threshold: int, n: int) -> None:
    """One micro-batch of ``stream_ad_report`` over distinct records."""
    clean = accept_clicks(batch, batch_id, tables, seed, blacklist_dir, threshold, arrival_hour())
    tables.write("totals", ads.city_ad_clicks(clean), batch_id)
    publish_ranking(tables, clean, batch_id, n)
    tables.write("trend", ads.ad_trend(clean), batch_id)
    clean.unpersist()


def report_trend(spark, out_dir: str) -> DataFrame:
    """The joint report's clicks per ad in sliding windows."""
    return ad_tables(spark, out_dir, "trend").read("trend")
