"""Streaming jobs run over a folder of tables.

A table stands in for its broker topic: it is read as a file stream, the job
processes everything available (``availableNow``) with its checkpoint under
the shared work folder, and the function returns the job's final output read
back from its sink. Live deployments call the ``clickflow.streaming`` jobs
directly with a broker source and a processing-time trigger.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickflow.runtime import new_work_dir, use_rocksdb_state, use_utc
from clickflow.sources.kafka import line_messages, publish_lines
from clickflow.sources.tables import read_table, stream_table
from clickflow.streaming import ads as stream_ads
from clickflow.streaming import numbers as stream_numbers
from clickflow.streaming import text as stream_text
from clickflow.streaming.blacklist import with_shared_bans
from clickflow.streaming.common import DRAIN_TRIGGER, finish


def _prepare(spark: SparkSession, name: str, out_dir: str | None) -> str:
    use_utc(spark)
    use_rocksdb_state(spark)
    return out_dir or new_work_dir(spark, name)


def read_kafka_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct ad-click record landed once, with its position and text value."""
    out = _prepare(spark, "ad_records", out_dir)
    finish(stream_ads.store_records(stream_table(spark, tables_dir, "ad_log"), out, DRAIN_TRIGGER))
    return spark.read.parquet(f"{out}/records").select(
        "topic", "kafka_partition", "kafka_offset", "arrival_time", "value"
    )


def stream_user_ad_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-batch clicks per day, user and ad, stored keyed by batch; returns them summed over batches."""
    out = _prepare(spark, "user_ad_clicks", out_dir)
    finish(stream_ads.stream_user_ad_clicks(stream_table(spark, tables_dir, "ad_log"), out, DRAIN_TRIGGER))
    return stream_ads.summed_batch_counts(spark, out)


def stream_dynamic_blacklist(spark: SparkSession, tables_dir: str, threshold: int = 100, out_dir: str | None = None,
                             blacklist_dir: str | None = None) -> DataFrame:
    """Stream clicks, drop banned users, count, and ban users reaching ``threshold``; returns the new bans.

    Give the same ``blacklist_dir`` to all ad jobs to make them share their bans.
    """
    out = _prepare(spark, "dynamic_blacklist", out_dir)
    seed = partial(read_table, spark, tables_dir, "ad_blacklist")  # read again before every batch
    finish(stream_ads.stream_dynamic_blacklist(stream_table(spark, tables_dir, "ad_log"), seed, out, threshold, DRAIN_TRIGGER, blacklist_dir))
    return stream_ads.banned_users(spark, out, blacklist_dir)


def stream_dynamic_blacklist_batches(spark: SparkSession, tables_dir: str, threshold: int = 100, out_dir: str | None = None,
                                     blacklist_dir: str | None = None) -> DataFrame:
    """Ban abusive clickers in fixed hourly batches of arrival; returns each new ban with the hour, counted from the epoch, that caused it.

    The backlog is read as one, so its hours count in their order, whatever file they lie in.
    """
    out = _prepare(spark, "hourly_blacklist", out_dir)
    seed = partial(read_table, spark, tables_dir, "ad_blacklist")
    records = stream_table(spark, tables_dir, "ad_log", whole=True)
    finish(stream_ads.stream_dynamic_blacklist(records, seed, out, threshold, DRAIN_TRIGGER, blacklist_dir, hourly=True))
    return stream_ads.banned_users(spark, out, blacklist_dir)


def stream_ad_report_job(spark: SparkSession, tables_dir: str, threshold: int = 100, out_dir: str | None = None,
                         blacklist_dir: str | None = None) -> DataFrame:
    """Ban abusers hour by hour, and build all ad reports from the clicks that remain; returns the totals per day, province, city and ad."""
    out = _prepare(spark, "ad_report", out_dir)
    seed = partial(read_table, spark, tables_dir, "ad_blacklist")
    records = stream_table(spark, tables_dir, "ad_log", whole=True)
    finish(stream_ads.stream_ad_report(records, seed, out, blacklist_dir, threshold, trigger=DRAIN_TRIGGER))
    return stream_ads.city_totals(spark, out)


def stream_city_ad_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None, blacklist_dir: str | None = None) -> DataFrame:
    """Running clicks per event day, province, city and ad without blacklisted users; returns the final totals."""
    out = _prepare(spark, "city_ad_clicks", out_dir)
    blacklist = with_shared_bans(read_table(spark, tables_dir, "ad_blacklist"), blacklist_dir)
    finish(stream_ads.stream_city_ad_clicks(stream_table(spark, tables_dir, "ad_log"), blacklist, out, DRAIN_TRIGGER))
    return stream_ads.city_totals(spark, out)


def stream_top_ads(spark: SparkSession, tables_dir: str, n: int = 3, out_dir: str | None = None, blacklist_dir: str | None = None) -> DataFrame:
    """Re-rank province day-and-ad totals after every batch; returns the final published ranking."""
    out = _prepare(spark, "top_ads", out_dir)
    blacklist = with_shared_bans(read_table(spark, tables_dir, "ad_blacklist"), blacklist_dir)
    finish(stream_ads.stream_top_ads(stream_table(spark, tables_dir, "ad_log"), blacklist, out, n, DRAIN_TRIGGER))
    return stream_ads.published_ranking(spark, out)


def stream_ad_trend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live clicks per ad over sliding one-hour windows with a click-time watermark; returns the latest counts.

    The backlog is one batch, so no click in it is late, whatever the order and number of its files.
    """
    out = _prepare(spark, "ad_trend", out_dir)
    records = stream_table(spark, tables_dir, "ad_log", whole=True)
    finish(stream_ads.stream_ad_trend(records, out, trigger=DRAIN_TRIGGER))
    return stream_ads.trend_windows(spark, out)


def stream_batch_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts within each batch saved as ``(word,count)`` lines per batch; returns them summed."""
    out = _prepare(spark, "batch_word_count", out_dir)
    finish(stream_text.stream_batch_word_count(stream_table(spark, tables_dir, "word_lines"), out, DRAIN_TRIGGER))
    return stream_text.summed_word_counts(spark, out)


def stream_total_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals since the start, re-published after every batch; returns the final totals."""
    out = _prepare(spark, "total_word_count", out_dir)
    finish(stream_text.stream_total_word_count(stream_table(spark, tables_dir, "word_lines"), out, DRAIN_TRIGGER))
    return stream_text.word_totals(spark, out)


def stream_friend_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each friend line's user and friend count saved as ``(user,count)`` lines per batch; returns all rows."""
    out = _prepare(spark, "friend_counts", out_dir)
    finish(stream_text.stream_friend_counts(stream_table(spark, tables_dir, "friend_lines"), out, DRAIN_TRIGGER))
    return stream_text.friend_rows(spark, out)


def running_sum(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The total of the number feed after every trigger; returns the final total and count."""
    out = _prepare(spark, "running_sum", out_dir)
    finish(stream_numbers.running_sum(stream_table(spark, tables_dir, "number_feed"), out, trigger=DRAIN_TRIGGER))
    return stream_numbers.latest_total(spark, out)


def publish_friend_lines(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None, topic: str = "friend-lines") -> DataFrame:
    """Publish the friend-list file, one keyless message per line, and return the messages.

    They are sent to ``topic`` when a broker is given.
    """
    messages = line_messages(read_table(spark, tables_dir, "friend_lines"))
    if bootstrap_servers:
        publish_lines(messages, bootstrap_servers, topic)
    return messages
