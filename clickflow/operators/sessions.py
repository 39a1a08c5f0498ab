"""Visit sessions: summaries, length histograms and the filters that select them.

A session is every action sharing a ``session_id``; there is no inactivity
rule. Summaries are one aggregation keyed by session, with partial aggregation
before the shuffle, so a very long session (a crawler) costs no more than its
rows. Histograms then reduce the session rows with one global aggregate whose
partial results are a handful of counters per partition.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.labels import minutes_half_up, share_half_up
from clickflow.functions.times import strict_date, strict_timestamp

# Step-count buckets, both ends inclusive; None means open-ended.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_29", 10, 29),
    ("30_59", 30, 59),
    ("60", 60, None),
]

# Duration buckets in seconds, lower bound inclusive, upper exclusive.
VISIT_BUCKETS = [
    ("1s_4s", 1, 4),
    ("4s_7s", 4, 7),
    ("7s_10s", 7, 10),
    ("10s_30s", 10, 30),
    ("30s_60s", 30, 60),
    ("1m_3m", 60, 180),
    ("3m_10m", 180, 600),
    ("10m_30m", 600, 1800),
    ("30m", 1800, None),
]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, start, duration, steps, keywords and categories.

    ``start_time`` is the earliest action time that parses strictly,
    ``visit_length`` the latest minus the earliest in whole seconds (0 with
    fewer than two parsed times), ``step_length`` the row count with repeats.
    Keywords and categories are distinct and sorted.
    """
    keyword = F.col("search_keyword")
    ts = F.col("_ts")
    summary = actions.withColumn("_ts", strict_timestamp(F.col("action_time"))).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min(ts).alias("start_time"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set(F.when(keyword != "", keyword))).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )
    visit_length = F.coalesce(
        F.unix_seconds(F.col("_last")) - F.unix_seconds(F.col("start_time")), F.lit(0)
    ).cast("bigint")
    return summary.select(
        "session_id",
        "user_id",
        "start_time",
        visit_length.alias("visit_length"),
        "step_length",
        "search_keywords",
        "click_category_ids",
    )


def _in_bucket(value: Column, low: int, high: int | None, inclusive_high: bool) -> Column:
    cond = value >= low
    if high is not None:
        cond = cond & ((value <= high) if inclusive_high else (value < high))
    return cond


def bucket_histograms(sessions: DataFrame, kinds: dict[str, tuple]) -> DataFrame:
    """Sessions and their share per ``kind`` and ``bucket``; every bucket present, zero when empty.

    ``kinds`` gives a column, its buckets and whether their upper bounds are inclusive. All are
    counted in one pass. The share's denominator is all sessions, including those in no bucket.
    """
    counters, rows = [F.count(F.lit(1)).alias("_total")], []
    for kind, (column, buckets, inclusive_high) in kinds.items():
        for i, (label, low, high) in enumerate(buckets):
            counters.append(F.count_if(_in_bucket(F.col(column), low, high, inclusive_high)).alias(f"_{kind}{i}"))
            rows.append(F.struct(F.lit(kind).alias("kind"), F.lit(label).alias("bucket"), F.col(f"_{kind}{i}").alias("session_count"), F.col("_total").alias("total")))
    ratio = share_half_up(F.col("session_count"), F.col("total")).alias("ratio")
    return sessions.agg(*counters).select(F.inline(F.array(*rows))).select("kind", "bucket", "session_count", ratio)


STEPS = {"step": ("step_length", STEP_BUCKETS, True)}
VISITS = {"visit": ("visit_length", VISIT_BUCKETS, False)}


def step_histogram(summary: DataFrame) -> DataFrame:
    """Sessions per step-count bucket (inclusive bounds) with their share."""
    return bucket_histograms(summary, STEPS).drop("kind")


def visit_histogram(summary: DataFrame) -> DataFrame:
    """Sessions per duration bucket (half-open bounds) with their share."""
    return bucket_histograms(summary, VISITS).drop("kind")


def length_histograms(summary: DataFrame) -> DataFrame:
    """Both histograms, told apart by ``kind``, from one pass over the sessions."""
    return bucket_histograms(summary, STEPS | VISITS)


def round_measures(summary: DataFrame) -> DataFrame:
    """Each session's duration in minutes, rounded half-up to two places."""
    return summary.select(
        "session_id", "visit_length", minutes_half_up(F.col("visit_length")).alias("visit_minutes")
    )


def _is_set(value) -> bool:
    return value is not None and value != ""


def filter_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose ``column`` lies in ``[low, high]``; all rows when a bound is unset.

    With both bounds set a NULL value fails.
    """
    if not (_is_set(low) and _is_set(high)):
        return df
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def filter_equal(df: DataFrame, column: str, wanted: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``wanted`` exactly; all rows when unset or empty."""
    if not _is_set(wanted):
        return df
    return df.where(F.col(column) == F.lit(wanted))


def filter_any_of(df: DataFrame, column: str, wanted: str | None) -> DataFrame:
    """Rows whose ``column`` equals one item of the comma-joined ``wanted`` exactly.

    Items are not trimmed. All rows pass when ``wanted`` is unset or empty.
    """
    if not _is_set(wanted):
        return df
    return df.where(F.col(column).isin(wanted.split(",")))


def sessions_with_keyword(actions: DataFrame, wanted: str | None) -> DataFrame:
    """Distinct sessions that searched for any wanted keyword (all when unset)."""
    return filter_any_of(actions, "search_keyword", wanted).select("session_id").distinct()


@dataclass(frozen=True)
class SessionFilter:
    """A task's selection of visit actions; unset fields select everything."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None

    def has_user_filter(self) -> bool:
        ages = _is_set(self.start_age) and _is_set(self.end_age)
        return ages or any(_is_set(v) for v in (self.professionals, self.cities, self.sex))

    def category_list(self) -> list[int]:
        out = []
        for item in (self.category_ids or "").split(","):
            item = item.strip(" ")
            if re.fullmatch(r"[+-]?[0-9]+", item) and -(1 << 63) <= int(item) < 1 << 63:
                out.append(int(item))
        return out


def filter_dates(actions: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Actions whose ``date`` lies in ``[start, end]``; a NULL bound is open.

    The text comparison reaches the Parquet scan (and prunes date partitions);
    the strict parse then rejects text that merely sorts into range, so a date
    that does not parse never passes a set bound.
    """
    date_text, day = F.col("date"), strict_date(F.col("date"))
    has_start, has_end = _is_set(start), _is_set(end)
    if has_start:
        actions = actions.where(date_text >= F.lit(str(start)))
    if has_end:
        actions = actions.where(date_text <= F.lit(str(end)))
    if has_start and has_end:
        actions = actions.where(day.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    elif has_start:
        actions = actions.where(day >= F.lit(str(start)).cast("date"))
    elif has_end:
        actions = actions.where(day <= F.lit(str(end)).cast("date"))
    return actions


def qualifying_users(users: DataFrame, f: SessionFilter) -> DataFrame:
    """User ids passing the filter's age, profession, city and sex conditions."""
    kept = filter_range(users, "age", f.start_age, f.end_age)
    kept = filter_any_of(kept, "professional", f.professionals)
    kept = filter_any_of(kept, "city", f.cities)
    kept = filter_equal(kept, "sex", f.sex)
    return kept.select("user_id")


def select_rows(actions: DataFrame, users: DataFrame, f: SessionFilter) -> DataFrame:
    """Actions inside the filter's dates whose user passes its user conditions.

    Rows outside the dates drop first; then rows whose user fails a set user
    filter (an unknown user fails every set one). The qualifying users are a
    filtered dimension, joined as a semi join.
    """
    columns = actions.columns
    kept = filter_dates(actions, f.start_date, f.end_date)
    if f.has_user_filter():
        kept = kept.join(qualifying_users(users, f), "user_id", "left_semi").select(*columns)
    return kept


def session_condition_flags(f: SessionFilter) -> tuple[Column, Column]:
    """Per-row (keyword hit, category hit); each is true on every row when its filter is unset.

    A session is selected when some selected row has each hit.
    """
    keyword_hit = F.lit(True)
    if _is_set(f.keywords):
        keyword_hit = F.coalesce(F.col("search_keyword").isin(f.keywords.split(",")), F.lit(False))
    category_hit = F.lit(True)
    if _is_set(f.category_ids):
        category_hit = F.coalesce(F.col("click_category_id").isin(f.category_list()), F.lit(False))
    return keyword_hit, category_hit


def filter_sessions(actions: DataFrame, users: DataFrame, f: SessionFilter) -> DataFrame:
    """The visit actions a task selects, unchanged.

    Sessions are kept whole only if some selected row searched a wanted
    keyword and some clicked a wanted category, each when set. Session
    selection is an aggregate keyed by session followed by a semi join, so no
    session is gathered into one task.
    """
    columns = actions.columns
    kept = select_rows(actions, users, f)
    if not (_is_set(f.keywords) or _is_set(f.category_ids)):
        return kept
    keyword_hit, category_hit = session_condition_flags(f)
    sessions = (
        kept.groupBy("session_id")
        .agg(F.max(keyword_hit).alias("_kw"), F.max(category_hit).alias("_cat"))
        .where(F.col("_kw") & F.col("_cat"))
        .select("session_id")
    )
    return kept.join(sessions, "session_id", "left_semi").select(*columns)


def selected_session_lengths(rows: DataFrame, keyword_hit: Column, category_hit: Column) -> DataFrame:
    """``session_id, step_length, visit_length`` of the sessions whose rows meet both conditions.

    One aggregation keyed by session computes the lengths and the session-wide
    conditions together, so selecting sessions needs no second pass.
    """
    ts = F.col("_ts")
    per_session = rows.withColumn("_ts", strict_timestamp(F.col("action_time"))).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("step_length"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max(keyword_hit).alias("_kw"),
        F.max(category_hit).alias("_cat"),
    )
    visit_length = F.coalesce(F.unix_seconds(F.col("_last")) - F.unix_seconds(F.col("_first")), F.lit(0))
    return per_session.where(F.col("_kw") & F.col("_cat")).select(
        "session_id", "step_length", visit_length.cast("bigint").alias("visit_length")
    )


def sample_actions(actions: DataFrame, fraction: float = 0.1, with_replacement: bool = False, seed: int = 17) -> DataFrame:
    """A repeatable random sample: Bernoulli without replacement, Poisson with it."""
    kept = actions.withColumn("_draw", row_draw(actions, seed))
    if not with_replacement:
        return kept.where(F.col("_draw") < fraction).drop("_draw")
    # A row is taken k times when its draw passes the first k sums of the Poisson distribution.
    sums, term, k = [math.exp(-fraction)], math.exp(-fraction), 0
    while sums[-1] < 1 - 1e-12 and k < 1000:
        k += 1
        term *= fraction / k
        sums.append(sums[-1] + term)
    times = F.size(F.filter(F.array(*map(F.lit, sums)), lambda bound: F.col("_draw") >= bound))
    return kept.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_draw", "_copy")


def row_draw(df: DataFrame, seed: int):
    """A random number in [0, 1) for each row.

    In a table read from files it depends on the row's file, with the folders of its
    partition, and place in it, so it stays the same however the files are split among
    tasks and wherever the table lies. Other rows have
    no place of their own; their numbers follow their order in each partition.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return F.rand(seed)
    file = F.regexp_extract(F.col("_metadata.file_path"), r"((?:[^/]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(file, F.col("_metadata.row_index"), F.lit(seed))
    return F.pmod(place, F.lit(1 << 53)) / float(1 << 53)


def filter_relative_day(actions: DataFrame, as_of: str | None = None, days_back: int = 1) -> DataFrame:
    """Actions whose date text is ``as_of - days_back`` (today when ``as_of`` is unset)."""
    base = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    target = F.date_format(F.date_sub(base, days_back), "yyyy-MM-dd")
    return actions.where(F.col("date") == target)
