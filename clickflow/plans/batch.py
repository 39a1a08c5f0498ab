"""Batch queries over a folder of tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
Parameters default to the values the reports use and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import ads, categories, influence, journeys, numbers, prepare, products, recommendations, relations, sessions, text
from clickflow.runtime import new_work_dir, use_utc
from clickflow.functions.times import strict_date
from clickflow.sinks.tables import replace_range
from clickflow.sources.files import read_text_lines
from clickflow.sources.tables import read_table
from clickflow.streaming.blacklist import add_bans, with_shared_bans


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_visit_action")


# --- visit actions -------------------------------------------------------------


def scan_actions(spark: SparkSession, tables_dir: str, start: str | None = "2026-03-05", end: str | None = "2026-03-20") -> DataFrame:
    """Actions of an inclusive date range with typed date and time."""
    return prepare.scan_actions(_actions(spark, tables_dir), start, end)


def load_user_visit_action(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           start: str | None = None, end: str | None = None) -> DataFrame:
    """Validate and type raw actions into a clean table, with rejects in quarantine.

    Accepted rows go to ``<out_dir>/clean`` partitioned by date and rejected
    rows, unchanged and with a reason, to ``<out_dir>/quarantine``, partitioned
    by ``day``, their date if it is valid. Re-running a date range replaces all
    its days in both. Returns the clean rows of the range, read back.
    """
    raw = _actions(spark, tables_dir)
    if start is not None or end is not None:
        raw = sessions.filter_dates(raw, start, end)
    out_dir = out_dir or new_work_dir(spark, "user_visit_action")
    accepted, rejected = prepare.validate_actions(raw)
    replace_range(accepted, f"{out_dir}/clean", "date", start, end)
    replace_range(rejected.withColumn("day", strict_date(F.col("date"))), f"{out_dir}/quarantine", "day", start, end)
    clean = spark.read.schema(accepted.schema).parquet(f"{out_dir}/clean")
    return sessions.filter_dates(clean.select(*accepted.columns), start, end)


def rejected_visit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw visit actions that fail validation, unchanged, with the reason."""
    _, rejected = prepare.validate_actions(_actions(spark, tables_dir))
    return rejected


def parse_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw date and time text of each action beside its strict parse (NULL when malformed)."""
    return prepare.parse_time_columns(_actions(spark, tables_dir))


def filter_relative_day(spark: SparkSession, tables_dir: str, as_of: str | None = "2026-03-15", days_back: int = 1) -> DataFrame:
    """Actions dated ``days_back`` days before ``as_of`` (today when unset)."""
    return sessions.filter_relative_day(_actions(spark, tables_dir), as_of, days_back)


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty-keyword flag, order list without one stray comma per end, and padded page code per action."""
    return prepare.clean_text_columns(_actions(spark, tables_dir))


def sample_actions(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                   with_replacement: bool = False, seed: int = 17) -> DataFrame:
    """A repeatable random sample of actions: Bernoulli, or Poisson with replacement."""
    return sessions.sample_actions(_actions(spark, tables_dir), fraction, with_replacement, seed)


# --- categories ----------------------------------------------------------------


def explode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category mention: each click and each item of the order and payment lists."""
    return categories.explode_categories(_actions(spark, tables_dir))


def category_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click actions per clicked category."""
    return categories.category_clicks(_actions(spark, tables_dir))


def category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of each category in order lists."""
    return categories.category_orders(_actions(spark, tables_dir))


def category_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of each category in payment lists."""
    return categories.category_payments(_actions(spark, tables_dir))


def all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories clicked, ordered or paid for."""
    return categories.all_categories(_actions(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and payment counts per category, zero where absent."""
    return categories.category_counts(_actions(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` categories leading by clicks, then orders, then payments."""
    return categories.top_categories(categories.category_counts(_actions(spark, tables_dir)), n)


def sampled_category_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Click counts per category estimated from a ``fraction`` sample of actions."""
    return categories.sampled_category_counts(_actions(spark, tables_dir), fraction, seed)


# --- sessions ------------------------------------------------------------------


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: user, start, duration, steps, keywords and clicked categories."""
    return sessions.session_summary(_actions(spark, tables_dir))


def step_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and their share per step-count bucket."""
    return sessions.step_histogram(sessions.session_summary(_actions(spark, tables_dir)))


def visit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and their share per duration bucket."""
    return sessions.visit_histogram(sessions.session_summary(_actions(spark, tables_dir)))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's duration in minutes, rounded half-up to two places."""
    return sessions.round_measures(sessions.session_summary(_actions(spark, tables_dir)))


def filter_range(spark: SparkSession, tables_dir: str, low: int | None = 20, high: int | None = 50) -> DataFrame:
    """Users aged ``low`` to ``high`` (everyone when a bound is unset)."""
    return sessions.filter_range(read_table(spark, tables_dir, "user_info"), "age", low, high)


def filter_equal(spark: SparkSession, tables_dir: str, wanted: str | None = "female") -> DataFrame:
    """Users whose sex equals ``wanted`` exactly (everyone when unset)."""
    return sessions.filter_equal(read_table(spark, tables_dir, "user_info"), "sex", wanted)


def filter_any_of(spark: SparkSession, tables_dir: str, wanted: str | None = "火锅,小龙虾,bubble tea") -> DataFrame:
    """Sessions that searched exactly one of the comma-joined ``wanted`` keywords."""
    return sessions.sessions_with_keyword(_actions(spark, tables_dir), wanted)


DEFAULT_SESSION_FILTER = sessions.SessionFilter(
    start_date="2026-03-05",
    end_date="2026-03-25",
    start_age=20,
    end_age=50,
    professionals="engineer,teacher",
    category_ids="1,2,3,4,5",
)


def filter_sessions(spark: SparkSession, tables_dir: str, selection: sessions.SessionFilter = DEFAULT_SESSION_FILTER) -> DataFrame:
    """The actions a session selection keeps: dates, user conditions, then whole sessions by keyword and category."""
    users = read_table(spark, tables_dir, "user_info")
    return sessions.filter_sessions(_actions(spark, tables_dir), users, selection)


# --- regional products ---------------------------------------------------------


def _clicks_with_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = read_table(spark, tables_dir, "city_info")
    return products.join_cities(products.valid_product_clicks(_actions(spark, tables_dir)), cities)


def valid_product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, city and product of actions whose clicked product id is an integer."""
    return products.valid_product_clicks(_actions(spark, tables_dir))


def join_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid product clicks with city name and area; unknown cities drop out."""
    return _clicks_with_cities(spark, tables_dir)


def label_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid product clicks joined to cities, with an ``id:name`` city label."""
    return products.label_cities(_clicks_with_cities(spark, tables_dir))


def group_distinct_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the sorted distinct ``id:name`` labels of its cities."""
    return products.group_distinct_concat(read_table(spark, tables_dir, "city_info"))


def area_product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per area and product with the distinct city labels."""
    return products.area_product_clicks(products.label_cities(_clicks_with_cities(spark, tables_dir)))


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area product counts with product name and details; unknown products drop out."""
    counts = products.area_product_clicks(products.label_cities(_clicks_with_cities(spark, tables_dir)))
    return products.join_products(counts, read_table(spark, tables_dir, "product_info"))


def product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product labelled self-operated or third-party from its JSON flag."""
    return products.product_status(read_table(spark, tables_dir, "product_info"))


def area_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's area with its tier label."""
    return products.area_tiers(read_table(spark, tables_dir, "city_info"))


def top_products_by_area(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked products per area with tier, cities, name and status."""
    return products.area_product_report(
        _actions(spark, tables_dir),
        read_table(spark, tables_dir, "city_info"),
        read_table(spark, tables_dir, "product_info"),
        n,
    )


# --- ad clicks -----------------------------------------------------------------


def _ad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ads.distinct_records(read_table(spark, tables_dir, "ad_log"))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.parse_ad_clicks(_ad_records(spark, tables_dir))


def _clean_clicks(spark: SparkSession, tables_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Clicks of users who are neither listed nor banned by a job that shares the list in ``blacklist_dir``."""
    banned = with_shared_bans(read_table(spark, tables_dir, "ad_blacklist"), blacklist_dir)
    return ads.drop_blacklisted(_clicks(spark, tables_dir), banned)


def parse_ad_clicks(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed clicks of the distinct ad-log records.

    Records that do not parse are written unchanged, with a reason, to
    ``quarantine_path`` (a new folder under the shared work folder by default),
    which must not exist yet, so nothing that lies there is lost.
    """
    quarantine_path = quarantine_path or new_work_dir(spark, "ad_click_quarantine")
    rejected_ad_clicks(spark, tables_dir).write.parquet(quarantine_path)
    return ads.parse_ad_clicks(_ad_records(spark, tables_dir))


def rejected_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ad-log records that do not parse into clicks, unchanged, with the reason."""
    use_utc(spark)
    records = ads.distinct_records(read_table(spark, tables_dir, "ad_log"), keep_arrival_time=True)
    return ads.rejected_ad_records(records)


def drop_blacklisted(spark: SparkSession, tables_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Parsed clicks of users not on the blacklist."""
    return _clean_clicks(spark, tables_dir, blacklist_dir)


def daily_user_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per UTC day, user and ad (blacklist not applied)."""
    return ads.daily_user_ad_clicks(_clicks(spark, tables_dir))


def detect_abusers(spark: SparkSession, tables_dir: str, threshold: int = 100, blacklist_dir: str | None = None) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad on one day.

    They are added to the blacklist that ad jobs share in ``blacklist_dir`` (a new folder under
    the shared work folder by default), and returned as this run wrote them.
    """
    abusers = ads.detect_abusers(ads.daily_user_ad_clicks(_clicks(spark, tables_dir)), threshold)
    return add_bans(abusers, blacklist_dir or new_work_dir(spark, "ad_blacklist"), "detect_abusers")


def city_ad_clicks(spark: SparkSession, tables_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Clicks per day, province, city and ad without blacklisted users."""
    return ads.city_ad_clicks(_clean_clicks(spark, tables_dir, blacklist_dir))


def province_ad_clicks(spark: SparkSession, tables_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Clicks per day, province and ad without blacklisted users (city totals summed over cities)."""
    return ads.province_ad_clicks(ads.city_ad_clicks(_clean_clicks(spark, tables_dir, blacklist_dir)))


def top_ads_by_province(spark: SparkSession, tables_dir: str, n: int = 3, blacklist_dir: str | None = None) -> DataFrame:
    """Per province, the ``n`` largest day-and-ad totals, all days competing together."""
    return ads.top_ads_by_province(ads.province_clicks(_clean_clicks(spark, tables_dir, blacklist_dir)), n)


def top_ads_by_province_daily(spark: SparkSession, tables_dir: str, n: int = 3, blacklist_dir: str | None = None) -> DataFrame:
    """Per day and province, the ``n`` ads with most clicks."""
    return ads.top_ads_by_province_daily(ads.province_clicks(_clean_clicks(spark, tables_dir, blacklist_dir)), n)


def ad_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad in one-hour windows sliding every ten minutes over click time."""
    return ads.ad_trend(_clicks(spark, tables_dir))


def add_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day, second, day-key and minute-key grouping columns of each click."""
    return ads.add_time_keys(_clicks(spark, tables_dir))


# --- text ------------------------------------------------------------------------


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of each distinct text record, with its position."""
    return text.tokenize(text.distinct_lines(read_table(spark, tables_dir, "word_lines")))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over distinct text records."""
    return text.word_count(text.distinct_lines(read_table(spark, tables_dir, "word_lines")))


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each friend-list line's user and number of listed friends."""
    return text.friend_counts(read_table(spark, tables_dir, "friend_lines"))


# --- tasks, packed records, numbers --------------------------------------------


def task_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's JSON parameters as typed filter columns, with a validity flag."""
    return prepare.task_parameters(read_table(spark, tables_dir, "task"))


def add_time_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's creation-versus-finish comparison and span in seconds."""
    use_utc(spark)
    return prepare.add_time_spans(read_table(spark, tables_dir, "task"))


def unpack_kv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed ``key=value`` session summaries as one column per key."""
    return prepare.unpack_kv_records(read_table(spark, tables_dir, "session_digest"))


def update_kv_records(spark: SparkSession, tables_dir: str, key: str = "visitLength", value: str = "0") -> DataFrame:
    """Packed session summaries with the first ``key`` entry rewritten to ``value``."""
    return prepare.update_kv_records(read_table(spark, tables_dir, "session_digest"), key, value)


def running_sum_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct sequence number, the running total of the number feed."""
    return numbers.running_sum_table(read_table(spark, tables_dir, "number_feed"))


CITY_COLUMNS = "city_id bigint, city_name string, area string"


def read_city_table(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """The whole city dimension with declared types.

    With ``store`` (``clickflow.sources.jdbc.JdbcSettings``) the table is read
    from the relational store with those types; otherwise from its Parquet copy
    in ``tables_dir``.
    """
    if store is not None:
        from clickflow.sources.jdbc import read_jdbc_table

        cities = read_jdbc_table(spark, store, "city_info", schema=CITY_COLUMNS)
    else:
        cities = read_table(spark, tables_dir, "city_info")
    return cities.select(
        F.col("city_id").cast("bigint"), F.col("city_name").cast("string"), F.col("area").cast("string")
    )


def word_count_file_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count tab-separated tokens of a text file into ``word<TAB>count`` lines.

    The input is read as plain text lines. The output folder is replaced: the
    overwrite removes what was there, then the lines are written. Returns the
    counts read back from the written lines.
    """
    counts = text.count_tokens(read_text_lines(spark, input_path), "\t")
    text.format_tsv(counts, "word", "count").write.mode("overwrite").text(output_path)
    written = spark.read.text(output_path)
    fields = F.split(F.col("value"), "\t", -1)
    return written.select(fields[0].alias("word"), fields[1].cast("bigint").alias("count"))


# --- what goes together ---------------------------------------------------------


def page_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors went straight from one page to another, and in what share of its views."""
    return relations.page_conversion(_actions(spark, tables_dir))


def bought_together_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` products most often paid for in the same sessions as each product."""
    return relations.bought_together(_actions(spark, tables_dir), n)


def friend_suggestions_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` people whom most of a user's listed friends list, but the user does not."""
    return relations.friend_suggestions(read_table(spark, tables_dir, "friend_lines"), n)


def influential_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everybody's influence by who lists them as a friend; people with influence pass on more."""
    return influence.influence(read_table(spark, tables_dir, "friend_lines"))


def product_recommendations_job(spark: SparkSession, tables_dir: str, until: str = "2026-03-24", n: int = 10) -> DataFrame:
    """``n`` products that each user has not paid for yet, learned from all actions before ``until``."""
    return recommendations.recommend_products(_actions(spark, tables_dir), until, n)


# --- what visitors do one after another ---------------------------------------------


def ad_payment_attribution_job(spark: SparkSession, tables_dir: str, hours: int = 24, blacklist_dir: str | None = None) -> DataFrame:
    """Which ads lead to payments: each goes to the paying user's latest ad click within ``hours`` before it."""
    return journeys.credited_payments(_clean_clicks(spark, tables_dir, blacklist_dir), _actions(spark, tables_dir), hours)


def ad_reach_job(spark: SparkSession, tables_dir: str, days: int = 7, blacklist_dir: str | None = None) -> DataFrame:
    """How many users each ad reached on a day, over the ``days`` days up to it, and for the first time."""
    return journeys.ad_reach(_clean_clicks(spark, tables_dir, blacklist_dir), days)


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many sessions visitors clicked a category, then ordered it, then paid for it."""
    return journeys.purchase_funnel(_actions(spark, tables_dir))


def search_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What searches for each keyword led to before the visitor's next search."""
    return journeys.search_outcomes(_actions(spark, tables_dir))


def user_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the users who first came on a day came back on each later one."""
    return journeys.user_retention(_actions(spark, tables_dir))


def category_click_samples(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """``k`` random click actions from every category."""
    return categories.category_click_samples(_actions(spark, tables_dir), k, seed)
