"""Hand-made cases for the operators, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.text import kv_field, kv_replace_first, split_keep_leading
from clickflow.operators import ads, numbers, products, sessions, text

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id bigint, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id string, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint"
)


def action(session_id=1, click=None, orders=None, pays=None, keyword=None, when="2026-03-05 10:00:00",
           date="2026-03-05", user_id=1, product=None, city=1, page=10):
    return (date, user_id, session_id, page, when, keyword, click, product, orders, None, pays, None, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_step_histogram_buckets_and_shares(spark):
    rows = []
    for sid, steps in enumerate([1, 3, 4, 6, 7, 9, 10, 29, 30, 59, 60, 61]):
        rows += [action(session_id=sid) for _ in range(steps)]
    got = {r.bucket: (r.session_count, r.ratio) for r in sessions.step_histogram(sessions.session_summary(actions_df(spark, rows))).collect()}
    assert got == {b: (2, 0.17) for b in ["1_3", "4_6", "7_9", "10_29", "30_59", "60"]}


def test_histograms_of_nothing_are_zero(spark):
    empty = sessions.session_summary(actions_df(spark, []))
    got = {r.bucket: (r.session_count, r.ratio) for r in sessions.visit_histogram(empty).collect()}
    assert len(got) == 9 and set(got.values()) == {(0, 0.0)}


def test_visit_buckets_are_half_open_and_zero_counts_in_total(spark):
    rows = [
        action(session_id=1, when="2026-03-05 10:00:00"),
        action(session_id=1, when="2026-03-05 10:00:04"),
        action(session_id=2, when="2026-03-05 10:00:00"),
        action(session_id=2, when="bad"),
        action(session_id=3, when="2026-03-05 10:00:00"),
        action(session_id=3, when="2026-03-05 10:30:00"),
    ]
    got = {r.bucket: (r.session_count, r.ratio) for r in sessions.visit_histogram(sessions.session_summary(actions_df(spark, rows))).collect()}
    assert got["4s_7s"] == (1, 0.33)
    assert got["1s_4s"] == (0, 0.0)
    assert got["30m"] == (1, 0.33)


def test_session_summary_fields(spark):
    rows = [
        action(session_id=5, user_id=9, keyword="b", click=3, when="2026-03-05 10:00:10"),
        action(session_id=5, user_id=8, keyword="a", click=3, when="2026-03-05 10:00:00"),
        action(session_id=5, user_id=8, keyword="", click=None, when=None),
        action(session_id=5, user_id=8, keyword="a", click=1, when="2026-02-30 10:00:00"),
    ]
    r = sessions.session_summary(actions_df(spark, rows)).collect()[0]
    assert (r.user_id, r.visit_length, r.step_length) == (8, 10, 4)
    assert r.start_time == dt.datetime(2026, 3, 5, 10, 0, 0)
    assert r.search_keywords == ["a", "b"] and r.click_category_ids == [1, 3]


def test_minutes_round_half_up(spark):
    summary = spark.createDataFrame([(1, 45), (2, 7), (3, 0)], "session_id bigint, visit_length bigint")
    got = {r.session_id: r.visit_minutes for r in sessions.round_measures(summary).collect()}
    assert got == {1: 0.75, 2: 0.12, 3: 0.0}


def test_range_filter_rules(spark):
    users = spark.createDataFrame([(1, 17), (2, None), (3, 30)], "user_id bigint, age int")
    assert sessions.filter_range(users, "age", 20, None).count() == 3
    assert sorted(r.user_id for r in sessions.filter_range(users, "age", 20, 50).collect()) == [3]


def test_any_of_is_exact(spark):
    df = actions_df(spark, [action(session_id=1, keyword="小龙虾,tea"), action(session_id=2, keyword="小龙虾"),
                            action(session_id=3, keyword=" 小龙虾"), action(session_id=4, keyword=None)])
    got = sorted(r.session_id for r in sessions.sessions_with_keyword(df, "小龙虾,皮皮虾").collect())
    assert got == [2]
    assert sessions.sessions_with_keyword(df, "").count() == 4


def test_equal_is_case_and_space_sensitive(spark):
    users = spark.createDataFrame([(1, "male"), (2, "Male"), (3, " female"), (4, None)], "user_id bigint, sex string")
    assert [r.user_id for r in sessions.filter_equal(users, "sex", "male").collect()] == [1]


def test_filter_sessions_keeps_whole_sessions_and_fails_unknown_users(spark):
    users = spark.createDataFrame(
        [(1, "u", "n", 30, "engineer", "x", "male")],
        "user_id bigint, username string, name string, age int, professional string, city string, sex string",
    )
    rows = [
        action(session_id=1, user_id=1, click=2),
        action(session_id=1, user_id=1, click=9),
        action(session_id=2, user_id=1, click=9),
        action(session_id=3, user_id=77, click=2),
        action(session_id=1, user_id=1, click=2, date="2026-04-01"),
    ]
    f = sessions.SessionFilter(start_date="2026-03-01", end_date="2026-03-31", start_age=20, end_age=40,
                               professionals="engineer", category_ids="1,2")
    kept = sessions.filter_sessions(actions_df(spark, rows), users, f)
    assert sorted((r.session_id, r.click_category_id) for r in kept.collect()) == [(1, 2), (1, 9)]
    assert kept.columns == actions_df(spark, []).columns


def test_group_distinct_concat_sorts_as_text_and_skips_null(spark):
    cities = spark.createDataFrame(
        [(11, "a", "x"), (1, "a", "x"), (2, None, "x"), (3, "c", None)],
        "city_id bigint, city_name string, area string",
    )
    got = {r.area: r.cities for r in products.group_distinct_concat(cities).collect()}
    assert got == {"x": "11:a,1:a", None: "3:c"}


def test_distinct_concat_of_repeated_labels(spark):
    labeled = spark.createDataFrame(
        [("华北", 7, "1:beijing"), ("华北", 7, "2:shanghai"), ("华北", 7, "3:shenzheng")] * 2,
        "area string, click_product_id bigint, city_info string",
    )
    r = products.area_product_clicks(labeled).collect()[0]
    assert (r.click_count, r.city_infos) == (6, "1:beijing,2:shanghai,3:shenzheng")


def test_area_tiers(spark):
    cities = spark.createDataFrame([(1, "东北"), (2, None), (3, " 华东"), (4, "华东")], "city_id bigint, area string")
    got = {r.city_id: r.area_level for r in products.area_tiers(cities).collect()}
    assert got == {1: "D级", 2: "E级", 3: "E级", 4: "A级"}


def test_product_status_labels(spark):
    infos = spark.createDataFrame(
        [(1, "a", '{"product_status": 0}'), (2, "b", '{"product_status":1,"shop":"x"}'), (3, "c", "{}"),
         (4, "d", "N/A"), (5, "e", None)],
        "product_id bigint, product_name string, extend_info string",
    )
    got = {r.product_id: r.product_status for r in products.product_status(infos).collect()}
    assert got == {1: "self_operated", 2: "third_party", 3: None, 4: None, 5: None}


def test_valid_product_clicks_markers(spark):
    df = actions_df(spark, [action(product=p) for p in (None, "NULL", "null", "", "N/A", " 42", "-1x", "7")])
    assert sorted(r.click_product_id for r in products.valid_product_clicks(df).collect()) == [7, 42]


LOG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string"


def log_rows(values, start_offset=0):
    t = dt.datetime(2026, 3, 1)
    return [("ad-clicks", 0, start_offset + i, t, v) for i, v in enumerate(values)]


def test_parse_ad_clicks_accepts_only_five_integers(spark):
    values = ["1772323384660,8,1,4,20", "1772323384660,8,1,4,20,extra", "1;8;1;4;20", "1,2,3", None, "",
              "x,8,1,4,20", "1772323384660, 8,1,4,20"]
    log = spark.createDataFrame(log_rows(values), LOG_SCHEMA)
    got = ads.parse_ad_clicks(log).collect()
    assert sorted(r.kafka_offset for r in got) == [0, 1]
    assert got[0].date == dt.date(2026, 3, 1)
    assert ads.rejected_ad_records(log).count() == 6


def test_blacklist_anti_join(spark):
    clicks = spark.createDataFrame(
        [(0, i, dt.datetime(2026, 3, 1), dt.date(2026, 3, 1), 1, 1, i, 1) for i in range(1, 6)],
        "kafka_partition int, kafka_offset bigint, ts timestamp, date date, province_id bigint, city_id bigint, user_id bigint, ad_id bigint",
    )
    blacklist = spark.createDataFrame([(1,), (2,), (3,), (3,), (99,)], "user_id bigint")
    assert sorted(r.user_id for r in ads.drop_blacklisted(clicks, blacklist).collect()) == [4, 5]


def test_abuse_threshold_is_per_day_and_ad(spark):
    rows = [(dt.date(2026, 3, 1), 1, 1, 99), (dt.date(2026, 3, 1), 2, 1, 100),
            (dt.date(2026, 3, 1), 3, 1, 60), (dt.date(2026, 3, 1), 3, 2, 60),
            (dt.date(2026, 3, 1), 4, 1, 60), (dt.date(2026, 3, 2), 4, 1, 60)]
    daily = spark.createDataFrame(rows, "date date, user_id bigint, ad_id bigint, click_count bigint")
    assert [r.user_id for r in ads.detect_abusers(daily, 100).collect()] == [2]


@pytest.mark.parametrize(
    "line,tokens",
    [("a b  ", ["a", "b"]), (" a  b", ["", "a", "", "b"]), ("", [""]), ("   ", []), ("x\ty z", ["x\ty", "z"])],
)
def test_split_keeps_leading_drops_trailing(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(split_keep_leading(F.col("value"), " ").alias("t")).collect()[0].t == tokens


def test_word_count_exact_tokens(spark):
    lines = spark.createDataFrame([("Word word  word",), ("",)], "value string")
    got = {r.word: r["count"] for r in text.count_tokens(lines, " ").collect()}
    assert got == {"Word": 1, "word": 2, "": 2}


def test_friend_counts_lines(spark):
    # Made-up friend lines for the test.
    lines = spark.createDataFrame(
        [("user,friends",), ("3000000001,",), ("3000000002,7 8  9 ",), ("",), ("3000000003,   ",), ("3000000002,7 8  9 ",)],
        "value string",
    )
    got = sorted(tuple(r) for r in text.friend_counts(lines).collect())
    assert got == [(3000000001, 0), (3000000002, 4), (3000000002, 4), (3000000003, 0)]


def test_packed_records(spark):
    df = spark.createDataFrame(
        [(1, "a=|b=1=2|c=1=|d=x|d=y| e=z "), (2, None)], "record_id bigint, value string"
    )
    got = df.select(*[kv_field(F.col("value"), k).alias(k) for k in ["a", "b", "c", "d", " e"]]).collect()
    assert tuple(got[0]) == (None, None, "1", "x", "z ")
    assert tuple(got[1]) == (None,) * 5
    upd = spark.createDataFrame([(1, "a=1|a=2"), (2, "a=|b=2"), (3, "b=2|"), (4, None)], "record_id bigint, value string")
    got = {r.record_id: r.value for r in upd.select("record_id", kv_replace_first(F.col("value"), "a", "0").alias("value")).collect()}
    assert got == {1: "a=0|a=2", 2: "a=0|b=2", 3: "b=2|", 4: None}


def test_running_sum_table_matches_brute_force(spark):
    # Small ranges force several range offsets; copies and NULLs included.
    rows = [(s, dt.datetime(2026, 3, 1), n) for s, n in [(0, 5), (1, None), (2, -3), (2, -3), (5, 7), (9, 1), (10, 2), (31, 4)]]
    feed = spark.createDataFrame(rows, "seq bigint, emitted_at timestamp, number bigint")
    got = {r.seq: r.running_total for r in numbers.running_sum_table(feed, range_width=4).collect()}
    assert got == {0: 5, 1: 5, 2: 2, 5: 9, 9: 10, 10: 12, 31: 16}


def test_sampling_is_repeatable_and_sized(spark):
    df = spark.range(20000).withColumnRenamed("id", "x")
    a = sessions.sample_actions(df, 0.1, False, 5).collect()
    b = sessions.sample_actions(df, 0.1, False, 5).collect()
    assert a == b
    n = len(a)
    assert abs(n - 2000) <= 5 * 2000 ** 0.5 + 5
    assert len({r.x for r in a}) == n
    with_repl = sessions.sample_actions(df, 0.1, True, 5).count()
    assert abs(with_repl - 2000) <= 5 * 2000 ** 0.5 + 5


def test_word_count_file_job_replaces_the_output_folder(spark, scratch):
    from clickflow.plans.batch import word_count_file_job

    source, target = f"{scratch}/in", f"{scratch}/out"
    spark.createDataFrame([("a\tb\t\t",), ("a b",), ("",), ("\t\t",), ("a\tb",)], "value string").coalesce(1).write.text(source)
    spark.createDataFrame([("stale",)], "value string").write.text(target)
    got = {r.word: r["count"] for r in word_count_file_job(spark, source, target).collect()}
    assert got == {"a": 2, "b": 2, "a b": 1, "": 1}
    lines = sorted(r.value for r in spark.read.text(target).collect())
    assert lines == sorted(["a\t2", "b\t2", "a b\t1", "\t1"])


def test_line_messages_are_keyless_and_exact(spark):
    from clickflow.sources.kafka import line_messages

    lines = spark.createDataFrame([("user,friends",), ("",), (" 1,2 ",), (" 1,2 ",)], "value string")
    got = [tuple(r) for r in line_messages(lines).collect()]
    assert sorted(got, key=str) == sorted([(None, "user,friends"), (None, ""), (None, " 1,2 "), (None, " 1,2 ")], key=str)


def test_bucketed_trend_equals_direct_sliding_windows(spark):
    import random

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = [(0, i, base + dt.timedelta(seconds=rng.randint(0, 20000), milliseconds=rng.randint(0, 999)),
             dt.date(2026, 3, 1), 1, 1, 1, rng.choice([1, 2, 3])) for i in range(500)]
    clicks = spark.createDataFrame(
        rows,
        "kafka_partition int, kafka_offset bigint, ts timestamp, date date, province_id bigint, city_id bigint, user_id bigint, ad_id bigint",
    )
    for size, slide in ((3600, 600), (900, 600)):
        got = sorted(tuple(r) for r in ads.ad_trend(clicks, size, slide).collect())
        want = sorted(tuple(r) for r in ads.window_counts(clicks, f"{size} seconds", f"{slide} seconds").collect())
        assert got == want


def test_broker_rows_become_records(spark):
    from clickflow.sources.kafka import record_columns

    raw = spark.createDataFrame(
        [(None, bytearray("1772323384660,8,1,4,20", "utf-8"), "ad-clicks", 3, 17, dt.datetime(2026, 3, 1), 0),
         (None, None, "ad-clicks", 3, 18, dt.datetime(2026, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    got = [tuple(r) for r in record_columns(raw).orderBy("kafka_offset").collect()]
    assert got == [("ad-clicks", 3, 17, dt.datetime(2026, 3, 1), "1772323384660,8,1,4,20"),
                   ("ad-clicks", 3, 18, dt.datetime(2026, 3, 1), None)]
    assert ads.parse_ad_clicks(record_columns(raw)).count() == 1


def test_reload_of_a_range_replaces_its_days_only(spark, scratch):
    from clickflow.plans.batch import load_user_visit_action

    def load(name, rows, **bounds):
        actions_df(spark, rows).write.parquet(f"{scratch}/{name}/user_visit_action.parquet")
        kept = load_user_visit_action(spark, f"{scratch}/{name}", f"{scratch}/out", **bounds)
        return sorted((str(r.date), r.session_id) for r in kept.collect())

    bad = action(session_id=9, date="2026-03-06", when="soon")
    first = [action(session_id=1, date="2026-03-05"), action(session_id=2, date="2026-03-06"), action(session_id=3, date="2026-03-07"), bad, action(date="")]
    assert load("a", first) == [("2026-03-05", 1), ("2026-03-06", 2), ("2026-03-07", 3)]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted((r.date, r.reason) for r in rejected.collect()) == [("", "bad_date"), ("2026-03-06", "bad_time")]
    assert load("b", [action(session_id=4, date="2026-03-05")], start="2026-03-05", end="2026-03-06") == [("2026-03-05", 4)]
    stored = spark.read.parquet(f"{scratch}/out/clean").select("date", "session_id").collect()
    assert sorted((str(r.date), r.session_id) for r in stored) == [("2026-03-05", 4), ("2026-03-07", 3)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["bad_date"]


def test_running_sum_needs_several_levels_for_sparse_numbers(spark):
    feed = [(seq * seq * 7 - 500, seq if seq % 5 else None) for seq in range(60)]
    got = {r.seq: r.running_total for r in numbers.running_sum_table(spark.createDataFrame(feed, "seq bigint, number bigint"), 8).collect()}
    total, want = 0, {}
    for seq, number in feed:
        total += number or 0
        want[seq] = total
    assert got == want


def test_clicks_need_a_known_city_and_counts_a_known_product(spark):
    clicks = spark.createDataFrame([(dt.date(2026, 3, 1), c, 10) for c in (1, 1, 2, None, 9)], "date date, city_id long, click_product_id long")
    cities = spark.createDataFrame([(1, "a", "x"), (2, None, None)], "city_id long, city_name string, area string")
    joined = sorted((r.city_id, r.city_name, r.area) for r in products.join_cities(clicks, cities).where("city_id = 1").collect())
    assert joined == [(1, "a", "x")] * 2
    assert products.join_cities(clicks, cities).count() == 3
    counts = spark.createDataFrame([("x", 10, 3, "1:a"), ("x", 11, 2, "1:a"), (None, 10, 1, "")], "area string, click_product_id long, click_count long, city_infos string")
    goods = spark.createDataFrame([(10, None, None), (12, "p", "{}")], "product_id long, product_name string, extend_info string")
    assert {tuple(r) for r in products.join_products(counts, goods).collect()} == {("x", 10, 3, "1:a", None, None), (None, 10, 1, "", None, None)}


def test_province_totals_add_up_cities_of_one_day_and_ad(spark):
    day = dt.date(2026, 3, 1)
    cities = [(day, 1, 10, 5, 2), (day, 1, 11, 5, 3), (day, 1, 10, 6, 1), (day, 2, 10, 5, 4), (dt.date(2026, 3, 2), 1, 10, 5, 7)]
    totals = ads.province_ad_clicks(spark.createDataFrame(cities, "date date, province_id long, city_id long, ad_id long, click_count long"))
    assert sorted((r.date.day, r.province_id, r.ad_id, r.click_count) for r in totals.collect()) == [(1, 1, 5, 5), (1, 1, 6, 1), (1, 2, 5, 4), (2, 1, 5, 7)]


def test_time_keys_of_a_click(spark):
    click = spark.createDataFrame([(0, 1)], "kafka_partition int, kafka_offset long").withColumn("ts", F.timestamp_millis(F.lit(1772327045999)))
    assert tuple(ads.add_time_keys(click).drop("ts").first()) == (0, 1, "2026-03-01_01", "2026-03-01", "2026-03-01 01:04:05", "20260301", "202603010104")


def test_relative_day_crosses_a_month(spark):
    df = actions_df(spark, [action(session_id=i, date=d) for i, d in enumerate(["2026-02-28", "2026-03-01", "2026-2-28", "2026-03-02"])])
    assert [r.session_id for r in sessions.filter_relative_day(df, "2026-03-01").collect()] == [0]
    assert [r.session_id for r in sessions.filter_relative_day(df, "2026-03-01", 0).collect()] == [1]
