"""Payments after ad clicks, tasks met by day blocks, samples, reach and rankings, on cases written by hand or compared one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import ads, journeys, products, sessions
from clickflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def actions(spark, rows):
    """Visit actions with the given columns; the rest is NULL. All rows are made up for the tests."""
    names = [field.split()[0] for field in SCHEMAS["user_visit_action"].split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], SCHEMAS["user_visit_action"])


def text(moment):
    return moment.strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("slice_seconds", [3600, 7])
def test_payments_go_to_the_latest_click_within_a_day(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(journeys, "SLICE_SECONDS", slice_seconds)
    rng = random.Random(5)
    user = lambda: 1 if rng.random() < 0.5 else rng.randrange(2, 9)  # one user has half of all rows
    clicks = [(user(), T0 + dt.timedelta(seconds=rng.randrange(300) * 600), rng.randrange(5)) for _ in range(300)]
    clicks += [(3, T0, 4), (3, T0, 2), (3, T0 + dt.timedelta(milliseconds=500), 1), (9, T0, 4)]
    payments = {(user(), T0 + dt.timedelta(seconds=rng.randrange(400) * 600), str(rng.randrange(9))) for _ in range(200)}
    payments |= {(3, T0, "1"), (9, T0 + dt.timedelta(hours=24), "1,x"), (9, T0 + dt.timedelta(hours=24, seconds=1), "1")}
    rows = [{"user_id": u, "action_time": text(at), "pay_product_ids": ids} for u, at, ids in sorted(payments)]
    odd = [{"user_id": 1, "action_time": "soon", "pay_product_ids": "1"}, {"user_id": 1, "action_time": text(T0), "pay_product_ids": "x,"}, {"user_id": 1, "action_time": text(T0)}]
    frame = actions(spark, [*rows, *rows[:20], *odd])
    credited = {ad: [] for _, _, ad in clicks}
    for payer, at, _ in payments:
        near = [(clicked, -ad) for u, clicked, ad in clicks if u == payer and clicked <= at <= clicked + dt.timedelta(hours=24)]
        if near:
            credited[-max(near)[1]].append(payer)
    got = journeys.credited_payments(spark.createDataFrame(clicks, "user_id long, ts timestamp, ad_id long"), frame)
    want = sorted((ad, sum(a == ad for _, _, a in clicks), len(users), len(set(users))) for ad, users in credited.items())
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("slice_seconds", [3600, 7])
def test_searches_lead_to_what_follows_before_the_next_one(spark, monkeypatch, capsys, slice_seconds):
    monkeypatch.setattr(journeys, "SLICE_SECONDS", slice_seconds)
    rng = random.Random(9)
    rows = [{"session_id": 1 if rng.random() < 0.4 else rng.randrange(2, 12), "action_time": text(T0 + dt.timedelta(seconds=rng.randrange(60))),
             **rng.choice([{"search_keyword": rng.choice(["tea", " Tea", "milk", "É", " "])}, {"click_category_id": rng.randrange(4)}, {"order_category_ids": rng.choice(["1, 2", "x,"])}, {"pay_category_ids": " 3"}, {}])} for _ in range(300)]
    rows += [{"session_id": 20, "action_time": text(T0), "search_keyword": keyword} for keyword in ("alone", "tea")]
    odd = [{"session_id": 1, "action_time": "soon", "search_keyword": "tea"}, {"session_id": 1, "search_keyword": "tea"}, {"action_time": text(T0), "search_keyword": "nobody"}]
    word = lambda row: (row.get("search_keyword") or "").strip(" ").replace("T", "t")
    searches = {(row["session_id"], row["action_time"], word(row)) for row in rows if word(row)}
    want = {}
    for session, at, keyword in searches:
        until = min((t for s, t, _ in searches if s == session and t > at), default="9")
        covered = [row for row in rows if row["session_id"] == session and at <= row["action_time"] < until]
        clicked = {row["click_category_id"] for row in covered if "click_category_id" in row}
        led_to = [1, bool(clicked), any(row.get("order_category_ids") == "1, 2" for row in covered), any("pay_category_ids" in row for row in covered)]
        counts, categories = want.setdefault(keyword, ([0] * 4, []))
        counts[:] = map(sum, zip(counts, led_to))
        categories += clicked
    best = lambda categories: min(set(categories), key=lambda c: (-categories.count(c), c), default=None)
    outcomes = journeys.search_outcomes(actions(spark, [*rows, *rows[:40], *odd]))
    outcomes.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 7  # the rows themselves are shuffled once
    assert {r[0]: tuple(r)[1:] for r in outcomes.collect()} == {keyword: (*counts, best(categories)) for keyword, (counts, categories) in want.items()}


def test_samples_of_a_table_in_date_folders_are_independent(spark, scratch):
    spark.range(40_000).select("id", (F.col("id") % 40).alias("day")).repartition(1).write.partitionBy("day").parquet(f"{scratch}/t")
    spark.read.parquet(f"{scratch}/t").repartition(40, "day").write.partitionBy("day").parquet(f"{scratch}/first/t")
    table = spark.read.parquet(f"{scratch}/t")
    for seed in range(20):
        assert abs(sessions.sample_actions(table, 0.1, seed=seed).count() - 4000) <= 321
    # The same files elsewhere give the same sample.
    import shutil

    shutil.copytree(f"{scratch}/t", f"{scratch}/elsewhere/copy")
    drawn = [sorted(r.id for r in sessions.sample_actions(spark.read.parquet(path), 0.1).collect()) for path in (f"{scratch}/t", f"{scratch}/elsewhere/copy")]
    assert drawn[0] == drawn[1]


def test_ad_reach_counts_each_user_once_a_period(spark):
    days = {(1, 7): [0, 1, 6, 20], (1, 8): [6], (1, 9): [0, 13], (2, 7): [3]}
    clicks = spark.createDataFrame([(ad, user, (T0 + dt.timedelta(days=d)).date()) for (ad, user), own in days.items() for d in [*own, own[0]]], "ad_id long, user_id long, date date")
    got = {(r.ad_id, (r.date - T0.date()).days): (r.day_users, r.period_users, r.new_users) for r in journeys.ad_reach(clicks).collect()}
    assert got == {(1, 0): (2, 2, 2), (1, 1): (1, 2, 0), (1, 6): (2, 3, 1), (1, 13): (1, 1, 0), (1, 20): (1, 1, 0), (2, 3): (1, 1, 1)}


def test_areas_and_provinces_rank_ties_by_id(spark):
    cities = spark.createDataFrame([(1, "a", "华北"), (2, "b", "华北"), (3, None, None)], "city_id long, city_name string, area string")
    goods = spark.createDataFrame([(i, f"p{i}", '{"product_status": 1}') for i in (10, 20, 30, 40)], "product_id long, product_name string, extend_info string")
    clicked = [(1, "20"), (2, "20"), (1, "10"), (1, "10"), (1, " 30"), (2, "40"), (3, "40"), (9, "10"), (1, "99"), (1, "N/A")]
    frame = actions(spark, [{"date": "2026-03-01", "city_id": c, "click_product_id": p} for c, p in clicked])
    report = products.area_product_report(frame, cities, goods, 3).select("area", "area_level", "rank", "click_product_id", "click_count", "city_infos").collect()
    assert sorted(map(tuple, report), key=str) == sorted([("华北", "A级", 1, 10, 2, "1:a"), ("华北", "A级", 2, 20, 2, "1:a,2:b"), ("华北", "A级", 3, 30, 1, "1:a"), (None, "E级", 1, 40, 1, "")], key=str)
    day = T0.date()
    counts = spark.createDataFrame([(day, 1, 5, 2), (day + dt.timedelta(days=1), 1, 4, 2), (day, 1, 3, 2), (day, 1, 9, 7), (day, 2, 1, 1)], "date date, province_id long, ad_id long, click_count long")
    ranked = [(r.province_id, r["rank"], (r.date - day).days, r.ad_id) for r in ads.top_ads_by_province(counts, 3).orderBy("province_id", "rank").collect()]
    assert ranked == [(1, 1, 0, 9), (1, 2, 0, 3), (1, 3, 0, 5), (2, 1, 0, 1)]
