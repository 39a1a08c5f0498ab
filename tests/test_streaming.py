"""Streaming jobs over several micro-batches, with restarts from the checkpoint."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from clickflow.sinks.tables import read_result
from clickflow.streaming import ads as stream_ads
from clickflow.streaming import positions
from clickflow.streaming import tables as stream_tables
from clickflow.streaming import text as stream_text
from clickflow.streaming.common import DRAIN_TRIGGER, finish, write_batch

LOG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def source(spark, folder):
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def click(offset, user, ad=1, when=T0, province=1, city=1, topic="ad-clicks"):
    ms = int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    arrival = T0 + dt.timedelta(seconds=offset)
    return (topic, 0, offset, arrival, f"{ms},{province},{city},{user},{ad}")


def test_ban_applies_from_next_batch_and_survives_restart(spark, scratch):
    folder, out = f"{scratch}/log", f"{scratch}/out"
    seed = spark.createDataFrame([(99,)], "user_id bigint")
    batches = [60, 50, 10]
    offset = 0
    for size in batches[:2]:
        add_file(spark, folder, [click(offset + i, user=7) for i in range(size)] + [click(10_000 + offset, user=99)])
        offset += size
    finish(stream_ads.stream_dynamic_blacklist(source(spark, folder), seed, out, 100, DRAIN_TRIGGER))
    add_file(spark, folder, [click(offset + i, user=7) for i in range(batches[2])])
    finish(stream_ads.stream_dynamic_blacklist(source(spark, folder), seed, out, 100, DRAIN_TRIGGER))
    bans = [tuple(r) for r in stream_ads.banned_users(spark, out).collect()]
    assert bans == [(7, 1)]
    accepted = read_result(spark, f"{out}/counts", stream_ads.COUNTS_SCHEMA).agg(F.sum("click_count")).collect()[0][0]
    assert accepted == 110


def brute_force_bans(batches, seed, threshold):
    banned, totals, out = set(seed), {}, {}
    seen = set()
    for b, rows in enumerate(batches):
        new = []
        for (offset, user, ad, day) in rows:
            if offset in seen:
                continue
            seen.add(offset)
            if user in banned:
                continue
            totals[(user, ad, day)] = totals.get((user, ad, day), 0) + 1
            new.append(user)
        for (user, ad, day), n in totals.items():
            if n >= threshold and user not in banned:
                out[user] = b
        banned |= set(out)
    return out


def test_dynamic_blacklist_matches_brute_force(spark, scratch):
    rng = random.Random(3)
    folder, out = f"{scratch}/log", f"{scratch}/out"
    batches, offset = [], 0
    for b in range(4):
        rows = []
        for _ in range(120):
            user, ad, day = rng.choice([1, 2, 3, 4, 5]), rng.choice([1, 2]), rng.choice([1, 2])
            rows.append((offset, user, ad, day))
            offset += 1
        if b > 0:
            rows += batches[-1][:5]
        batches.append(rows)
        add_file(spark, folder, [click(o, u, a, T0 + dt.timedelta(days=d)) for (o, u, a, d) in rows])
    seed = spark.createDataFrame([(5,)], "user_id bigint")
    finish(stream_ads.stream_dynamic_blacklist(source(spark, folder), seed, out, 15, DRAIN_TRIGGER))
    got = {r.user_id: r.banned_in_batch for r in stream_ads.banned_users(spark, out).collect()}
    assert got == brute_force_bans(batches, {5}, 15)


def test_city_totals_count_late_clicks_and_redeliveries_once(spark, scratch):
    folder, out = f"{scratch}/log", f"{scratch}/out"
    blacklist = spark.createDataFrame([(3,)], "user_id bigint")
    add_file(spark, folder, [click(0, 1), click(1, 2), click(2, 3)])
    add_file(spark, folder, [click(1, 2), click(3, 1, when=T0 + dt.timedelta(days=1))])
    add_file(spark, folder, [click(4, 1, when=T0 - dt.timedelta(days=2))])
    finish(stream_ads.stream_city_ad_clicks(source(spark, folder), blacklist, out, DRAIN_TRIGGER))
    got = sorted((str(r.date), r.click_count) for r in stream_ads.city_totals(spark, out).collect())
    assert got == [("2026-02-27", 1), ("2026-03-01", 2), ("2026-03-02", 1)]


def test_total_word_count_resumes_after_restart(spark, scratch):
    folder, out = f"{scratch}/log", f"{scratch}/out"

    def line(offset, value):
        return ("word-lines", 0, offset, T0, value)

    add_file(spark, folder, [line(0, "a b a"), line(1, "b")])
    add_file(spark, folder, [line(1, "b"), line(2, " c")])
    finish(stream_text.stream_total_word_count(source(spark, folder), out, DRAIN_TRIGGER))
    first = {r.word: r["count"] for r in stream_text.word_totals(spark, out).collect()}
    assert first == {"a": 2, "b": 2, "": 1, "c": 1}
    add_file(spark, folder, [line(3, "a")])
    finish(stream_text.stream_total_word_count(source(spark, folder), out, DRAIN_TRIGGER))
    second = {r.word: r["count"] for r in stream_text.word_totals(spark, out).collect()}
    assert second == {"a": 3, "b": 2, "": 1, "c": 1}


def test_batch_word_count_writes_one_folder_per_batch(spark, scratch):
    folder, out = f"{scratch}/log", f"{scratch}/out"
    add_file(spark, folder, [("word-lines", 0, 0, T0, "x y x")])
    add_file(spark, folder, [("word-lines", 0, 1, T0, "y")])
    finish(stream_text.stream_batch_word_count(source(spark, folder), out, DRAIN_TRIGGER))
    lines0 = sorted(r.value for r in spark.read.text(f"{out}/lines/batch_id=0").collect())
    lines1 = sorted(r.value for r in spark.read.text(f"{out}/lines/batch_id=1").collect())
    assert lines0 == ["(x,2)", "(y,1)"] and lines1 == ["(y,1)"]
    assert {r.word: r["count"] for r in stream_text.summed_word_counts(spark, out).collect()} == {"x": 2, "y": 2}


def test_replayed_batch_replaces_its_own_rows(spark, scratch):
    path = f"{scratch}/t-{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1,)], "x bigint")
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    write_batch(df, path, 1)
    assert spark.read.parquet(path).count() == 2


def brute_force_trend(clicks, size_s=3600, slide_s=600):
    out = {}
    for ts, ad in clicks:
        sec = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        last_start = sec - sec % slide_s
        for k in range(size_s // slide_s):
            start = last_start - k * slide_s
            out[(start, ad)] = out.get((start, ad), 0) + 1
    return out


def test_ad_trend_windows_and_lateness(spark, scratch):
    folder, out = f"{scratch}/log", f"{scratch}/out"
    first = [click(i, user=1, ad=i % 2, when=T0 + dt.timedelta(minutes=7 * i)) for i in range(10)]
    add_file(spark, folder, first)
    on_time = [click(101, user=1, ad=1, when=T0 + dt.timedelta(minutes=66))]
    add_file(spark, folder, on_time + first[:2])
    # With a second stateful operator, lateness is judged against the watermark
    # of the batch before, so the late click comes two batches after the rest.
    add_file(spark, folder, [click(102, user=1, ad=0, when=T0 - dt.timedelta(hours=5))])
    finish(stream_ads.stream_ad_trend(source(spark, folder), out, lateness="10 minutes", trigger=DRAIN_TRIGGER))
    got = {
        (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.ad_id): r.click_count
        for r in stream_ads.trend_windows(spark, out).collect()
    }
    kept = [(T0 + dt.timedelta(minutes=7 * i), i % 2) for i in range(10)] + [(T0 + dt.timedelta(minutes=66), 1)]
    assert got == brute_force_trend(kept)


def test_ad_trend_counts_late_clicks_of_a_large_backlog(spark, scratch, monkeypatch):
    from clickflow.plans import streams
    from clickflow.sources import tables

    monkeypatch.setattr(tables, "BATCH_BYTES", 1)  # any backlog of several files is a large one
    times = [T0 + dt.timedelta(hours=h) for h in (48, 47, 20, 0)]
    for i, when in enumerate(times):
        add_file(spark, f"{scratch}/ad_log.parquet", [click(i, user=1, when=when)])
    got = {
        (int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.ad_id): r.click_count
        for r in streams.stream_ad_trend(spark, scratch).collect()
    }
    assert got == brute_force_trend([(when, 1) for when in times])


def test_dynamic_blacklist_users_over_whole_table(spark, data_root):
    from clickflow.operators import ads
    from clickflow.plans import batch, streams
    from clickflow.sources.tables import read_table

    tables = f"{data_root}/sf0.01"
    got = {r.user_id for r in streams.stream_dynamic_blacklist(spark, tables, threshold=3).collect()}
    seed = read_table(spark, tables, "ad_blacklist")
    expected = ads.detect_abusers(batch.daily_user_ad_clicks(spark, tables), 3).join(seed, "user_id", "left_anti")
    assert got == {r.user_id for r in expected.collect()}
    assert len(got) > 0


def test_replayed_blacklist_batch_changes_nothing(spark, scratch):
    out = f"{scratch}/out"
    seed = spark.createDataFrame([(99,)], "user_id bigint")
    day2 = T0 + dt.timedelta(days=1)
    first = spark.createDataFrame([click(i, user=7) for i in range(3)] + [click(3, user=8, when=day2)], LOG_SCHEMA)
    second = spark.createDataFrame([click(10 + i, user=7) for i in range(2)] + [click(20, user=8, when=day2)], LOG_SCHEMA)
    stream_ads.blacklist_batch(first, 0, seed, out, 4)
    stream_ads.blacklist_batch(second, 1, seed, out, 4)

    def state():
        totals = stream_ads.summed_batch_counts(spark, out)
        return (
            sorted((str(r.date), r.user_id, r.click_count) for r in totals.collect()),
            sorted(tuple(r) for r in stream_ads.banned_users(spark, out).collect()),
        )

    once = state()
    stream_ads.blacklist_batch(second, 1, seed, out, 4)
    assert state() == once
    assert once == ([("2026-03-01", 7, 5), ("2026-03-02", 8, 2)], [(7, 1)])


def stop_at_write(monkeypatch, number):
    """Make the `number`th write of a batch fail after it removed what it replaces, as a lost driver would."""
    done = []

    def failing(df, path, batch_id, keys=()):
        done.append(path)
        write_batch(df.limit(0) if len(done) == number else df, path, batch_id, keys)
        if len(done) == number:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stream_tables, "write_batch", failing)


@pytest.mark.parametrize("number", [1, 2, 3])
def test_blacklist_batch_stopped_between_writes_is_made_good_by_its_replay(spark, scratch, monkeypatch, number):
    out = f"{scratch}/out"
    seed = spark.createDataFrame([(99,)], "user_id bigint")
    first = spark.createDataFrame([click(i, user=7) for i in range(3)], LOG_SCHEMA)
    second = spark.createDataFrame([click(10 + i, user=7) for i in range(2)], LOG_SCHEMA)
    stream_ads.blacklist_batch(first, 0, seed, out, 5)
    with monkeypatch.context() as stopping:
        stop_at_write(stopping, number)
        with pytest.raises(RuntimeError):
            stream_ads.blacklist_batch(second, 1, seed, out, 5)
    stream_ads.blacklist_batch(second, 1, seed, out, 5)
    assert [tuple(r) for r in stream_ads.banned_users(spark, out).collect()] == [(7, 1)]
    assert [r.click_count for r in stream_ads.summed_batch_counts(spark, out).collect()] == [5]


@pytest.mark.parametrize("kind, number", [("ranking", 1), ("ranking", 2), ("ranking", 3), ("city", 1), ("city", 2)])
def test_stream_stopped_while_publishing_loses_nothing(spark, scratch, monkeypatch, kind, number):
    folder, out = f"{scratch}/log", f"{scratch}/out"
    blacklist = spark.createDataFrame([(99,)], "user_id bigint")
    run, read = {
        "ranking": (stream_ads.stream_top_ads, stream_ads.published_ranking),
        "city": (stream_ads.stream_city_ad_clicks, stream_ads.city_totals),
    }[kind]
    add_file(spark, folder, [click(0, 1, province=1), click(1, 1, province=2)])
    finish(run(source(spark, folder), blacklist, out, trigger=DRAIN_TRIGGER))
    add_file(spark, folder, [click(2, 1, province=1)])
    with monkeypatch.context() as stopping:
        stop_at_write(stopping, number)
        with pytest.raises(Exception, match="stopped"):
            finish(run(source(spark, folder), blacklist, out, trigger=DRAIN_TRIGGER))
    finish(run(source(spark, folder), blacklist, out, trigger=DRAIN_TRIGGER))
    assert sorted((r.province_id, r.click_count) for r in read(spark, out).collect()) == [(1, 2), (2, 1)]


def test_friend_counts_from_a_stream_of_text_files(spark, scratch):
    from clickflow.sources.files import stream_text_lines

    folder, out = f"{scratch}/lines", f"{scratch}/out"
    # Made-up friend lists for the test.
    for lines in (["user,friends", "5000000001,1 2 3"], ["5000000002,", "", "5000000001,1 2 3"]):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("append").text(folder)
    finish(stream_text.stream_friend_counts(stream_text_lines(spark, folder, 1), out, DRAIN_TRIGGER))
    got = sorted(tuple(r) for r in stream_text.friend_rows(spark, out).collect())
    assert got == [(5000000001, 3), (5000000001, 3), (5000000002, 0)]
    batches = sorted(r.value for r in spark.read.text(f"{out}/lines/batch_id=1").collect())
    assert batches == ["(5000000001,3)", "(5000000002,0)"]


def test_top_ads_ranking_follows_growing_totals(spark, scratch):
    from clickflow.operators import ads

    folder, out = f"{scratch}/log", f"{scratch}/out"
    blacklist = spark.createDataFrame([(99,)], "user_id bigint")
    rng = random.Random(7)
    offset, everything = 0, []
    for _ in range(4):
        rows = []
        for _ in range(60):
            ad, day, province = rng.choice([1, 2, 3, 4]), rng.choice([0, 1]), rng.choice([1, 2])
            rows.append(click(offset, user=rng.choice([1, 2, 99]), ad=ad, when=T0 + dt.timedelta(days=day), province=province))
            offset += 1
        everything += rows
        add_file(spark, folder, rows)
    finish(stream_ads.stream_top_ads(source(spark, folder), blacklist, out, 2, DRAIN_TRIGGER))
    got = sorted(tuple(r) for r in stream_ads.published_ranking(spark, out).collect())
    clicks = ads.drop_blacklisted(ads.parse_ad_clicks(spark.createDataFrame(everything, LOG_SCHEMA)), blacklist)
    want = ads.top_ads_by_province(ads.province_ad_clicks(ads.city_ad_clicks(clicks)), 2)
    assert got == sorted(tuple(r) for r in want.collect())


def test_running_sum_survives_a_restart(spark, scratch):
    from clickflow.streaming import numbers as stream_numbers

    folder, out = f"{scratch}/feed", f"{scratch}/out"
    schema = "seq bigint, emitted_at timestamp, number bigint"

    def emit(rows):
        spark.createDataFrame([(s, T0 + dt.timedelta(seconds=s), n) for s, n in rows], schema).coalesce(1).write.mode(
            "append"
        ).parquet(folder)

    def feed():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)

    emit([(0, 5), (1, None), (2, -2)])
    emit([(2, -2), (3, 10)])
    finish(stream_numbers.running_sum(feed(), out, trigger=DRAIN_TRIGGER))
    assert tuple(stream_numbers.latest_total(spark, out).collect()[0]) == (13, 3)
    emit([(4, 1), (3, 10)])
    finish(stream_numbers.running_sum(feed(), out, trigger=DRAIN_TRIGGER))
    assert tuple(stream_numbers.latest_total(spark, out).collect()[0]) == (14, 4)


def test_blacklist_stream_quarantines_bad_records(spark, scratch):
    out = f"{scratch}/out"
    seed = spark.createDataFrame([(99,)], "user_id bigint")
    bad = [("ad-clicks", 0, 50, T0, None), ("ad-clicks", 0, 51, T0, "1,2"), ("ad-clicks", 0, 52, T0, "1;2;3;4;5")]
    batch = spark.createDataFrame([click(0, user=1)] + bad, LOG_SCHEMA)
    stream_ads.blacklist_batch(batch, 0, seed, out, 100)
    got = sorted((r.kafka_offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert got == [(50, "missing"), (51, "short"), (52, "short")]


# --- committed tables, positions, shared bans and the joint report ----------------------

def totals_table(spark, path):
    return stream_tables.BatchTables(spark, path, {"t": stream_tables.BatchTable("k bigint, click_count bigint", stream_tables.summed("k"))})


def test_readers_open_few_folders_and_never_an_uncommitted_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(stream_tables, "SNAPSHOT_BATCHES", 3)
    tables = totals_table(spark, scratch)
    assert tables.read("t").count() == 0
    for batch in range(11):
        tables.write("t", spark.createDataFrame([(batch % 2, 1), (7, 1)], "k bigint, click_count bigint"), batch)
        assert sorted(map(tuple, tables.read("t").collect())) == [(k, n) for k, n in ((0, (batch + 1) // 2), (1, batch // 2), (7, batch)) if n]
        tables.commit(batch)
        assert len({f.rpartition("/")[0] for f in tables.before("t", batch + 1).inputFiles()}) <= 3
    assert sorted(map(tuple, tables.read("t").collect())) == [(0, 6), (1, 5), (7, 11)]


def test_a_stop_while_a_snapshot_is_made_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(stream_tables, "SNAPSHOT_BATCHES", 2)
    tables, one = totals_table(spark, scratch), spark.createDataFrame([(1, 1)], "k bigint, click_count bigint")
    for batch in range(4):
        tables.write("t", one, batch)
        if batch % 2:
            with monkeypatch.context() as stopping:
                stopping.setattr(stream_tables, "replace_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    tables.commit(batch)
            assert [tuple(r) for r in tables.read("t").collect()] == [(1, batch)]
            tables.write("t", one, batch)
        tables.commit(batch)
        assert [tuple(r) for r in tables.read("t").collect()] == [(1, batch + 1)]


def test_positions_are_few_ranges_and_lagging_records_count_once(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK_BITS", 3)
    rng = random.Random(2)
    seen = spark.createDataFrame([], positions.SEEN_SCHEMA)
    known, order = set(), [*range(5, 90)]
    rng.shuffle(order)
    for start in range(0, 85, 17):
        offsets = order[start : start + 17] + rng.sample(sorted(known), min(5, len(known)))
        batch = spark.createDataFrame([click(o, 1) for o in offsets + offsets[:3]], LOG_SCHEMA)
        assert sorted(r.kafka_offset for r in positions.unseen(batch, seen).collect()) == sorted(set(offsets) - known)
        known |= set(offsets)
        merged = positions.joined_ranges(seen.union(positions.ranges_of(batch))).collect()
        assert {o for r in merged for o in range(r.first_offset, r.last_offset + 1)} == known
        seen = spark.createDataFrame(merged, positions.SEEN_SCHEMA)
    assert [tuple(r) for r in seen.collect()] == [("ad-clicks", 0, 5, 89)]


def test_positions_come_from_the_records_that_are_kept(spark, scratch):
    read = spark.sparkContext.accumulator(0)
    noted = F.udf(lambda offset: (read.add(1), offset)[1], "long")
    run = lambda: finish(stream_ads.store_records(source(spark, f"{scratch}/log").withColumn("kafka_offset", noted("kafka_offset")), f"{scratch}/out", DRAIN_TRIGGER))
    add_file(spark, f"{scratch}/log", [click(o, 1) for o in [*range(20), 3, 4]])
    run()
    assert read.value == 22  # the batch was not read again for its positions
    add_file(spark, f"{scratch}/log", [click(o, 1) for o in [*range(15, 30), 2, 40]])
    run()
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{scratch}/out/records").collect()) == [*range(30), 40]
    seen = stream_ads.ad_tables(spark, f"{scratch}/out", "seen").read("seen")
    assert sorted(map(tuple, seen.collect())) == [("ad-clicks", 0, 0, 29), ("ad-clicks", 0, 40, 40)]


def hourly_report(rows, listed, threshold):
    """Bans and clean clicks of (arrival hour, user, ad, day, city), hour by hour."""
    bans, counts, clean = {}, {}, {}
    for hour in sorted({r[0] for r in rows}):
        for _, user, ad, day, city in (r for r in rows if r[0] == hour):
            if user not in listed and user not in bans:
                counts[user, ad, day] = counts.get((user, ad, day), 0) + 1
                clean[day, city, ad] = clean.get((day, city, ad), 0) + 1
        bans |= {user: hour for (user, _, _), n in counts.items() if n >= threshold and user not in bans}
    return bans, clean


def report_records(rows, first_offset):
    """Broker records of such rows; made up for the test."""
    out = []
    for i, (hour, user, ad, day, city) in enumerate(rows):
        ms = int((T0 + dt.timedelta(days=day)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        out.append(("ad-clicks", 0, first_offset + i, dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour, minutes=i % 60), f"{ms},1,{city},{user},{ad}"))
    return out


def test_joint_report_equals_brute_force_over_several_batches(spark, scratch):
    rng = random.Random(11)
    first = 492_312
    rows = sorted((first + rng.randrange(12), rng.choice([1, 2, 3, 4]), rng.choice([1, 2]), rng.choice([0, 1]), rng.choice([1, 2])) for _ in range(300))
    folder, out, shared = f"{scratch}/log", f"{scratch}/out", f"{scratch}/blacklist"
    for start in range(0, 300, 110):  # micro-batches end within an hour
        records = report_records(rows[start : start + 110], start)
        add_file(spark, folder, records + records[:4] + [("ad-clicks", 1, start, T0, "bad")])
    seed = spark.createDataFrame([(4,)], "user_id bigint")
    finish(stream_ads.stream_ad_report(source(spark, folder), seed, out, shared, 20, 2, DRAIN_TRIGGER))
    bans, clean = hourly_report(rows, {4}, 20)
    assert {r.user_id: r.banned_in_batch for r in stream_ads.banned_users(spark, out, shared).collect()} == bans and bans
    got = {((r.date - T0.date()).days, r.city_id, r.ad_id): r.click_count for r in stream_ads.city_totals(spark, out).collect()}
    assert got == clean
    by_ad = {}
    for (day, _, ad), n in clean.items():
        by_ad[day, ad] = by_ad.get((day, ad), 0) + n
    ranking = [((r.date - T0.date()).days, r.ad_id, r.click_count) for r in stream_ads.published_ranking(spark, out).orderBy("rank").collect()]
    assert ranking == [(*key, n) for key, n in sorted(by_ad.items(), key=lambda x: (-x[1], x[0]))[:2]]
    assert stream_ads.report_trend(spark, out).agg(F.sum("click_count")).first()[0] == 6 * sum(clean.values())
    assert spark.read.parquet(f"{out}/quarantine").count() == 3


@pytest.mark.parametrize("number", [2, 4, 6, 8])
def test_joint_report_stopped_between_writes_is_made_good_by_its_replay(spark, scratch, monkeypatch, number):
    rows = [(10, 1, 1, 0, 1)] * 3 + [(11, 1, 1, 0, 1)] * 3 + [(12, 1, 1, 0, 1), (12, 2, 1, 0, 1)]
    folder, out = f"{scratch}/log", f"{scratch}/out"
    seed = spark.createDataFrame([(4,)], "user_id bigint")
    run = lambda: finish(stream_ads.stream_ad_report(source(spark, folder), seed, out, threshold=5, trigger=DRAIN_TRIGGER))
    add_file(spark, folder, report_records(rows[:4], 0))
    run()
    add_file(spark, folder, report_records(rows[4:], 4))
    with monkeypatch.context() as stopping:
        stop_at_write(stopping, number)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert [r.click_count for r in stream_ads.city_totals(spark, out).collect()] == [4]
    run()
    assert [r.click_count for r in stream_ads.city_totals(spark, out).collect()] == [7]
    assert [r.click_count for r in stream_ads.published_ranking(spark, out).collect()] == [7]
    assert [tuple(r) for r in stream_ads.banned_users(spark, out).collect()] == [(1, 11)]


def test_bans_of_one_job_hold_in_the_others(spark, data_root, scratch):
    from clickflow.plans import batch, streams

    tables, shared = f"{data_root}/sf0.001", f"{scratch}/blacklist"
    everyone = batch.drop_blacklisted(spark, tables, shared)
    streams.stream_ad_report_job(spark, tables, threshold=2, blacklist_dir=shared)
    banned = {r.user_id for r in stream_ads.banned_users(spark, scratch, shared).collect()}
    assert banned and {r.user_id for r in everyone.collect()} & banned
    left = {r.user_id for r in batch.drop_blacklisted(spark, tables, shared).collect()}
    assert left and not left & banned
    more = {r.user_id for r in batch.detect_abusers(spark, tables, 1, shared).collect()}
    assert left <= more and batch.city_ad_clicks(spark, tables, shared).count() == 0
    assert streams.stream_city_ad_clicks(spark, tables, blacklist_dir=shared).count() == 0
