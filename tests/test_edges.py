"""Odd input that jobs must survive: late records, unusual times, malformed JSON, reruns. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from clickflow.functions.labels import product_status
from clickflow.operators import ads
from clickflow.operators.sessions import SessionFilter, sample_actions
from clickflow.sinks.tables import read_result, replace_partition
from clickflow.streaming.ads import city_totals, stream_city_ad_clicks

RECORDS = "topic string, kafka_partition int, kafka_offset long, arrival_time string, value string"


def records(spark, rows):
    return spark.createDataFrame(rows, RECORDS).withColumn("arrival_time", F.to_timestamp("arrival_time"))


def test_a_record_five_days_behind_still_counts_once(spark, scratch):
    days = ["2026-03-10 00:00:00", "2026-03-10 01:00:00", "2026-03-05 00:00:00"]
    for i, day in enumerate(days):
        rows = [("ad-clicks", i, offset, day, "1772323384660,8,1,4,20") for offset in range(4)]
        records(spark, rows + rows[:2]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    nobody = spark.createDataFrame([], "user_id long")
    query = stream_city_ad_clicks(stream, nobody, f"{scratch}/out", trigger={"availableNow": True})
    query.awaitTermination()
    assert [r.click_count for r in city_totals(spark, f"{scratch}/out").collect()] == [12]


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        ("1772323384660000000,8,1,4,20", "bad_time"),
        ("1772323384660000,8,1,4,20", "bad_time"),
        ("1772323384660,8,1,4,20\n", "not_integer"),
        ("1772323384660,8,1,4", "short"),
        ("1772323384660,8,1,4,20", None),
    ],
)
def test_unusable_click_times_are_set_aside(spark, value, reason):
    row = records(spark, [("ad-clicks", 0, 0, "2026-03-10 00:00:00", value)])
    assert ads.parse_ad_clicks(row).count() == (reason is None)
    assert [r.reason for r in ads.rejected_ad_records(row).collect()] == ([reason] if reason else [])


def test_product_status_needs_a_number_in_one_json_object(spark):
    texts = ['{"product_status": 0}', '{"product_status": 1.5}', '{"product_status": "0"}', '{"product_status": "NaN"}', '{"product_status": 0} junk', "{}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "info string").select(product_status(F.col("info")).alias("s")).collect()
    assert [r.s for r in rows] == ["self_operated", "third_party", None, None, None, None, None]


def test_malformed_category_ids_are_skipped():
    assert SessionFilter(category_ids="--5, 7,+8,9\n,x").category_list() == [7, 8]


@pytest.mark.parametrize("with_replacement", [False, True])
def test_sample_does_not_depend_on_file_splits(spark, scratch, with_replacement):
    spark.range(20000).coalesce(2).write.option("parquet.block.size", 16384).parquet(f"{scratch}/t")
    drawn = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(r.id for r in sample_actions(spark.read.parquet(f"{scratch}/t"), 0.1, with_replacement).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert drawn[0] == drawn[1]
    assert 1700 < len(drawn[0]) < 2300


def test_a_rerun_without_rows_leaves_none(spark, scratch):
    rows = spark.createDataFrame([(1, 5)], "task_id long, n long")
    replace_partition(rows, scratch, "task_id", 1)
    replace_partition(rows.withColumn("task_id", F.lit(2)), scratch, "task_id", 2)
    replace_partition(rows.where("n > 9"), scratch, "task_id", 1)
    assert [r.task_id for r in read_result(spark, scratch, "n long, task_id long").collect()] == [2]


def test_friend_lines_are_sent_when_a_broker_is_given(spark, scratch, monkeypatch):
    from clickflow.plans import streams

    # Made-up friend lists, and a stand-in for the broker's writer.
    spark.createDataFrame([("1,2 3",), ("",)], "value string").write.parquet(f"{scratch}/friend_lines.parquet")
    sent = []
    monkeypatch.setattr(streams, "publish_lines", lambda rows, *to: sent.append((sorted(r.value for r in rows.collect()), to)))
    streams.publish_friend_lines(spark, scratch)
    assert sent == []
    streams.publish_friend_lines(spark, scratch, "broker:9092", "friends")
    assert sent == [(["", "1,2 3"], ("broker:9092", "friends"))]
