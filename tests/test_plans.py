"""Physical plans: filters reach the scan, work stays in the JVM, top-k is not a full sort."""

import contextlib
import io

import pytest

from clickflow.plans import batch


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query",
    [batch.top_categories, batch.session_summary, batch.filter_sessions, batch.top_products_by_area,
     batch.city_ad_clicks, batch.word_count, batch.unpack_kv_records, batch.running_sum_table],
)
def test_no_python_in_plan(spark, tables, query):
    text = plan_text(query(spark, tables))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_date_range_reaches_the_scan(spark, tables):
    df = batch.scan_actions(spark, tables, "2026-03-05", "2026-03-20")
    text = plan_text(df)
    assert "GreaterThanOrEqual(date,2026-03-05)" in text and "LessThanOrEqual(date,2026-03-20)" in text


def test_only_needed_columns_are_read(spark, tables):
    text = plan_text(batch.category_clicks(spark, tables))
    assert "ReadSchema: struct<click_category_id:bigint>" in text


def test_top_categories_is_a_bounded_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan_text(batch.top_categories(spark, tables))


def test_category_counts_aggregate_partially_before_the_shuffle(spark, tables):
    text = plan_text(batch.category_counts(spark, tables))
    assert "partial_count" in text


def test_click_lines_are_split_once(spark, tables):
    from clickflow.operators.ads import parse_ad_clicks

    text = plan_text(parse_ad_clicks(spark.read.parquet(f"{tables}/ad_log.parquet")))
    assert text.count("split(") == 1


BATCH_QUERIES = [
    name for name in dir(batch)
    if not name.startswith("_") and callable(getattr(batch, name))
    and getattr(getattr(batch, name), "__module__", "") == batch.__name__
    and name not in ("word_count_file_job", "load_user_visit_action", "parse_ad_clicks", "detect_abusers")
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_pairing_joins_or_python(spark, tables, name):
    text = plan_text(getattr(batch, name)(spark, tables))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "FlatMapGroupsInPandas"):
        assert forbidden not in text, forbidden
