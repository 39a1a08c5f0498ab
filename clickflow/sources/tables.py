"""Declared schemas of the input tables and a reader for a folder of them.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reading with a declared schema keeps column types fixed whatever the
writer inferred, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "user_visit_action": (
        "date string, user_id bigint, session_id bigint, page_id bigint, action_time string, "
        "search_keyword string, click_category_id bigint, click_product_id string, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, "
        "pay_product_ids string, city_id bigint"
    ),
    "user_info": (
        "user_id bigint, username string, name string, age int, professional string, "
        "city string, sex string"
    ),
    "city_info": "city_id bigint, city_name string, area string",
    "product_info": "product_id bigint, product_name string, extend_info string",
    "task": (
        "task_id bigint, task_name string, create_time string, start_time string, "
        "finish_time string, task_type string, task_status string, task_param string"
    ),
    "ad_blacklist": "user_id bigint",
    "ad_log": (
        "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string"
    ),
    "word_lines": (
        "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string"
    ),
    "friend_lines": "value string",
    "number_feed": "seq bigint, emitted_at timestamp, number bigint",
    "session_digest": "record_id bigint, value string",
}

def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


#: A backlog is worked off in micro-batches of about this size.
BATCH_BYTES = 8 << 30


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None,
                 whole: bool = False) -> DataFrame:
    """Read table ``name`` as a stream of new Parquet files.

    The file source stands in for a broker topic where none is attached: each
    new file is a set of records, and offsets are committed in the query
    checkpoint. One micro-batch takes ``files_per_trigger`` files at most, or
    ``BATCH_BYTES`` of them when that is not given. With ``whole``, it takes
    everything there is, for queries that drop what is late against an earlier batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The file source wants a folder or a glob; a one-character class turns the
    # table path into a glob that matches both a single file and a folder.
    path = table_path(tables_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
