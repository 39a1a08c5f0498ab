"""Streaming text jobs: per-batch and running word counts, and friend counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow.operators import text
from clickflow.streaming.common import start, write_batch_text
from clickflow.streaming.positions import SEEN, new_records
from clickflow.streaming.tables import BatchTable, BatchTables, summed

WORDS = BatchTable("word string, count bigint", summed("word", value="count"))
FRIENDS = BatchTable("user_id bigint, friend_count int")


def word_tables(spark, out_dir: str, name: str) -> BatchTables:
    return BatchTables(spark, out_dir, {"seen": SEEN, name: WORDS})


def count_batches(records: DataFrame, tables: BatchTables, name: str, trigger: dict | None, redelivered: bool, lines: bool = False):
    """Store each micro-batch's word counts in the table ``name``, and as text lines on request."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_records(tables, batch, batch_id) if redelivered else batch
        counts = tables.write(name, text.count_tokens(fresh, " "), batch_id)
        if lines:
            write_batch_text(text.format_pairs(counts, "word", "count"), f"{tables.path}/lines", batch_id)
        tables.commit(batch_id)

    return start(records.writeStream.foreachBatch(per_batch), f"{tables.path}/checkpoint", trigger)


def stream_batch_word_count(records: DataFrame, out_dir: str, trigger: dict | None = None, redelivered: bool = True):
    """Word counts within each micro-batch, saved as ``(word,count)`` lines per batch.

    Each batch writes ``<out_dir>/lines/batch_id=N`` (replaced on replay) and
    the same counts as a table in ``<out_dir>/counts``.
    """
    return count_batches(records, word_tables(records.sparkSession, out_dir, "counts"), "counts", trigger, redelivered, lines=True)


def summed_word_counts(spark, out_dir: str) -> DataFrame:
    return word_tables(spark, out_dir, "counts").read("counts")


def stream_total_word_count(records: DataFrame, out_dir: str, trigger: dict | None = None, redelivered: bool = True):
    """Word counts since the stream began. After each batch, ``word_totals`` has every word's new total."""
    return count_batches(records, word_tables(records.sparkSession, out_dir, "totals"), "totals", trigger, redelivered)


def word_totals(spark, out_dir: str) -> DataFrame:
    return word_tables(spark, out_dir, "totals").read("totals")


def stream_friend_counts(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Each friend line's user and friend count, saved as ``(user,count)`` lines per batch."""
    tables = BatchTables(lines.sparkSession, out_dir, {"rows": FRIENDS})

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = tables.write("rows", text.friend_counts(batch), batch_id)
        write_batch_text(text.format_pairs(counts, "user_id", "friend_count"), f"{out_dir}/lines", batch_id)

    return start(lines.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint", trigger)


def friend_rows(spark, out_dir: str) -> DataFrame:
    """The rows of all batches; unlike totals, they only grow."""
    return spark.read.schema(FRIENDS.schema).parquet(f"{out_dir}/rows").select("user_id", "friend_count")
