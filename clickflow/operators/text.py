"""Token and friend-list counts over lines of text.

Lines split on one delimiter with trailing empty tokens dropped and leading
and inner ones kept (see ``split_keep_leading``). No case folding, trimming or
Unicode normalisation is applied. Counting is an aggregation with map-side
partial counts, so very frequent tokens do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import INTEGER_PATTERN, split_keep_leading

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per broker record of the text topic (copies are identical rows)."""
    return records.select(*RECORD_KEY, "value").distinct()


def tokenize(records: DataFrame, delimiter: str = " ") -> DataFrame:
    """One row per token: ``kafka_partition, kafka_offset, position, word``."""
    return records.select(
        "kafka_partition",
        "kafka_offset",
        F.posexplode(split_keep_leading(F.col("value"), delimiter)).alias("position", "word"),
    ).withColumn("position", F.col("position").cast("int"))


def count_tokens(lines: DataFrame, delimiter: str = " ", column: str = "value") -> DataFrame:
    """Occurrences of each token over all lines: ``word, count``."""
    return (
        lines.select(F.explode(split_keep_leading(F.col(column), delimiter)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count(records: DataFrame) -> DataFrame:
    """Space-separated token frequency over distinct text records."""
    return count_tokens(records, " ")


def friend_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """For each line ``user,f1 f2 ...``: the user and how many friends it lists.

    Lines whose text before the first comma is not an integer (a header, an
    empty line) drop out. Friends are the space-separated tokens after the
    first comma, trailing empty tokens dropped; 0 when nothing follows.
    Nothing is grouped or de-duplicated.
    """
    text = F.col(column)
    user = F.substring_index(text, ",", 1)
    rest = F.when(F.instr(text, ",") > 0, F.substring(text, F.instr(text, ",") + 1, 1 << 30)).otherwise(F.lit(""))
    count = F.when(rest == "", F.lit(0)).otherwise(F.size(split_keep_leading(rest, " ")))
    return lines.where(user.rlike(INTEGER_PATTERN) & user.try_cast("bigint").isNotNull()).select(
        user.try_cast("bigint").alias("user_id"), count.cast("int").alias("friend_count")
    )


def format_pairs(counts: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text lines, the format of per-batch count files."""
    return counts.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value"))


def format_tsv(counts: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines."""
    return counts.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
