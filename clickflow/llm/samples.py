"""Bounded samples of labelled documents, to fit models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Spark cuts rankings short before the shuffle only up to 1000 rows of a group.
SLICE_ROWS = 500
#: Of a longer text, the sample has the first so many characters; and of more labels, the most frequent ones.
MOST_CHARS = 1 << 14
MOST_LABELS = 256


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[Row]:
    """Up to about `per_label` rows (`label`, `text`) of each label, in random but repeatable order.

    `labels` holds `doc_id` and `label`; rows without a label, text or id are passed over. Only
    ids are ranked, and texts are read for the chosen ones. Documents that share an id share
    its label. Labels are dealt into slices that are ranked apart, and each task passes on no
    more ids of a slice than can be chosen, so no task gathers a frequent label. The sample has
    at most `MOST_LABELS` labels and `MOST_CHARS` characters of a text, so its size is bounded.
    """
    slices = -(-per_label // SLICE_ROWS)
    order = Window.partitionBy("sample_label", "slice").orderBy(F.xxhash64("sample_id"), "sample_id")
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("sample_id"), F.col(label).alias("sample_label"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(slices)).alias("slice"))
    frequent = known.groupBy("sample_label").count().orderBy(F.desc("count"), "sample_label").limit(MOST_LABELS)
    known = known.join(F.broadcast(frequent), "sample_label", "left_semi")
    chosen = F.broadcast(known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= -(-per_label // slices)).select("sample_id", "sample_label"))  # at most MOST_LABELS * per_label rows or so
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.left("text", F.lit(MOST_CHARS)).alias("text")).join(chosen, F.col("doc_id") == F.col("sample_id"))
    return texts.orderBy(F.xxhash64("doc_id"), "doc_id").select(F.col("sample_label").alias(label), "text").collect()
