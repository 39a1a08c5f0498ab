"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet and read again before the next stage starts. All stages but the last return the
columns of `documents`, whatever further columns there are. Stages decide by `doc_id`: rows that
share one go together, and a document without one is never dropped before packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import jaccard, language, packing, quality, queries, substrings
from clickflow.llm.tables import one_row_each, written

#: Documents go when their language, or that they are good, is less likely than this.
LEAST_LANGUAGE = 0.5
LEAST_QUALITY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as empty ones, or is none that documents declare."""
    found = language.identify_languages(queries.declared_documents(docs), language.fit_languages(docs), LEAST_LANGUAGE)
    return docs.join(found.where("not accepted").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress like text labelled as bad."""
    model = quality.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model).where(F.col("score") < LEAST_QUALITY)
    return docs.join(scored.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = jaccard.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that occurred in an earlier document.

    All other text stays as it is. Documents that consist of such passages alone go. Repeated rows
    of a document become one.
    """
    docs = one_row_each(docs)
    _, changed = substrings.repeated_passages(docs)
    # Rows travel whole, so no column can clash with those of the operator.
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*docs.columns).alias("row"))
    both = rows.join(changed.select(F.col("doc_id").alias("key"), F.col("kept_text").alias("left")), "key", "left").where("left is null or left <> ''")
    row = F.col("row").withField("text", F.coalesce("left", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("left").isNull(), F.col("row.n_chars")).otherwise(F.length("left")).cast(docs.schema["n_chars"].dataType))
    return both.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
