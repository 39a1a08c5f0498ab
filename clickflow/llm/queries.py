"""Whole-table jobs over a folder of tables: each applies one operator and returns its full result.

Vocabulary files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import bpe, fingerprints, jaccard, language, mixing, neighbours, packing, quality, search, substrings, token_counts


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and where it must be cut to keep within 512 tokens."""
    return token_counts.token_counts(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), limit=512)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return bpe.round_trip_digests(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def declared_documents(docs: DataFrame) -> DataFrame:
    """Documents as the language identifier takes them: their source is their host, and they have no address suffix."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = read(spark, folder, "documents")
    return language.identify_languages(declared_documents(docs), language.fit_languages(docs))


def identify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, by its visible text, markup, address and host."""
    model = language.fit_languages(read(spark, folder, "documents"))
    return language.identify_languages(language.page_texts(read(spark, folder, "pages")), model).withColumnRenamed("doc_id", "page_id")


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from labels outside the held-out fold."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~in_held_out_fold())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), capacity=2048)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, held against an edited version and the next document."""
    return fingerprints.compare_edited(read(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return jaccard.near_duplicate_groups(read(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return neighbours.near_duplicates(read(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages that occurred earlier, and a digest of the rest."""
    summary, changed = substrings.repeated_passages(read(spark, folder, "documents"), least=20)
    both = summary.join(changed.drop("kept_text"), "doc_id", "left")
    return both.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), most=20)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix in which sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    documents, mix = mixing.mix_documents(read(spark, folder, "documents"), weights=(1, 2, 3), most=3)
    return mixing.words_taken(documents, mix).select("doc_id", "size", "source_size", "target", "taken")
