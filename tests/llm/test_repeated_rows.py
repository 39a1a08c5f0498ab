"""Rows that repeat an id, ids that are missing, and columns named like results, in every operator on documents. All texts are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm import bpe, jaccard, language, packing, quality, token_counts

STORY = " ".join(f"word{i}" for i in range(40))
ROWS = [(1, STORY), (1, STORY), (2, STORY + " end"), (2, "something else that is entirely different"), (None, STORY), (5, None), (5, ""), (6, "a b c"), (7, "a b c"), (8, "unlike any other text in here")]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns besides the text bear the names of results."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("n_tokens", "score", "component_id", "language", "length", "region")})
    return rows.repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def outcomes(result, *columns):
    return Counter(tuple(row) for row in result.select("doc_id", *columns).collect())


@pytest.mark.parametrize("operator, columns", [
    (lambda docs: token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json")), ["n_bytes", "n_tokens"]),
    (lambda docs: bpe.round_trip_digests(docs, vocabulary("byte_bpe_50k.tiktoken")), ["n_tokens", "ids_sha256"]),
    (lambda docs: packing.pack_documents(docs, vocabulary("word_bpe_49k.json")), ["start", "length", "doc_tokens", "ids_crc32"]),
], ids=["token counts", "byte pairs", "packing"])
def test_each_row_counts_for_itself(docs, operator, columns):
    """The outcome of a row is that of its text alone, whatever other rows bear its id."""
    numbered = docs.sparkSession.createDataFrame([(i, text) for i, (_, text) in enumerate(ROWS)], "doc_id long, text string")
    alone = {row.doc_id: tuple(row)[1:] for row in operator(numbered).select("doc_id", *columns).collect()}
    assert outcomes(operator(docs), *columns) == Counter((doc_id, *alone[i]) for i, (doc_id, _) in enumerate(ROWS))


def test_quality_scores_each_row_from_its_text(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (1, 1), (6, 0), (8, None), (None, 1)], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id == 1}) == 1 and len({r.score for r in rows if r.doc_id == 5}) == 1
    assert quality.score_quality(docs.where("false"), quality.fit_quality(docs.where("false"), labels.where("false"))).count() == 0


def test_language_names_each_row_once(docs):
    known = docs.sparkSession.createDataFrame([(1, STORY, "xx"), (1, STORY, "xx"), (2, "a b c", "yy"), (3, "a b c", "yy"), (4, None, "yy"), (None, "a", "xx")], "doc_id long, text string, lang string")
    asked = docs.select("doc_id", "text", F.lit(None).cast("string").alias("declared"), F.lit("h").alias("host"), F.lit(None).cast("string").alias("suffix"))
    rows = language.identify_languages(asked, language.fit_languages(known)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert {r.language for r in rows if r.doc_id == 5} == {"und"}
    assert len({(r.language, r.probability) for r in rows if r.doc_id in (6, 7)}) == 1


def test_near_duplicates_take_one_text_for_each_id(docs):
    """Of the two texts under id 2, the greater one counts, which is like that of id 1."""
    assert outcomes(jaccard.near_duplicate_groups(docs), "n_shingles", "component_id") == Counter(
        [(1, 36, 1), (2, 37, 1), (None, 36, 1), (5, 0, 5), (6, 1, 6), (7, 1, 6), (8, 2, 8)]
    )
