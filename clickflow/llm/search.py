"""Ranked search without an index: which documents match each of many queries best?

The terms of all queries make one automaton that finds them in a single pass over a text.
Each term is guarded by a space on either side, so it only matches whole terms. What a
document holds of them, and how common each is, decides the scores; each task passes on no
more than the best documents of a query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written
from clickflow.llm.words import places

#: Queries are answered in blocks with about so many terms, which is what an automaton holds.
BLOCK_TERMS = 200_000
#: Scores held at once in a task, for some documents and all queries of a block.
CELLS = 1 << 22
#: How soon repeated terms stop to count (in tenths), and how much long documents are held back (in hundredths).
SATURATION, LENGTH_SHARE = 12, 25
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_FOLD = bytes(b + 32 if chr(b) in UPPER else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: str) -> bytes:
    """The text's terms in lower case, each with spaces around it."""
    return b" " + text.encode().translate(_FOLD) + b" "


def query_terms(queries: DataFrame) -> DataFrame:
    """`item_id`, `term` and how often the item's text holds it (`times`). Repeated rows count once; different texts of one item count together."""
    lower = F.translate("text", UPPER, UPPER.lower())
    found = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return found.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("times"))


@dataclass
class Postings:
    """For each term, by number, the queries that hold it and how often: those from `first[t]` to `first[t + 1]`."""

    terms: list[str]
    item_ids: np.ndarray
    first: np.ndarray
    items: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[Row]) -> Postings:
        rows = sorted(rows, key=itemgetter("term", "item_id"))
        counts = Counter(row["term"] for row in rows)
        item_ids, items = np.unique([row["item_id"] for row in rows], return_inverse=True)
        return cls(list(counts), item_ids, np.concatenate(([0], np.cumsum(list(counts.values())))), items, np.array([row["times"] for row in rows]))


def matched_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """`doc_id`, the number of all terms of the text (`n_terms`), and which of `terms` it holds how often. Texts without terms are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        automaton.make_automaton()
        for batch in batches:
            sizes, terms_, times = [], [], []
            for text in batch.column(1):
                raw = folded(text.as_py() or "")
                space = np.frombuffer(raw, dtype=np.uint8) == 32
                found = Counter(map(itemgetter(1), automaton.iter(raw.decode("latin-1"))))
                sizes.append(np.count_nonzero(space[:-1] & ~space[1:]))
                terms_.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms_, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_terms long, terms array<int>, times array<long>").where("n_terms > 0")


def best_rows(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The indexes of the `most` best rows of each item: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, items))
    _, first, own = np.unique(items[order], return_index=True, return_inverse=True)
    return order[np.arange(len(order)) - first[own] < most]


def best_of_tasks(matches: DataFrame, postings: Postings, weights: np.ndarray, documents: int, length: int, most: int) -> DataFrame:
    """The `most` best documents of each query within each task's part of the documents."""
    shared = matches.sparkSession.sparkContext.broadcast((postings, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        width = len(wanted.item_ids)
        items, scores, ids = (np.zeros(0, dtype=np.int64) for _ in range(3))
        for whole in batches:
            for start in range(0, len(whole), max(1, CELLS // width)):
                batch = whole.slice(start, max(1, CELLS // width))
                own = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
                terms, times = (batch.column(c).flatten().to_numpy() for c in (2, 3))
                held_back = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column(1).to_numpy() * documents // length
                part = weight[terms] * (10**9 * times // (1000 * times + SATURATION * held_back[own]))
                sizes = wanted.first[terms + 1] - wanted.first[terms]
                at = places(wanted.first[terms], sizes)
                table = np.zeros((len(batch), width), dtype=np.int64)
                np.add.at(table.ravel(), np.repeat(own, sizes) * width + wanted.items[at], np.repeat(part, sizes) * wanted.times[at])
                least = np.partition(table, -most, axis=0)[-most] if len(batch) > most else 0
                rows, columns = np.nonzero(table >= np.maximum(least, 1))
                items, scores, ids = np.append(items, columns), np.append(scores, table[rows, columns]), np.append(ids, batch.column(0).to_numpy()[rows])
                kept = best_rows(items, scores, ids, most)
                items, scores, ids = items[kept], scores[kept], ids[kept]
        yield pa.RecordBatch.from_arrays([pa.array(wanted.item_ids[items], pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return matches.mapInArrow(rank, "item_id long, doc_id long, score long")


def ranked_block(docs: DataFrame, terms: list[Row], most: int) -> DataFrame:
    """The best documents for the queries of one block, given by rows of `query_terms`."""
    postings = Postings.of(terms)
    matches = written(matched_terms(docs, postings.terms), "matched-terms")
    documents, length = matches.agg(F.count("*"), F.sum("n_terms")).first()
    holders = np.zeros(len(postings.terms), dtype=np.int64)
    for term, count in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many as the block has terms
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders.tolist()], dtype=np.int64)
    found = best_of_tasks(matches.where("doc_id is not null"), postings, weights, documents, length or 1, most)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The `most` best documents (`doc_id`, `text`) for each query (`item_id`, `text`): `item_id`, `rank` from 1, `doc_id` and `score`.

    Terms are runs of letters, digits and anything beyond ASCII; only A-Z lose their case. The
    score is BM25 in whole numbers. Documents that share no term with a query are never listed,
    and equal scores go by ascending id. Null and empty texts have no terms. Rows that repeat a
    document are documents of their own; documents without an id only count in the statistics.
    Queries that repeat a row count once, those without an id or terms have no result.
    """
    terms = written(query_terms(queries), "query-terms")
    blocks = 1 + terms.count() // BLOCK_TERMS
    in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = docs.sparkSession.range(0).selectExpr("id item_id", "int(id) rank", "id doc_id", "id score")
    for block in range(blocks):
        if rows := terms.where(in_block == block).collect():
            found = found.union(ranked_block(docs, rows, most))
    return found
