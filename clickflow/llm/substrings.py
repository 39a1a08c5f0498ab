"""Removal of passages that already occurred earlier in the corpus.

A passage counts from `least` words on. Every window of that many words contains an anchor:
the word sequence with the smallest hash in it. Equal windows have equal anchors, so only
windows whose anchor occurs more than once are looked at, about a quarter of a typical
corpus. Of those, all but the first occurrence mark their words for removal.

Consecutive windows with the same anchor form a stretch. Copies of a whole stretch are found
first, by one hash each. Only where a stretch occurs first are its windows compared one by one:
the first occurrence of any window lies in such a stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import one_row_each, written
from clickflow.llm.words import Words, find_words, places, sequence_hashes, stretch_hashes, text_slices

ANCHOR_WORDS = 6


def window_anchors(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of `least` words: its anchor's hash and place, and the index of its first word."""
    parts, starts = sequence_hashes(words, ANCHOR_WORDS)
    span = least - ANCHOR_WORDS + 1
    counts = np.maximum(np.diff(words.first) - least + 1, 0)
    firsts = places(words.first[:-1], counts)
    if not len(firsts):
        return parts[:0], firsts, firsts
    at = np.searchsorted(starts, firsts)
    offset = np.empty(len(at), dtype=np.int64)
    seen = sliding_window_view(parts, span)
    for i in range(0, len(at), 1 << 16):
        offset[i : i + (1 << 16)] = seen[at[i : i + (1 << 16)]].argmin(axis=1)
    return parts[at + offset], at + offset, firsts


def anchors_of(least: int):
    """Per document: number of words, a digest of all its words, and its anchors, one for each place that is one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                words = find_words(data, bounds)
                anchors, at, firsts = window_anchors(words, least)
                new = np.ones(len(at), dtype=bool)
                new[1:] = at[1:] != at[:-1]
                ends = np.searchsorted(firsts[new], words.first).astype(np.int32)
                raw = data.tobytes()
                digests = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(digests)), pa.array(np.diff(words.first)), pa.array(digests), pa.ListArray.from_arrays(ends, anchors[new].view(np.int64))],
                    ["doc_id", "n_words", "words_sha256", "anchors"],
                )

    return find


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to other tasks."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        packed = [packer.compress((text.as_py() or "").encode()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def seen_before(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash also stands further ahead."""
    before = np.ones(len(hashes), dtype=bool)
    before[np.unique(hashes, return_index=True)[1]] = False
    return before


def occurrences(doc_id: int, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
    arrays = [np.full(len(starts), doc_id), starts.astype(np.int32), sizes.astype(np.int32), hashes.view(np.int64), before]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["doc_id", "start", "size", "hash", "before"])


OCCURRENCES = "doc_id long, start int, size int, hash long, before boolean"


def suspect_stretches(least: int):
    """Every stretch of windows around one of the document's `repeated` anchors: first word, number of windows, hash, and whether the document had it `before`."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, packed, repeated in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2), strict=True):
                data = np.frombuffer(unpacker.decompress(packed), dtype=np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                anchors, at, firsts = window_anchors(words, least)
                found = np.isin(anchors, repeated.values.to_numpy().view(np.uint64))
                _, begin, sizes = np.unique(at[found], return_index=True, return_counts=True)
                starts = firsts[found][begin]
                hashes = stretch_hashes(words, starts, starts + sizes - 1 + least)
                yield occurrences(doc_id, starts, sizes, hashes, seen_before(hashes))

    return find


def remaining_windows(least: int):
    """Every window around one of the document's `repeated` anchors, but for those in the stretches that `starts` and `sizes` tell."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc_id, packed, repeated, starts, sizes in zip(*(column.to_pylist() for column in batch.columns[:2]), *batch.columns[2:], strict=True):
                data = np.frombuffer(unpacker.decompress(packed), dtype=np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                anchors, _, firsts = window_anchors(words, least)
                found = np.isin(anchors, repeated.values.to_numpy().view(np.uint64))
                hashes = sequence_hashes(words, least)[0][found]
                left = np.ones(len(anchors), dtype=bool)
                left[places(starts.values.to_numpy().astype(np.int64), sizes.values.to_numpy().astype(np.int64))] = False
                left = left[found]
                yield occurrences(doc_id, firsts[found][left], np.ones(int(left.sum())), hashes[left], seen_before(hashes)[left])

    return find


def later_occurrences(found: DataFrame, name: str) -> DataFrame:
    """`doc_id`, `start` and `size` of every stretch or window that also starts earlier.

    A passage that very many documents share is one key. Only its smallest and greatest id are
    gathered. They are written first, as Spark only splits a skewed join between plain tables.
    """
    once = found.where("not before")
    shared = once.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    elsewhere = once.join(written(shared, f"shared-{name}"), "hash").where("doc_id > first_id")
    return elsewhere.select("doc_id", "start", "size").union(found.where("before").select("doc_id", "start", "size"))


def by_document(places_: DataFrame) -> DataFrame:
    """`starts` and `sizes` of each document."""
    return places_.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("at")).select("doc_id", F.col("at.start").alias("starts"), F.col("at.size").alias("sizes"))


def kept_text(data: np.ndarray, words: Words, kept: np.ndarray) -> bytes:
    """The text without the words that are not `kept`, each with the white space after it; all else stays as it is."""
    keep = np.ones(len(data), dtype=bool)
    at = np.flatnonzero(~kept)
    nexts = np.append(words.begin[1:], len(data))
    keep[places(words.begin[at], nexts[at] - words.begin[at])] = False
    return data[keep].tobytes()


def without_windows(least: int):
    """What is left of each document without the words in any of the windows: `sizes` windows from each of `starts` on."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            removed, texts, digests = [], [], []
            for packed, starts, sizes in zip(batch.column(1).to_pylist(), *batch.columns[2:], strict=True):
                data = np.frombuffer(unpacker.decompress(packed), dtype=np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                edges = np.zeros(len(words.begin) + 1, dtype=np.int64)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + sizes.values.to_numpy() - 1 + least, -1)
                kept = np.cumsum(edges[:-1]) == 0
                text = kept_text(data, words, kept)
                removed.append(len(kept) - int(kept.sum()))
                texts.append(text.decode())
                digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(texts, pa.string()), pa.array(digests, pa.string())], ["doc_id", "n_removed", "kept_text", "kept_sha256"])

    return remove


def repeated_passages(docs: DataFrame, least: int = 20) -> tuple[DataFrame, DataFrame]:
    """What to remove from `docs` (`doc_id`, `text`). Rows that repeat a `doc_id` count as one, see `one_row_each`.

    Words are runs of anything but ASCII white space. A word goes if a window of `least` words
    around it also starts earlier: in a document with a smaller id, or further ahead in the
    same one. Windows are judged on the input.

    Returns two tables: all documents with `n_words` and `words_sha256`, a digest of their words
    joined by one space; and the documents that lose words, with `n_removed`, `kept_text`, in which
    all other words keep the white space between them, and `kept_sha256`. A null text has no words. Documents without an id only appear in the first.
    """
    own = one_row_each(docs.select(F.col("doc_id").cast("long"), "text"))
    summary = written(own.mapInArrow(anchors_of(least), "doc_id long, n_words long, words_sha256 string, anchors array<long>"), "passage-anchors")
    anchors = summary.where("doc_id is not null").select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = written(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    repeating = anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))
    packed = own.mapInArrow(packed_texts, "doc_id long, packed binary")
    suspects = written(packed.join(repeating, "doc_id"), "repeating-documents").select("doc_id", "packed", "repeated")
    stretches = written(suspects.mapInArrow(suspect_stretches(least), OCCURRENCES), "suspect-stretches")
    copied = written(later_occurrences(stretches, "stretches"), "copied-stretches")
    none = F.array().cast("array<int>")
    marked = suspects.join(by_document(copied), "doc_id", "left").select(*suspects.columns, F.coalesce("starts", none).alias("starts"), F.coalesce("sizes", none).alias("sizes"))
    windows = written(marked.mapInArrow(remaining_windows(least), OCCURRENCES), "suspect-windows")
    later = by_document(copied.union(later_occurrences(windows, "windows")))
    changed = suspects.select("doc_id", "packed").join(later, "doc_id").select("doc_id", "packed", "starts", "sizes")
    return summary.drop("anchors"), changed.mapInArrow(without_windows(least), "doc_id long, n_removed long, kept_text string, kept_sha256 string")
