"""Groups of near-duplicate documents: a similarity join on shingles of words.

Jaccard distance is a metric, but nearly all documents lie at distance 1 from any fixed
pivot, where the triangle inequality excludes nothing. So documents first fall into regions
by minimum hashes of their shingles, and each region has its own pivot. Documents close to
the pivot are one group at once. What remains are pairs of different groups within a region;
those whose distances to the pivot differ too much cannot be close, and the rest is compared
exactly. Documents with equal shingles are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected
from clickflow.llm.tables import one_row_each, written
from clickflow.llm.words import find_words, mixed, sequence_hashes, text_slices, whole_hashes

SHINGLE_WORDS = 5
#: Regions of each document, and hashes that make one. Two documents with Jaccard similarity s
#: miss each other with probability (1 - s**HASHES)**REGIONS: 1 in 20 million at 0.75.
REGIONS = 44
HASHES = 4

#: Numbers of 64 bits in a sketch. Each shingle flips one bit, so two sketches differ in no more bits than their sets in shingles.
SKETCH_LONGS = 16


def document_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and how many each has.

    A text with fewer words than a shingle has its whole word sequence as one; a text without words has none.
    """
    words = find_words(data, bounds, lower=True)
    hashes, starts = sequence_hashes(words, SHINGLE_WORDS)
    owner = np.searchsorted(words.first[1:], starts, side="right")
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        hashes, owner = np.concatenate((hashes, whole_hashes(words)[short])), np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(sizes))


def region_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`REGIONS` keys for each non-empty set: each combines the minima of `HASHES` random orders of its shingles."""
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    factors = np.random.default_rng(5).integers(1, 1 << 32, size=(REGIONS, HASHES), dtype=np.uint64) | np.uint64(1)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), REGIONS), dtype=np.uint64)
    for region in range(REGIONS):
        for factor in factors[region]:
            turned = small * np.uint32(factor)
            turned ^= turned >> np.uint32(15)
            turned *= np.uint32(0x2C1B3C6D)
            keys[:, region] = mixed(keys[:, region] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(turned, starts) + np.uint64(region))
    return keys


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles, a hash of their set, and region keys of each document."""
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            hashes, sizes = document_shingles(data, bounds)
            filled = np.flatnonzero(sizes)
            keys, whole = np.zeros((0, REGIONS), np.uint64), np.zeros(len(sizes), np.uint64)
            if len(filled):
                keys = region_keys(hashes, sizes)
                whole[filled] = mixed(np.add.reduceat(mixed(hashes), (np.cumsum(sizes) - sizes)[filled]))
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, REGIONS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)), pa.array(sizes), pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))], ["doc_id", "n_shingles", "set_hash", "regions"]
            )


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each document, and a sketch of them."""
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            hashes, sizes = document_shingles(data, bounds)
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            bits = SKETCH_LONGS * 64
            flipped = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=len(sizes) * bits) & 1
            sketches = np.packbits(flipped.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)), pa.ListArray.from_arrays(ends, hashes.view(np.int64)), pa.ListArray.from_arrays(np.arange(0, len(sketches) + 1, SKETCH_LONGS, dtype=np.int32), sketches)],
                ["doc_id", "shingles", "sketch"],
            )


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `shared` and `either`, the sizes of the intersection and union of the shingles of `a` and `b`."""
    ours, theirs = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    met = pairs.join(ours, "a").join(theirs, "b").withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
    return met.withColumn("either", F.size("a_set") + F.size("b_set") - F.col("shared")).drop("a_set", "b_set")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest id that similar documents lead to, for every document.

    Two documents are similar when they share `percent` of the distinct shingles that either
    has. Documents whose text is null, empty or without words are similar to none. Documents
    with equal texts form one group. Rows that repeat an id count as one, see `one_row_each`;
    those without an id are told the group that their text belongs to.
    """
    docs = one_row_each(docs.select(F.col("doc_id").cast("long"), "text"))
    close = F.col("shared") * 100 >= F.col("either") * percent
    signed = written(docs.mapInArrow(signatures, "doc_id long, n_shingles long, set_hash long, regions array<long>"), "signatures")
    same_set = ["n_shingles", "set_hash"]
    firsts = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    placed = signed.join(firsts.withColumnRenamed("first_id", "doc_id"), [*same_set, "doc_id"], "left_semi").select("doc_id", "n_shingles", F.explode("regions").alias("region"))
    pivots = placed.groupBy("region").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members")).where("members > 1").drop("members")
    regions = written(placed.join(pivots, "region"), "regions")
    involved = regions.select("doc_id").union(regions.select("pivot")).distinct()
    texts = docs.join(involved, "doc_id", "left_semi")
    sets = written(texts.mapInArrow(shingle_sets, "doc_id long, shingles array<long>, sketch array<long>"), "shingle-sets")
    to_pivot = written(compared(regions.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), sets), "pivot-distances")
    groups = written(connected(to_pivot.where(close).select("a", "b")), "groups")
    across = compared(unsettled_pairs(regions, to_pivot, groups, sets, percent), sets).where(close).select("a", "b")
    groups = connected(as_links(groups).union(across))
    members = firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(members, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def mixed_regions(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """The regions whose documents are not all of one group yet, with each document's `component`."""
    grouped = regions.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_ = grouped.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return grouped.join(open_.select("region"), "region", "left_semi")


def unsettled_pairs(regions: DataFrame, to_pivot: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (`a`, `b`) that share a region but not yet a group, and that may be close by their distances to the pivot, sizes and sketches.

    Each test only leaves out pairs that cannot be close.
    """
    distance = to_pivot.select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"), (1 - F.col("shared") / F.col("either")).alias("distance"))
    far = mixed_regions(regions, groups).join(distance, ["doc_id", "pivot"]).join(sets.select("doc_id", "sketch"), "doc_id")
    kept = ("doc_id", "n_shingles", "distance", "component", "sketch")
    open_ = written(far.select("region", *kept), "mixed-regions")
    ours, theirs = (open_.select(*(F.col(c).alias(f"{side}_{c}") for c in ("region", *kept))) for side in "ab")
    both = F.col("a_n_shingles") + F.col("b_n_shingles")
    flipped = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    may_be_close: Column = (
        (F.col("a_component") < F.col("b_component"))
        & (F.abs(F.col("a_distance") - F.col("b_distance")) <= 1 - percent / 100 + 1e-9)
        & (F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent)
        & (flipped * (100 + percent) <= both * (100 - percent))
    )
    return ours.join(theirs, (F.col("a_region") == F.col("b_region")) & may_be_close).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()
