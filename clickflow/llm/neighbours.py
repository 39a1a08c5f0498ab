"""Near-duplicate embeddings: vectors of one label with a high cosine.

Vectors are rotated at random (sign flips and fast Hadamard transforms) and hashed to the
nearest corner of a cross-polytope, that is to their largest coordinate and its sign. Each
table combines several such hashes, more of them the more vectors there are, so buckets stay
small; besides its own bucket a vector also lies in those that it nearly fell into. Only short
sketches meet in the buckets. Vectors are fetched where sketches say that they may be close, and
compared exactly. Equal vectors are compared once, and large buckets are cut into blocks that are
compared in different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected
from clickflow.llm.tables import written
from clickflow.llm.words import mixed

#: At least so many hash tables; more where each combines many hashes.
TABLES = 10
BLOCK_ROWS = 1000
SEED = 20
#: Signs of so many random projections make a sketch. Vectors at an angle of x degrees differ in x / 180 of them on average.
SKETCH_BITS = 256
#: Pairs looked at together in a task, and from which number of rows on a bucket is compared by one matrix product.
MOST_PAIRS = 1 << 22
PRODUCT_ROWS = 64


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
        step *= 2
    return x


def padded_width(width: int) -> int:
    return 1 << max(1, (width - 1).bit_length())


def hashes_needed(vectors: int, width: int) -> int:
    """How many hashes a table combines, so that a bucket holds a vector or so of unrelated ones."""
    return max(2, math.ceil(math.log(3 * max(1, vectors)) / math.log(2 * padded_width(width))))


def bucket_codes(vectors: np.ndarray, expected: int) -> np.ndarray:
    """For each unit vector (row) the codes of its buckets: in each table one, and one more for each of its hashes. `expected` is the number of all vectors."""
    width, hashes = padded_width(vectors.shape[1]), hashes_needed(expected, vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    tables = max(TABLES, 4 * hashes)
    signs = np.random.default_rng(SEED).choice((-1.0, 1.0), size=(tables, hashes, 3, width))
    codes = np.zeros((len(vectors), tables, hashes + 1), dtype=np.uint64)
    each = np.arange(len(vectors))
    for table in range(tables):
        codes[:, table] = table
        for number, flips in enumerate(signs[table]):
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            size[each, first] = -1
            second = size.argmax(axis=1)
            corner = np.repeat((2 * first + (turned[each, first] > 0))[:, None], hashes + 1, axis=1)
            corner[:, number + 1] = 2 * second + (turned[each, second] > 0)  # each further bucket takes one second choice
            codes[:, table] = mixed(codes[:, table] * np.uint64(0x9E3779B97F4A7C15) + corner.astype(np.uint64))
    return codes.reshape(len(vectors), -1).view(np.int64)


def sketches(vectors: np.ndarray) -> np.ndarray:
    """The signs of random projections, as 64-bit numbers."""
    planes = np.random.default_rng(SEED + 1).normal(size=(vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def most_differing_bits(least: float) -> int:
    """Sketches of vectors with a cosine of `least` differ in more bits less than once in a hundred million times."""
    share = math.acos(max(-1.0, min(1.0, least))) / math.pi
    return math.ceil(SKETCH_BITS * share + 6 * math.sqrt(SKETCH_BITS * share * (1 - share)) + 1)


def as_lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def as_rows(column: pa.ChunkedArray, count: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def unit_vectors(column: pa.Array, count: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(count, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers have no room
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hashed_vectors(expected: int):
    """Bucket codes and a sketch of every vector."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                vectors = unit_vectors(batch.column(1).take(rows), len(rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), as_lists(bucket_codes(vectors, expected)), as_lists(sketches(vectors))], ["vec_id", "codes", "sketch"])

    return find


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `bucket`, in tables of whole buckets that have about `MOST_PAIRS` pairs at most."""
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        parts = [*(rest.to_batches() if rest else []), *([batch] if batch is not None else [])]
        rest = None
        if not sum(map(len, parts)):
            continue
        table = pa.Table.from_batches(parts)
        bucket = table.column("bucket").to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]), len(bucket))
        whole = len(starts) - (1 if batch is None else 2)
        pairs = np.append(0, np.cumsum(np.diff(starts) ** 2))
        at = 0
        while at < whole:
            upto = min(whole, max(at + 1, int(np.searchsorted(pairs, pairs[at] + MOST_PAIRS, side="right")) - 1))
            yield table.slice(starts[at], starts[upto] - starts[at])
            at = upto
        if batch is not None:
            rest = table.slice(starts[whole])


def pairs_to_compare(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the pairs of each bucket, by their distance in the table. Rows of a bucket's two parts only meet across."""
    bucket, part, across = (table.column(c).to_numpy() for c in ("bucket", "part", "across"))
    i, shift = np.arange(len(bucket)), 1
    while len(i := i[i < len(bucket) - shift]) and len(i := i[bucket[i] == bucket[i + shift]]):
        wanted = i[~across[i] | (part[i] != part[i + shift])]
        yield wanted, wanted + shift
        shift += 1


def may_be_close(most: int):
    """The rows that have another one with a similar sketch in their bucket."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            sketch, close = as_rows(table.column("sketch"), len(table)).view(np.uint64), np.zeros(len(table), dtype=bool)
            for i, j in pairs_to_compare(table):
                near = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1) <= most
                close[i[near]] = close[j[near]] = True
            yield from table.drop_columns(["sketch"]).filter(pa.array(close)).to_batches()

    return find


def first_common(ours: np.ndarray, theirs: np.ndarray, probes: int) -> np.ndarray:
    """The smallest code that each pair of rows shares, of `probes` in each table; a pair counts only in that bucket."""
    lowest = np.full(len(ours), np.iinfo(np.int64).max)
    for i in range(0, ours.shape[1], probes):
        for a in range(i, i + probes):
            for b in range(i, i + probes):
                lowest = np.where(ours[:, a] == theirs[:, b], np.minimum(lowest, ours[:, a]), lowest)
    return lowest


def close_pairs(table: pa.Table, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of one bucket whose cosine is `least` or more."""
    bucket, part, across = (table.column(c).to_numpy() for c in ("bucket", "part", "across"))
    if len(table) >= PRODUCT_ROWS and bucket[0] == bucket[-1]:
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
        wanted = ~across[i] | (part[i] != part[j])
        return i[wanted], j[wanted]
    found = [(i[near], j[near]) for i, j in pairs_to_compare(table) if (near := np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least).any()]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def linked_vectors(least: float, expected: int):
    """Each vector's links in a bucket, and a smaller vector that it is connected with there."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_buckets(batches):
            bucket = whole.column("bucket").to_numpy()
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            sizes = np.diff(np.append(starts, len(bucket)))
            large = starts[sizes >= PRODUCT_ROWS], sizes[sizes >= PRODUCT_ROWS]
            small = whole.filter(pa.array(np.repeat(sizes < PRODUCT_ROWS, sizes)))
            for table in [small, *(whole.slice(at, size) for at, size in zip(*large, strict=True))]:
                widths = pc.list_value_length(table.column("embedding")).to_numpy()
                for width in np.unique(widths):
                    yield links_in(table.filter(pa.array(widths == width)), least, hashes_needed(expected, int(width)) + 1)

    return find


def links_in(table: pa.Table, least: float, probes: int) -> pa.RecordBatch:
    ids, copies, code = (table.column(c).to_numpy() for c in ("vec_id", "copies", "code"))
    codes = as_rows(table.column("codes"), len(ids))
    i, j = close_pairs(table, unit_vectors(table.column("embedding").combine_chunks(), len(ids)), least)
    links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for start in range(0, len(i), 1 << 18):
        a, b = i[start : start + (1 << 18)], j[start : start + (1 << 18)]
        counted = first_common(codes[a], codes[b], probes) == code[a]
        np.add.at(links, a[counted], copies[b[counted]])
        np.add.at(links, b[counted], copies[a[counted]])
    while len(i):
        low_root = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low_root)
        np.minimum.at(root, root[j], low_root)
        root = root[root]
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    while (root[root] != root).any():
        root = root[root]
    touched = (links > 0) | (root != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(x[touched]) for x in (ids, links, ids[root])], ["vec_id", "links", "root"])


def bucket_blocks(hashed: DataFrame) -> DataFrame:
    """A row for each vector and bucket that it shares; where a bucket has several parts, one for each other part."""
    key = ["label", "width", "code"]
    in_buckets = hashed.select("label", "width", "vec_id", "sketch", F.explode("codes").alias("code"))
    parts = in_buckets.groupBy(*key).count().where("count > 1").withColumn("parts", F.expr(f"1 + count div {BLOCK_ROWS}"))
    dealt = in_buckets.join(parts, key).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    bucket = F.xxhash64(*key, F.least("part", "other"), F.greatest("part", "other")).alias("bucket")
    return met.select(bucket, "vec_id", "code", "part", (F.col("part") != F.col("other")).alias("across"), "sketch")


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and component of every vector of (`vec_id`, `embedding`, `label`).

    Two vectors link when their labels are equal and their cosine is `least` or more. Returns
    `vec_id`, `n_links`, `component_id` (the smallest id reachable by links) and `kept`. A
    vector links with nothing if it or its label is null, or if it is empty, zero or has null
    or non-finite components; so do vectors of different lengths. Rows that repeat an id are
    vectors of their own, which link with each other if they are close.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding"), "label")
    distinct = written(rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    expected = distinct.count()
    codes = distinct.select("vec_id", "embedding").mapInArrow(hashed_vectors(expected), "vec_id long, codes array<long>, sketch array<long>")
    sizes = distinct.select("vec_id", "label", F.size("embedding").alias("width"))
    hashed = written(sizes.join(codes, "vec_id"), "hashed-vectors")
    in_order = lambda df: df.repartition("bucket").sortWithinPartitions("bucket")
    close = in_order(bucket_blocks(hashed)).mapInArrow(may_be_close(most_differing_bits(least)), "bucket long, vec_id long, code long, part long, across boolean")
    full = written(close, "close-sketches").join(hashed.select("vec_id", "codes"), "vec_id").join(distinct.select("vec_id", "embedding", "copies"), "vec_id")
    found = written(in_order(full).mapInArrow(linked_vectors(least, expected), "vec_id long, links long, root long"), "vector-links")
    joined = connected(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    first = distinct.select("label", "embedding", F.col("vec_id").alias("first_id"), "copies")
    first = first.join(counted.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
    linked = rows.where(sound).join(first, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
    )
    others = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))
