"""The embedding join against all pairs, on vectors made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import neighbours


def all_links(vectors, labels, least=0.93):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= least) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(close, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        lower = np.minimum(root, np.where(close, root[None, :], len(unit)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return close.sum(axis=1), root


@pytest.mark.parametrize("block_rows, most_pairs", [(1000, 1 << 22), (40, 500)])
def test_links_of_small_and_very_large_groups(spark, monkeypatch, block_rows, most_pairs):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "MOST_PAIRS", most_pairs)
    rng = np.random.default_rng(8)
    crowd = rng.normal(size=32) + rng.normal(size=(300, 32)) * 0.2
    pairs = np.repeat(rng.normal(size=(150, 32)), 2, axis=0) + rng.normal(size=(300, 32)) * 0.15
    vectors = np.concatenate((crowd, pairs, rng.normal(size=(300, 32)), crowd[:9]))
    labels = np.arange(len(vectors)) // 2 % 2
    labels[:300] = labels[-9:] = 0
    frame = spark.createDataFrame([(i, v.tolist(), int(k), 1.5) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int, codes double").repartition(3)
    got = sorted(neighbours.near_duplicates(frame).collect())
    links, root = all_links(vectors, labels)
    found = np.array([r.n_links for r in got])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert np.mean([r.component_id for r in got] == root) > 0.98
    assert neighbours.near_duplicates(frame.where("false")).count() == 0


def test_repeated_ids_lengths_and_extreme_numbers(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1.0, 1.0, 0.0]), (4, [1.0]), (5, [3.0]), (6, [1.0, -1.0]), (6, [1.0, -1.0]), (7, [2.0, -2.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in neighbours.near_duplicates(frame).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 2, 6), (6, 2, 6), (7, 2, 6)]


def test_unrelated_vectors_of_one_label_take_seconds(spark):
    rng = np.random.default_rng(1)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(10_000, 64)))], "vec_id long, embedding array<double>").withColumn("label", F.lit(1))
    frame.count()
    began = time.monotonic()
    assert neighbours.near_duplicates(frame).where("n_links > 0").count() == 0
    assert time.monotonic() - began < 60
