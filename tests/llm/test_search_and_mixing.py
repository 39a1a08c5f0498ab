"""Ranked search, mixing of sources and the conversation trie against brute force. All texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import conversations, mixing, search, totals

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(search.UPPER, search.UPPER.lower())


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_documents(docs, items, most):
    """Every document scored for every item, one by one."""
    held = [(key, Counter(terms(text))) for key, text in docs]
    documents, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    out = []
    for item, text in items:
        scored = []
        for key, c in held:
            held_back = 75 + 25 * sum(c.values()) * documents // max(1, length)
            weight = lambda term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
            score = sum(weight(term) * (10**9 * c[term] // (1000 * c[term] + 12 * held_back)) for term in terms(text) if term in c)
            scored += [(-score, key)] if score > 0 and key is not None else []
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [200_000, 3])
def test_search_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = np.random.default_rng(1)
    texts = [None, "", "!!", "Été\x85de l'été", "one-two THREE", "x" * 5000, "two " * 4000, *(" ".join(f"w{x}" for x in rng.zipf(1.5, 30) % 40) for _ in range(60))]
    docs = [*enumerate(texts), (70, "same words"), (71, "same words"), (71, "same words"), (None, "same words w1")]
    items = [(1, "w1 w2 w2, w3"), (2, "Same"), (3, "été two"), (4, None), (5, "..."), (6, "unheard"), (None, "w1"), (7, "w7 w8"), (8, "W9 w1")]
    frame = spark.createDataFrame([(k, t, 0.5) for k, t in docs], "doc_id long, text string, score double").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search.rank_documents(frame, queries, most=7)
    assert sorted(map(tuple, got.collect())) == best_documents(docs, [x for x in items if x[0] is not None], 7)
    assert search.rank_documents(frame.where("false"), queries).count() == 0
    assert search.rank_documents(frame, queries.where("false")).count() == 0


def test_running_totals_of_a_large_and_a_null_group(spark):
    rows = [(None if i % 3 == 0 else i % 2, (i * 37) % 500, i % 7) for i in range(500)]
    frame = spark.createDataFrame(rows, "k int, o int, v int").repartition(6)
    ahead, numbers = Counter(), Counter()
    want = []
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        want.append((k, o, v, ahead[k], numbers[k]))
        ahead[k] += v
        numbers[k] += 1
    got = totals.running_totals(frame, ["k"], ["o"], {"total": F.col("v"), "number": F.lit(1)})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_blind_draws_follow_the_hypergeometric_distribution(spark):
    draw = mixing.blind_draw(F.lit(30).cast("long"), F.lit(50).cast("long"), F.lit(20).cast("long"), (F.col("id") + 0.5) / 4000)
    got = Counter(r[0] for r in spark.range(4000).select(draw).collect())
    for good in range(21):
        share = math.comb(30, good) * math.comb(50, 20 - good) / math.comb(80, 20)
        assert abs(got[good] - 4000 * share) <= 1.01
    edges = [(0, 0, 0), (5, 0, 3), (0, 5, 3), (4, 3, 7), (1, 10**9, 5 * 10**8)]
    frame = spark.createDataFrame([(*e, 0.7) for e in edges], "g long, b long, d long, u double")
    assert [r[0] for r in frame.select(mixing.blind_draw(F.col("g"), F.col("b"), F.col("d"), F.col("u"))).collect()] == [0, 3, 0, 4, 1]


def test_mix_meets_its_targets_and_shares_blocks_among_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 512)
    sizes = {"a": 900, "B": 40, "c": 300, None: 200}
    rows = [(i, s, " ".join(["w"] * (1 + i % 9))) for s, n in sizes.items() for i in range(n)]
    rows += [(9000, "a", None), (9001, "a", " \n"), (9002, "c", "long " * 700), (9003, "c", "twice here"), (9003, "c", "twice here"), (None, "c", "no id")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, taken int").repartition(4)
    documents, mix = mixing.mix_documents(frame, (1, 2, 3), 3)
    taken = mixing.words_taken(documents, mix).collect()
    total, words = sum(r["size"] for r in taken), Counter()
    for _, source, text in rows:
        words[source] += len((text or "").split())
    targets = {"B": 3 * words["B"]}  # too small for its share, which is 1 of 7
    targets |= {s: (total - targets["B"]) * w / 6 for s, w in (("a", 2), ("c", 3), (None, 1))}
    of_size = {n: s for s, n in words.items()}
    got = defaultdict(int)
    for row in taken:
        source = of_size[row.source_size]
        assert len(taken) == len(rows) and 0 <= row.taken <= 3 * row["size"] and abs(row.target - targets[source]) < 1e-6
        got[source] += row.taken
    assert all(abs(got[s] - t) <= 0.5 for s, t in targets.items())
    pieces = mix.collect()
    shards = defaultdict(list)
    for p in pieces:
        shards[p.shard].append(p)
    assert len(shards) == 16 and all(sorted(p.place for p in own) == list(range(len(own))) for own in shards.values())
    held = [sum(p.words for p in own) for own in shards.values()]
    assert max(held) - min(held) <= 16 * 5
    again = mixing.mix_documents(frame.repartition(2), (1, 2, 3), 3)[1]
    shown = lambda rows_: sorted((p.shard, p.place, p.doc_id or -1, p.start, p.words) for p in rows_)
    assert shown(again.collect()) == shown(pieces)


def test_mix_by_named_weights_and_of_nothing(spark):
    frame = spark.createDataFrame([(i, s, "w w w w") for i, s in enumerate("ab" * 50)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    documents = mixing.words_taken(*mixing.mix_documents(frame, weights, most=5)).groupBy("doc_id", "size").agg(F.sum("taken").alias("taken")).collect()
    assert {(r.doc_id % 2, r.taken) for r in documents} == {(0, 8), (1, 0)}
    documents, mix = mixing.mix_documents(frame.where("false"))
    assert (documents.count(), mix.count()) == (0, 0)
    documents, mix = mixing.mix_documents(frame.withColumn("text", F.lit("")))
    assert (documents.count(), mix.count()) == (100, 0)


def trie_rows(turns, others=()):
    """The rows of the trie, by listing the members of every beginning."""
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    said = {c: [x[1:] for x in sorted(rows)] for c, rows in said.items()} | {c: [] for c in others}
    members, children, rows = defaultdict(list), defaultdict(list), {}
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves = sum(rows[k][5] for k in children[node]) or 1
        saved = sum(rows[k][6] for k in children[node]) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in own if len(said[c]) == len(node))
        rows[node] = (own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("piece_arcs", [1024, 2])
def test_trie_equals_brute_force(spark, monkeypatch, piece_arcs):
    monkeypatch.setattr(conversations, "PIECE_ARCS", piece_arcs)
    monkeypatch.setattr(conversations, "JOINED_IDS", 2)
    rng = np.random.default_rng(4)
    turns = [(c, t, "ab"[t % 2], f"text {x}") for c in range(60) for t, x in enumerate(rng.integers(0, 2, rng.integers(1, 7)))]
    turns += [(100 + c, 0, "a", "text 1") for c in range(9)] + [(200, t, "a", "on and on") for t in range(40)]
    turns += [(300, None, None, None), (300, 1, "a", None), (300, 1, "a", None), (300, 1, "a", "é\U0001F600"), (None, 1, "a", "lost"), (-5, 0, "a", "text 1")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    silent = spark.createDataFrame([(400,), (3,), (None,), (401,)], "conv_id long")
    others = [c for c in (400, 401)]
    assert sorted(map(tuple, conversations.prefix_trie(frame, silent).collect()), key=str) == trie_rows(turns, others)
    assert conversations.prefix_trie(frame.where("false")).count() == 0
    assert sorted(map(tuple, conversations.prefix_trie(frame.where("false"), silent).collect())) == trie_rows([], [3, *others])
