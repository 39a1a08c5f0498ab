"""Moves, baskets, influence and recommendations against plain Python versions, on rows made up for the tests."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from clickflow.operators import influence, recommendations, relations
from clickflow.sources.tables import SCHEMAS


def actions(spark, rows):
    names = [field.split()[0] for field in SCHEMAS["user_visit_action"].split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], SCHEMAS["user_visit_action"])


@pytest.mark.parametrize("slice_seconds", [6 * 3600, 50, 1])
def test_moves_do_not_depend_on_where_sessions_are_cut(spark, monkeypatch, slice_seconds):
    monkeypatch.setattr(relations, "SLICE_SECONDS", slice_seconds)
    rng = random.Random(3)
    steps = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(600), rng.randrange(4)) for _ in range(400)]
    rows = [{"session_id": s, "page_id": p, "action_time": f"2026-03-01 00:{t // 60:02}:{t % 60:02}"} for s, t, p in steps]
    odd = [{"session_id": 1, "page_id": 9, "action_time": "2026-03-01"}, {"session_id": 4, "page_id": 7, "action_time": "2026-03-01 00:00:00"}]
    views, moves = Counter({7: 1}), Counter()
    for _, session in groupby(sorted(set(steps)), key=lambda step: step[0]):
        pages = [page for page, _ in groupby(page for _, _, page in session)]
        views.update(pages)
        moves.update(zip(pages, pages[1:]))
    got = {(r[0], r[1]): tuple(r)[2:] for r in relations.page_conversion(actions(spark, rows + rows[:30] + odd)).collect()}
    assert got == {(a, b): (n, views[a], n / views[a]) for (a, b), n in moves.items()}


@pytest.mark.parametrize("block", [1000, 3])
def test_pairs_of_large_baskets_are_counted_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(relations, "BASKET_BLOCK", block)
    rng = random.Random(4)
    baskets = {s: {rng.randrange(30) for _ in range(20 if s == 0 else 4)} for s in range(25)} | {99: {77}}
    rows = [{"session_id": s, "pay_product_ids": ",".join(map(str, items)) + ", x,"} for s, items in baskets.items()]
    pairs = Counter(pair for items in baskets.values() for a, b in combinations(items, 2) for pair in [(a, b), (b, a)])
    sizes = Counter(item for items in baskets.values() for item in items)
    want = set()
    for product in sizes:
        best = sorted((-n, other) for (one, other), n in pairs.items() if one == product)[:5]
        want |= {(product, i + 1, other, -n, sizes[product], -n / sizes[product]) for i, (n, other) in enumerate(best)}
    got = relations.bought_together(actions(spark, rows + rows[:5] + [{"session_id": 1}])).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_suggestions_are_what_most_friends_list(spark, capsys):
    rng = random.Random(7)
    lists = {u: {int(40 * rng.random() ** 2) for _ in range(rng.randrange(1, 9))} for u in range(30)} | {50: {50, 1}, 51: {99}}
    lines = [f"{u}," + "  ".join(map(str, friends)) + " x" for u, friends in lists.items()]
    odd = ["user,1 2", "7", "", None, "52,", ",1 2", *lines[:9], "0," + " ".join(map(str, lists[0]))]
    want = set()
    for user, friends in lists.items():
        common = Counter(c for friend in friends for c in lists.get(friend, ()) if c != user and c not in friends)
        best = sorted((-n, c) for c, n in common.items())[:3]
        want |= {(user, rank, c, -n) for rank, (n, c) in enumerate(best, 1)}
    suggestions = relations.friend_suggestions(spark.createDataFrame([(line,) for line in lines + odd], "value string"), 3)
    got = suggestions.collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    suggestions.explain()
    assert "count(" in (plan := capsys.readouterr().out) and "partial_count" not in plan  # no table of nearly all suggestions in each task


def exact_influence(lists):
    people = sorted(set(lists) | {friend for friends in lists.values() for friend in friends})
    passed = np.zeros((len(people), len(people)))
    for i, person in enumerate(people):
        friends = lists.get(person, set()) - {person} or set(people)
        passed[[people.index(friend) for friend in friends], i] = 1 / len(friends)
        if not lists.get(person, set()) - {person}:
            passed[:, i] = 1 / len(people)
    scores = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, scores))


def test_influence_is_within_one_percent_of_the_exact_scores(spark):
    rng = random.Random(6)
    lists = {u: {int(40 * rng.random() ** 2) for _ in range(rng.randrange(1, 6))} for u in range(0, 30)}
    lists |= {50: set(), 51: {51}, 60: {61}, 61: {60}}  # no friends, only oneself, a closed pair
    lines = [f"{u}," + "  ".join(map(str, friends)) + " x" for u, friends in lists.items()]
    odd = ["user,friends", "7", "", None, lines[3], "a,1 2"]
    got = {r.user_id: r for r in influence.influence(spark.createDataFrame([(line,) for line in lines + odd], "value string")).collect()}
    want = exact_influence(lists)
    assert got.keys() == want.keys()
    assert sum(r.score for r in got.values()) == pytest.approx(1)
    for person, score in want.items():
        assert got[person].score == pytest.approx(score, rel=0.01)
        assert got[person].listed_by == sum(person in friends and u != person for u, friends in lists.items())


def test_influence_without_any_list(spark):
    assert influence.influence(spark.createDataFrame([], "value string")).collect() == []
    (row,) = influence.influence(spark.createDataFrame([("5,",)], "value string")).collect()
    assert tuple(row) == (5, 1.0, 0)


def test_recommendations_keep_to_the_interests_of_similar_users(spark):
    rng = random.Random(8)
    kinds = ["click_product_id", "order_product_ids", "pay_product_ids"]
    rows = [{"date": f"2026-03-0{rng.randrange(1, 9)}", "user_id": u, rng.choice(kinds): str(2 * rng.randrange(30) + u % 2)} for u in range(120) for _ in range(8)]
    rows += [{"date": "2026-03-01", "user_id": 0, "pay_product_ids": ",".join(map(str, range(0, 50, 2)))}]  # five of its half are left
    rows += [{"date": "2026-03-01", "user_id": 1, "pay_product_ids": ",".join(map(str, range(57)))}]  # fewer than ten are left at all
    late = [{"date": "2026-03-24", "user_id": 500, "click_product_id": "1"}, {"date": "soon", "user_id": 501, "click_product_id": "1"}]
    got = recommendations.recommend_products(actions(spark, rows + late), "2026-03-24").collect()
    known = {int(p) for row in rows for kind in kinds if row.get(kind) for p in row[kind].split(",")}
    by_user = {u: sorted((r.rank, r.product_id) for r in got if r.user_id == u) for u in {r.user_id for r in got}}
    assert by_user.keys() == set(range(120))
    for user, best in by_user.items():
        paid = {int(p) for row in rows if row["user_id"] == user for p in (row.get("pay_product_ids") or "").split(",") if p}
        size = min(10, len(known - paid))
        assert [rank for rank, _ in best] == list(range(1, size + 1))
        assert len({product for _, product in best} & (known - paid)) == size
    own = [product % 2 == user % 2 for user, best in by_user.items() if user > 1 for _, product in best]
    assert sum(own) >= 0.9 * len(own)
    assert {product for _, product in by_user[0]} >= {p for p in known if p % 2 == 0} - set(range(0, 50, 2)) - {
        int(p) for row in rows if row["user_id"] == 0 for p in (row.get("pay_product_ids") or "").split(",") if p}


def test_no_recommendations_without_a_history(spark):
    assert recommendations.recommend_products(actions(spark, [{"date": "2026-03-24", "user_id": 1, "click_product_id": "1"}]), "2026-03-24").collect() == []


def test_long_lists_travel_in_rows_of_bounded_length(spark):
    friends = spark.range(2500).selectExpr("7L AS user_id", "id + 100 AS friend_id").union(spark.createDataFrame([(8, 7)], "user_id long, friend_id long"))
    rows = influence.friend_lists(friends).collect()
    long = [r for r in rows if r.user_id == 7]
    assert len(long) == 3 and max(len(r.friend_ids) for r in long) < 1.2 * influence.FRIENDS_PER_ROW
    assert sorted(x for r in long for x in r.friend_ids) == list(range(100, 2600)) and {r.share for r in long} == {1 / 2500}
    assert [(r.share, r.friend_ids) for r in rows if r.user_id == 8] == [(1.0, [7])]


def test_best_products_are_found_among_the_longest_factors():
    rng = np.random.default_rng(5)
    users, products = rng.normal(size=(300, 4)), rng.normal(size=(5000, 4)) * rng.exponential(size=(5000, 1))
    lengths = np.linalg.norm(products, axis=1)
    order = np.argsort(-lengths)
    products, lengths, ids = products[order], lengths[order], order.astype(np.int32)
    want = ids[np.argsort(-(users @ products.T), axis=1)[:, :20]]
    best, settled = recommendations.best_of_leading(users, products, np.append(lengths, -1.0), ids, 20)
    assert settled.all() and (best == want).all()
    best, settled = recommendations.best_of_leading(users, products[:500], lengths[:501], ids[:500], 20)
    assert settled.any() and (best[settled] == want[settled]).all()
    assert not recommendations.best_of_leading(users, products[:10], lengths[:11], ids[:10], 20)[1].any()
