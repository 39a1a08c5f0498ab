"""The fixity audit against archives put together in plain Python. All records are made up for the tests."""

import random
from collections import defaultdict

import pytest

from clickflow.llm import fixity


def archive(records):
    """What lies under each id, and where: ids in order, those without one as -1."""
    under = defaultdict(list)
    for record_id, record in records:
        under[-1 if record_id is None else record_id].append(record)
    places, offset = {}, 0
    for record_id in sorted(under):
        length = sum(len((record or "").encode()) for record in under[record_id])
        places[record_id] = (offset, length, sorted(under[record_id], key=lambda record: (record is None, record or "")))
        offset += length
    return places


def audit(spark, primary, replica):
    frames = (spark.createDataFrame(records, "record_id long, record string") for records in (primary, replica))
    rows = fixity.audit_replicas(*frames).collect()
    assert len({r.record_id for r in rows}) == len(rows)
    return {r.record_id: (r.problem, r.primary_offset, r.primary_length, r.replica_offset, r.replica_length) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_every_fault_is_found_with_its_bytes_in_both_files(spark, seed):
    rng = random.Random(seed)
    ids = [*range(0, 1500, 2), *range(-300, -280), 70_000, 70_001, 5, 5, 5, None, None, None]
    primary = [(i, "é" * rng.randrange(20) + str(rng.random())) for i in ids] + [(7, None), (9, None), (11, ""), (13, "")]
    replica = [(i, record) for i, record in primary if i not in (100, 102, 70_001)]
    replica = [(i, "?" if i in (0, 640, -290, 9) or (i == 5 and rng.random() < 0.5) else record) for i, record in replica if i != 13]
    replica += [(13, None), (901, "new"), (-400, "new"), (None, "one more"), (200_000, "")]
    rng.shuffle(replica)
    ours, theirs = archive(primary), archive(replica)
    want = {}
    for i in ours.keys() | theirs.keys():
        one, other = ours.get(i), theirs.get(i)
        if one is None or other is None or one[2] != other[2]:
            want[i] = ("added" if one is None else "missing" if other is None else "changed", *(one or (None, None))[:2], *(other or (None, None))[:2])
    assert {100, 640, -290, -1, 9, 13, 901, 70_001, 200_000} <= want.keys()
    assert audit(spark, primary, replica) == want


def test_equal_and_empty_replicas(spark):
    records = [(1, "a"), (1, "b"), (None, "c"), (3, None), (900, "d")]
    assert audit(spark, records, records[::-1]) == {}
    assert audit(spark, [], []) == {}
    assert audit(spark, [], [(300, "ab")]) == {300: ("added", None, None, 0, 2)}
    assert audit(spark, [(1, "a"), (1, "a")], [(1, "a")]) == {1: ("changed", 0, 2, 0, 1)}
