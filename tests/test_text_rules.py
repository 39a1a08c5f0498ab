"""Delimited-text rules checked against plain Python versions over random strings."""

import random

from pyspark.sql import functions as F

from clickflow.functions.text import integer_items, kv_field, kv_replace_first, split_keep_leading


def split_dropping_trailing(text, sep):
    """Split like a line tokenizer: trailing empty tokens dropped, others kept."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def first_pair_value(record, key):
    for entry in record.split("|"):
        parts = split_dropping_trailing(entry, "=")
        if len(parts) == 2 and parts[0] == key:
            return parts[1]
    return None


def replace_first(record, key, value):
    entries = record.split("|")
    for i, entry in enumerate(entries):
        if entry.split("=", 1)[0] == key:
            entries[i] = f"{key}={value}"
            break
    return "|".join(entries)


def int_items(text):
    out = []
    for item in text.split(","):
        item = item.strip(" ")
        body = item[1:] if item[:1] in "+-" else item
        if body.isdigit() and body.isascii() and -(2**63) <= int(item) < 2**63:
            out.append(int(item))
    return out


def random_texts(alphabet, n, max_len, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def test_split_matches_python(spark):
    texts = random_texts([" ", " ", "a", "b", "\t", "é", "词"], 400, 8, 1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    for sep in (" ", "\t"):
        got = {r.i: r.t for r in df.select("i", split_keep_leading(F.col("value"), sep).alias("t")).collect()}
        assert all(got[i] == split_dropping_trailing(t, sep) for i, t in enumerate(texts))


def test_packed_records_match_python(spark):
    texts = random_texts(["a", "b", "=", "|", " ", "1"], 400, 10, 2)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = df.select(
        "i",
        kv_field(F.col("value"), "a").alias("a"),
        kv_field(F.col("value"), "b").alias("b"),
        kv_replace_first(F.col("value"), "a", "0").alias("r"),
    ).collect()
    for r in rows:
        t = texts[r.i]
        assert (r.a, r.b, r.r) == (first_pair_value(t, "a"), first_pair_value(t, "b"), replace_first(t, "a", "0"))


def test_integer_items_match_python(spark):
    texts = random_texts(["1", "2", ",", " ", "-", "+", "x", "9"], 400, 12, 3)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.ids for r in df.select("i", integer_items(F.col("value")).alias("ids")).collect()}
    assert all(got[i] == int_items(t) for i, t in enumerate(texts))
