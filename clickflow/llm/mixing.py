"""Mixing sources to target weights, and dealing the mix to training shards.

Every source is put in a random order and taken from its beginning, several times over if its
target is larger than it is. What is taken is cut into blocks of equal size. How many blocks
of each source an output shard gets is drawn by halving: the blocks of all shards are split
between the two halves of the shards as a blind draw would, then those of each half, down to
single shards. Each shard takes its number of blocks from the source's own random order and
shuffles what is in them. The result is a uniform shuffle of the whole mix, though rows only
move once. Everything here is made of DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.fingerprints import once
from clickflow.llm.tables import written
from clickflow.llm.totals import running_totals

#: Words of a block, and about how many words a shard holds.
BLOCK_WORDS = 1 << 12
SHARD_WORDS = 1 << 22
#: Quotas are kept for so many groups of sources. Up to this number, each source is a group; the blocks of a larger group are drawn together.
GROUPS = 512


def words_in(text: str) -> Column:
    """The number of words, that is of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """`source` and `weight`: the weights are dealt to the distinct sources in the order of their names, null last, over and over."""
    named = sources.select("source").distinct().withColumn("missing", F.col("source").isNull())
    numbered = running_totals(named, [], ["missing", "source"], {"number": F.lit(1)})
    return numbered.select("source", F.get(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int")).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """`source`, its number, `source_size`, and its `target`: a share by weight of all words, but no more than `most` times its own.

    What a source cannot take is shared by weight among the others, until none is above its limit.
    """
    sums = sized.groupBy(F.col("source").alias("sized_source")).agg(F.sum("size").alias("source_size"))
    weighed = sums.join(weights, F.col("sized_source").eqNullSafe(F.col("source"))).select("source", "source_size", "weight")
    sources = written(running_totals(weighed, [], ["source"], {"source_number": F.lit(1)}), "sources")
    limit, each, before = F.col("source_size") * most, 0.0, -1.0
    while each > before:  # words for each unit of weight; the number of sources at their limit only grows
        full = limit <= each * F.col("weight")
        total, at_limit, open_ = sources.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, each = each, ((total or 0) - (at_limit or 0)) / open_ if open_ else each
    return sources.withColumn("target", F.least(limit.cast("double"), each * F.col("weight")))


def log_factorial(n: Column) -> Column:
    """Stirling's series, shifted by 8 so that small numbers are exact to eight places."""
    y = n + 9.0
    return (y - 0.5) * F.log(y) - y + 1 / (12 * y) - F.log(reduce(Column.__mul__, (n + float(i) for i in range(1, 9)))) + 0.5 * math.log(2 * math.pi)


def blind_draw(good: Column, bad: Column, draws: Column, chance: Column) -> Column:
    """How many of `draws` balls are good, if they are drawn blindly from `good` and `bad` ones: the hypergeometric value at `chance` (0 to 1).

    Values further than ten standard deviations from the mean, which never occur, are not looked at.
    """
    every = F.greatest(good + bad, F.lit(1))
    mean = draws * (good / every)
    reach = 10 * F.sqrt(mean * (bad / every)) + 10
    lowest = F.greatest(F.lit(0), draws - bad, F.floor(mean - reach))
    highest = F.least(good, draws, F.ceil(mean + reach))
    likely = lambda x: -log_factorial(x) - log_factorial(good - x) - log_factorial(draws - x) - log_factorial(bad - draws + x)
    middle = F.greatest(lowest, F.least(highest, F.floor(mean)))
    weights = once(likely(middle), lambda top: F.transform(F.sequence(lowest, highest), lambda x: F.exp(likely(x) - top)))

    def picked(weight: Column) -> Column:
        left = chance * F.aggregate(weight, F.lit(0.0), lambda a, b: a + b)
        passed = F.aggregate(weight, F.struct(left.alias("left"), F.lit(0).cast("long").alias("n")), lambda s, x: F.struct((s["left"] - x).alias("left"), (s["n"] + (s["left"] >= x).cast("long")).alias("n")))
        return F.least(highest, lowest + passed["n"])

    return once(weights, picked)


def halves(node: str, quotas: str) -> Column:
    """Both children of a node of the tree: half of its blocks each, drawn blindly from all groups.

    A quota is a group's number, the rank of its first block here, and how many blocks follow.
    """
    kind = "array<struct<group:bigint,first:bigint,count:bigint>>"
    every = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q["count"])
    start = once(every, lambda n: F.struct(n.alias("rest"), F.floor((n + 1) / 2).alias("draws"), F.array().cast(kind).alias("left"), F.array().cast(kind).alias("right")))

    def split(state: Column, quota: Column) -> Column:
        rest, quota_of = state["rest"] - quota["count"], lambda first, count: F.struct(quota["group"].alias("group"), first.alias("first"), count.alias("count"))
        chance = F.pmod(F.xxhash64(node, quota["group"]), F.lit(1 << 53)) / float(1 << 53)
        return once(
            blind_draw(quota["count"], rest, state["draws"], chance),
            lambda n: F.struct(
                rest.alias("rest"), (state["draws"] - n).alias("draws"),
                F.array_append(state["left"], quota_of(quota["first"], n)).alias("left"), F.array_append(state["right"], quota_of(quota["first"] + n, quota["count"] - n)).alias("right"),
            ),
        )

    child = lambda i, side: F.struct((F.col(node) * 2 + i).alias("node"), side.alias("quotas"))
    return F.aggregate(quotas, start, split, lambda s: F.array(child(0, s["left"]), child(1, s["right"])))


def shard_quotas(blocks: DataFrame, levels: int) -> DataFrame:
    """`shard`, `group` and `rank` of every block: how `2 ** levels` shards share the ranks of each group."""
    counts = blocks.groupBy("group").agg(F.count("*").alias("count")).select(F.struct("group", F.lit(0).cast("long").alias("first"), "count").alias("quota"))
    tree = counts.agg(F.sort_array(F.collect_list("quota")).alias("quotas")).select(F.lit(0).cast("long").alias("node"), "quotas")  # at most GROUPS
    for level in range(levels):
        tree = tree.select(F.inline(halves("node", "quotas")))
        if level % 8 == 7:
            tree = written(tree.repartition("node"), "shard-quotas")
    leaves = tree.select(F.col("node").alias("shard"), F.inline("quotas")).where("count > 0").repartition("shard")
    return leaves.select("shard", "group", F.explode(F.expr("sequence(first, first + count - 1)")).alias("rank"))


def taken_pieces(ordered: DataFrame) -> DataFrame:
    """Each part of a document that the mix takes, by copy and block: `start` and `words` in the document."""
    copies = F.explode(F.expr("sequence(0, (taken_size - 1) div source_size)")).alias("copy")
    taken = ordered.where("size > 0 and taken_size > 0").select("source_number", "number", "doc_id", "size", "source_size", "taken_size", "at", copies)
    spans = taken.withColumn("from", F.expr("copy * source_size + at")).withColumn("to", F.least(F.expr("from + size"), "taken_size")).where("`to` > `from`")
    cut = spans.withColumn("block", F.explode(F.expr(f"sequence(`from` div {BLOCK_WORDS}, (`to` - 1) div {BLOCK_WORDS})")))
    begin, end = F.greatest("from", F.col("block") * BLOCK_WORDS), F.least("to", (F.col("block") + 1) * BLOCK_WORDS)
    return cut.select("source_number", "number", "doc_id", "copy", "block", (begin - F.col("from")).alias("start"), (end - begin).alias("words"))


def mix_documents(docs: DataFrame, weights: DataFrame | tuple[int, ...] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, DataFrame]:
    """Mix (`doc_id`, `source`, `text`) so that sources have their weights' share of as many words as there are.

    `weights` is a table (`source`, `weight`), in which every source must stand once, or numbers
    that are dealt to the sources in the order of their names. No document is taken more than
    `most` times, so small sources may stay below their share.

    Returns the documents, each with `source_number` and `number`, its `size` in words, and its
    source's `source_size` and `target`; and the mix, one row for each piece of a document:
    `shard`, `place` there, `source_number`, `number`, `doc_id`, and its first word and number of
    words. A null source is a source, and repeated rows are documents of their own. A null, empty
    or blank text has no words and no piece. The same table gives the same mix.
    """
    sized = written(docs.select(F.col("doc_id").cast("long"), "source", words_in("text").alias("size")), "document-sizes")
    given = weights if isinstance(weights, DataFrame) else repeating_weights(sized, weights)
    sources = source_targets(sized, given, most).withColumnRenamed("source", "known_source")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("known_source"))).withColumn("draw", F.xxhash64("doc_id")).withColumn("taken_size", F.round("target").cast("long"))
    placed = placed.select("doc_id", "size", "source_number", "source_size", "target", "taken_size", "draw")
    ordered = written(running_totals(placed, ["source_number"], ["draw", "doc_id", "size"], {"at": F.col("size"), "number": F.lit(1)}), "source-orders")
    pieces = written(taken_pieces(ordered), "taken-pieces")
    blocks = pieces.select("source_number", "block").distinct().withColumn("group", F.col("source_number") % GROUPS).withColumn("draw", F.xxhash64("source_number", "block", F.lit(1)))
    ranked = written(running_totals(blocks, ["group"], ["draw", "source_number", "block"], {"rank": F.lit(1)}), "block-ranks")
    levels = max(0, math.ceil(math.log2(max(1, ranked.count() * BLOCK_WORDS / SHARD_WORDS))))
    quotas = shard_quotas(ranked, levels).hint("merge")  # as many rows as blocks, which Spark cannot foresee
    dealt = ranked.join(quotas, ["group", "rank"]).select("source_number", "block", "shard")
    inside = Window.partitionBy("shard").orderBy(F.xxhash64("source_number", "number", "copy", "start"), "source_number", "number", "copy", "start")
    mix = pieces.join(dealt, ["source_number", "block"]).withColumn("place", F.row_number().over(inside) - 1)
    return ordered.drop("draw", "at", "taken_size"), written(mix.select("shard", "place", "source_number", "number", "doc_id", "start", "words"), "mix")


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents with `taken`, the words of each that the mix holds, repeats counted."""
    sums = mix.groupBy("source_number", "number").agg(F.sum("words").alias("taken"))
    return documents.join(sums, ["source_number", "number"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
