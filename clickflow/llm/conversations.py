"""What conversations have in common: the trie of their beginnings.

Each distinct beginning is a node, and nodes that go on from it are its children. To learn what
lies below a node, the trie is walked in an Euler tour: an arc enters each node and another
leaves it after everything below. The tour is a linked list spread over the cluster. It is
ranked by pointer jumping, where every round doubles how far each piece of the list sees
ahead. Once arcs have places, what lies below a node is the difference of two running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written
from clickflow.llm.totals import running_totals

#: Arcs that leave nodes in a row are ranked as one piece, up to this number.
PIECE_ARCS = 1024
#: Ids of conversations that are joined to one text before they are hashed.
JOINED_IDS = 1024


def beginning(depth: Column, one: Column | str, two: Column | str) -> Column:
    """A key of 128 bits for a beginning, from its number of turns and two sums over them."""
    return F.unhex(F.md5(F.concat_ws(",", depth.cast("string"), F.col(one).cast("string") if isinstance(one, str) else one, F.col(two).cast("string") if isinstance(two, str) else two)))


def root_key() -> Column:
    return beginning(F.lit(0), F.lit("0"), F.lit("0"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `place` of each turn from 0, its `role`, `text` and number of code points.

    Turns go by `turn`, null first; where it is the same, by role and text.
    """
    full = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return running_totals(full, ["conv_id"], ["turn", "role", "text"], {"place": F.lit(1)}).drop("turn")


def all_beginnings(turns: DataFrame) -> DataFrame:
    """A row for each turn of each conversation: the `node` of the turns up to it, the node `above`, `depth` and `n_chars` of the turn."""
    sums = lambda seed: F.xxhash64("place", "role", "text", F.lit(seed)).cast("decimal(20,0)")
    marked = numbered_turns(turns).select("conv_id", "place", F.length("text").cast("long").alias("n_chars"), sums(1).alias("mark"), sums(2).alias("other_mark"))
    added = running_totals(written(marked, "turns"), ["conv_id"], ["place"], {"one": F.col("mark"), "two": F.col("other_mark")})
    node = beginning(F.col("place") + 1, (F.col("one") + F.col("mark")).cast("string"), (F.col("two") + F.col("other_mark")).cast("string"))
    return added.select("conv_id", (F.col("place") + 1).alias("depth"), "n_chars", node.alias("node"), beginning(F.col("place"), "one", "two").alias("above"))


def trie_nodes(beginnings: DataFrame, ids: DataFrame) -> DataFrame:
    """`node`, `depth`, `n_chars`, `n_convs` and `n_children` of each node, and its name: its smallest conversation, `conv_id`; `parent_conv_id` is its parent's."""
    own = beginnings.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"), F.first("above").alias("above"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    no = lambda kind: F.lit(None).cast(kind)
    nodes = written(own.unionByName(root.select(root_key().alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("n_chars"), no("binary").alias("above"))), "nodes")
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    joined = nodes.join(parents, "above", "left").join(children, "node", "left")
    return joined.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_chars")


def tour_pieces(nodes: DataFrame) -> DataFrame:
    """The tour as a linked list of pieces.

    Nodes with the same smallest conversation lie below each other and make a path, from depth
    `top` to `bottom`. The tour first enters a whole path. Then it leaves it from the bottom up;
    where other paths branch off, these are toured before the node is left. So a path's first
    piece (`at` = -1) enters it and leaves nodes up to the lowest branching, and each branching
    starts another piece, whose `at` is its depth. A piece leaves the nodes from depth `from_depth`
    to `to_depth`, has `size` arcs, and is followed by the piece (`next_conv_id`, `next_at`).
    """
    paths = written(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min_by("parent_conv_id", "depth").alias("parent")), "paths")
    branches = written(running_totals(paths.where("parent is not null"), ["parent", "top"], ["conv_id"], {"number": F.lit(1)}), "branches")
    following = branches.select("parent", "top", (F.col("number") - 1).alias("number"), F.col("conv_id").alias("sibling"))
    after_path = branches.join(following, ["parent", "top", "number"], "left").select("conv_id", "sibling")
    branchings = branches.groupBy(F.col("parent").alias("conv_id"), (F.col("top") - 1).alias("at")).agg(F.min("conv_id").alias("branch"))
    no_branch = F.lit(None).cast("long").alias("branch")
    cuts = nodes.where(F.col("depth") % PIECE_ARCS == 0).select("conv_id", F.col("depth").alias("at"), no_branch)
    stops = branchings.union(cuts).groupBy("conv_id", "at").agg(F.max("branch").alias("branch"))
    starts = paths.select("conv_id", F.lit(-1).cast("long").alias("at"), no_branch, F.col("bottom").alias("from_depth")).union(stops.select("*", F.col("at").alias("from_depth")))
    upward = Window.partitionBy("conv_id").orderBy(F.desc("from_depth"), "at")
    pieces = starts.withColumns({"stop": F.lead("at").over(upward), "stop_branch": F.lead("branch").over(upward)}).join(paths, "conv_id").join(after_path, "conv_id", "left")
    stops_here = F.col("stop").isNotNull()
    next_conv = F.when(stops_here, F.coalesce("stop_branch", "conv_id")).otherwise(F.coalesce("sibling", "parent"))
    next_at = F.when(stops_here, F.when(F.col("stop_branch").isNull(), F.col("stop")).otherwise(-1)).otherwise(F.when(F.col("sibling").isNull(), F.col("top") - 1).otherwise(-1))
    entered = F.when(F.col("at") == -1, F.col("bottom") - F.col("top") + 1).otherwise(0)
    to_depth = F.coalesce(F.col("stop") + 1, "top")
    return pieces.select(
        "conv_id", "at", "top", "from_depth", to_depth.alias("to_depth"), entered.alias("entered"), (entered + F.col("from_depth") - to_depth + 1).alias("size"),
        next_conv.alias("next_conv_id"), F.when(next_conv.isNotNull(), next_at).alias("next_at"),
    )


def places_in_tour(pieces: DataFrame) -> DataFrame:
    """`conv_id`, `at` and `place` of every piece: places grow along the tour and end at 0."""
    ranked = written(pieces.select("conv_id", "at", F.col("size").alias("ahead"), "next_conv_id", "next_at"), "tour")
    while not (open_ := ranked.where("next_conv_id is not null")).isEmpty():
        target = ranked.select(F.col("conv_id").alias("next_conv_id"), F.col("at").alias("next_at"), F.col("ahead").alias("more"), F.col("next_conv_id").alias("then_conv_id"), F.col("next_at").alias("then_at"))
        jumped = open_.join(target, ["next_conv_id", "next_at"]).select("conv_id", "at", (F.col("ahead") + F.col("more")).alias("ahead"), F.col("then_conv_id").alias("next_conv_id"), F.col("then_at").alias("next_at"))
        ranked = written(ranked.where("next_conv_id is null").union(jumped), "tour")
    return ranked.select("conv_id", "at", (-F.col("ahead")).alias("place"))


def sums_below(nodes: DataFrame) -> DataFrame:
    """`conv_id`, `depth`, and over the node and all below it: `n_leaves` and `saved_tokens`."""
    pieces = written(tour_pieces(nodes), "tour-pieces")
    placed = written(pieces.join(places_in_tour(pieces), ["conv_id", "at"]), "placed-pieces")
    entries = placed.where("at = -1").select("conv_id", "top", "place")
    leaf, saved = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), (F.col("n_convs") - 1) * F.col("n_chars")
    enter = nodes.join(entries, "conv_id").select("conv_id", "depth", (F.col("place") + F.col("depth") - F.col("top")).alias("place"), leaf.alias("leaf"), saved.alias("saved"))
    left = placed.where("from_depth >= to_depth").withColumn("depth", F.explode(F.sequence("from_depth", "to_depth")))
    nothing = F.lit(0).cast("long")
    leave = left.select("conv_id", "depth", (F.col("place") + F.col("entered") + F.col("from_depth") - F.col("depth")).alias("place"), nothing.alias("leaf"), nothing.alias("saved"))
    sums = running_totals(written(enter.union(leave), "arcs"), [], ["place"], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    between = lambda c: F.max(c) - F.min(c)
    return sums.groupBy("conv_id", "depth").agg(between("leaves").alias("n_leaves"), between("savings").alias("saved_tokens"))


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, whose parts come in order; only one part is held at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if key != node:
                done += [(node, digest.hexdigest())] if node is not None else []
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def digests_of_ends(beginnings: DataFrame, ids: DataFrame) -> DataFrame:
    """`node` and `ends_sha256`, a digest of the ids of the conversations that end there, ascending and joined by commas."""
    last = beginnings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root_key()).alias("node"))
    numbered = running_totals(written(ends, "ends"), ["node"], ["conv_id"], {"number": F.lit(1)})
    parts = numbered.groupBy("node", F.expr(f"number div {JOINED_IDS}").alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(hashed_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of conversations, from their turns (`conv_id`, `turn`, `role`, `text`).

    `conversations` (`conv_id`) may name conversations without turns. One row per distinct
    beginning, the empty one included: `conv_id`, the smallest conversation that starts so;
    `depth`, its number of turns; `parent_conv_id`; `n_convs` that start so; `n_children`;
    `n_leaves` below it; `saved_tokens`, the code points that need not be read again below it if
    shared turns are read once; and `ends_sha256`, a digest of the conversations that are just this.

    Null roles and texts count as empty. Turns without a `conv_id` are left out. Turns with equal
    numbers, repeated rows included, follow each other by role and text. No turns and no
    conversations give no rows.
    """
    beginnings = written(all_beginnings(turns), "beginnings")
    ids = beginnings.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = written(ids.distinct(), "conversations")
    nodes = written(trie_nodes(beginnings, ids), "trie")
    full = nodes.join(sums_below(nodes), ["conv_id", "depth"]).join(digests_of_ends(beginnings, ids), "node", "left")
    nobody = F.lit(hashlib.sha256().hexdigest())
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
