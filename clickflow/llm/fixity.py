"""Fixity audit of web-archive records: where do two replicas of an archive differ?

Every record is hashed, and record hashes are combined into a tree whose branches cover
ordered ranges of the archive file. Two replicas are equal if their roots are. Where they are
not, only the branches whose hashes differ are followed down. Lengths add up along the way, so
each fault comes with its place in the file of either replica, also behind a record that was
lost or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import written

#: Children of one branch, as a power of two: at most this many hashes meet in one group.
FANOUT_BITS = 8


def archive_records(pages: DataFrame, record_id: str = "page_id", url: str = "url", body: str = "html", archived: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """`record_id` and `record`, a WARC 1.1 resource record of each page.

    A null address or body counts as empty; their difference shows in a header of its own.
    `archived` is the time of archiving that each record must state; the default says it is unknown.
    """
    content = F.coalesce(F.col(body), F.lit(""))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce(F.col(record_id).cast("string"), F.lit("none")), F.lit(">")),
        F.lit(f"WARC-Date: {archived}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col(url)),
        F.when(F.col(body).isNull(), "WARC-Truncated: unspecified"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")),
    )
    return pages.select(F.col(record_id).cast("long").alias("record_id"), F.concat(header, F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n")).alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The tree's leaves: `node` (the record's id), its `length` in bytes and its `hash`.

    Records that share an id lie together in the archive and are one leaf, whatever their order;
    so are those without an id, which count as record -1. The words of their hashes are summed
    up, so no task has to hold them all. A null record has the length 0 and no hash.
    """
    single = records.select(F.coalesce("record_id", F.lit(-1)).alias("node"), F.octet_length("record").alias("length"), F.sha2("record", 256).alias("hash"))
    words = [F.sum(F.conv(F.substring("hash", start, 8), 16, 10).cast("long")).cast("string") for start in range(1, 64, 8)]
    together = F.sha2(F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.count("hash").cast("string"), *words), 256)
    return single.groupBy("node").agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("length"), F.when(F.count(F.lit(1)) == 1, F.max("hash")).otherwise(together).alias("hash")
    )


def branches(below: DataFrame) -> DataFrame:
    """The level above some nodes: `side`, `node`, and `length` and `hash` over all nodes of its range in order."""
    listed = F.sort_array(F.collect_list(F.struct("node", "length", "hash")))
    text = F.array_join(F.transform(listed, lambda n: F.concat_ws(":", n["node"].cast("string"), n["length"].cast("string"), n["hash"])), ",")
    grouped = below.groupBy("side", F.shiftright("node", FANOUT_BITS).alias("branch")).agg(F.sum("length").alias("length"), F.sha2(text, 256).alias("hash"))
    return grouped.withColumnRenamed("branch", "node")


def hash_trees(primary: DataFrame, replica: DataFrame) -> list[DataFrame]:
    """The levels of both replicas' trees, from the leaves to branches 0 and -1, each written once.

    A branch covers a fixed range of record ids, so a lost record changes no branch but its own.
    """
    sides = (record_hashes(df).withColumn("side", F.lit(side)) for side, df in (("primary", primary), ("replica", replica)))
    first, second = sides
    tree = [written(first.unionByName(second), "record-hashes")]
    widest = tree[0].agg(F.max(F.greatest("node", -1 - F.col("node")))).first()[0] or 0
    for _ in range(-(-int(widest).bit_length() // FANOUT_BITS)):
        tree.append(written(branches(tree[-1]), "branch-hashes"))
    return tree


def differing_nodes(nodes: DataFrame) -> DataFrame:
    """Compare the nodes of one level that lie below differing branches.

    `nodes` has `side`, `branch`, the branch's `start` in the file of that side, `node`, `length`
    and `hash`. Returns `node`, and `offset`, `length` and `hash` in the structs `primary` and
    `replica`, of which one is null where a side lacks the node.
    """
    ahead = Window.partitionBy("side", "branch").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    placed = nodes.withColumn("offset", F.col("start") + F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    of_side = lambda side: F.max(F.when(F.col("side") == side, F.struct("offset", "length", "hash"))).alias(side)
    both = placed.groupBy("node").agg(of_side("primary"), of_side("replica"))
    content = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.col(side)["length"], F.col(side)["hash"]))
    return both.where(~content("primary").eqNullSafe(content("replica")))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ between two replicas, each given by `record_id` and `record`.

    Archives hold their records in the order of their ids. Returns `record_id`, `problem`
    ('changed', 'missing' or 'added' in the replica), and on either side the record's length,
    hash and `offset`, its first byte in the archive. Equal replicas, empty ones included, give
    no rows. A null record equals only another null record.
    """
    *lower, top = hash_trees(primary, replica)
    found = differing_nodes(top.withColumns({"branch": F.lit(0), "start": F.lit(0)}))
    for level in reversed(lower):
        starts = written(found.select(F.col("node").alias("branch"), F.col("primary.offset").alias("primary"), F.col("replica.offset").alias("replica")), "differing-branches")
        below = level.join(starts, F.shiftright("node", FANOUT_BITS) == F.col("branch"))
        found = differing_nodes(below.withColumn("start", F.when(F.col("side") == "primary", F.col("primary")).otherwise(F.col("replica"))))
    problem = F.when(F.col("replica").isNull(), "missing").when(F.col("primary").isNull(), "added").otherwise("changed")
    details = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("offset", "length", "hash") for side in ("primary", "replica")]
    return found.select(F.col("node").alias("record_id"), problem.alias("problem"), *details)
