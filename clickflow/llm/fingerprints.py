"""Document fingerprints from terms of medium rarity.

Very common terms say little about a document and very rare ones are often typing errors, so
only terms within a band of document frequency count: the lexicon. Near copies count as about
one document where terms are judged too common, so their words stay. A fingerprint consists of
one hash for each of several random parts of the lexicon, over the document's distinct terms
in that part. Two documents are as alike as the share of these hashes that agree. Everything
here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import one_row_each, written

#: Random parts of the lexicon: `PARTS_EACH` for each share of it that a part holds. Small parts suit long documents.
PART_SHARES = (32, 128, 512)
PARTS_EACH = 16
#: Terms count that occur in at least one of so many documents, and in kinds of documents that are at most a tenth of all. As
#: a document has a few hundred distinct terms, the lexicon holds a few hundred thousand at most.
RAREST = 1000
COMMONEST = 10
#: Documents lie in blocks of so many consecutive ids (as a power of two) while the next document is looked up.
BLOCK_BITS = 10


def terms(text: Column) -> Column:
    """Distinct runs of letters and digits, in lower case, and the empty term."""
    return F.array_distinct(F.split(F.concat(F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def neighbours(values: Column, width: int) -> Column:
    """Hashes of each `width` values in a row; of all values if they are fewer."""
    starts = lambda x: F.sequence(F.lit(0), F.greatest(F.size(x) - width, F.lit(0)))
    return once(values, lambda x: F.transform(starts(x), lambda i: F.xxhash64(*(F.get(x, i + k) for k in range(width)))))


def kind(text: Column) -> Column:
    """The smallest hash of three words in a row. Near copies mostly have the same, and other texts hardly ever, even with a line in common."""
    return F.array_min(neighbours(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), 3))


def medium_terms(docs: DataFrame) -> DataFrame:
    """The lexicon: `term`, and a row for each `part` of the lexicon that holds it, with the term's `hash`.

    How common a term is depends on the kinds of documents that hold it, so copies add little,
    however many there are. The empty term, which every text has, is in part -1 alone.
    """
    total = docs.count()
    most = max(2, total // COMMONEST)
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).where("term <> ''").groupBy("term").count()
    counted = written(counted.where(F.col("count") >= max(2, total // RAREST)), "term-counts")
    frequent = F.broadcast(counted.where(F.col("count") > most).select("term"))  # bounded, see RAREST
    held = docs.select(kind(F.col("text")).alias("kind"), terms(F.col("text")).alias("terms")).select("kind", F.explode("terms").alias("term")).join(frequent, "term")
    common = held.groupBy("term").agg(F.approx_count_distinct("kind").alias("kinds")).where(F.col("kinds") > most)
    band = counted.join(common, "term", "left_anti")
    parts = F.array(*(F.when(F.pmod(F.xxhash64("term", F.lit(i)), F.lit(share)) == 0, F.lit(i)) for i, share in enumerate(s for s in PART_SHARES for _ in range(PARTS_EACH))))
    lexicon = band.select("term", F.explode(F.array_compact(parts)).alias("part"), F.xxhash64("term").alias("hash"))
    return written(lexicon.union(docs.sparkSession.range(1).select(F.lit(""), F.lit(-1), F.lit(0).cast("long"))), "lexicon")


def following_blocks(blocks: DataFrame) -> DataFrame:
    """For each `block` number its next higher one, the first for the last; no window holds more than 2**16 blocks."""
    ends = blocks.agg(F.min("block"), F.max("block")).first()
    if ends[0] is None or (ends[0] ^ ends[1]) < 1 << 16 and ends[0] >= 0:
        return blocks.select("block", F.coalesce(F.lead("block").over(Window.partitionBy(F.lit(0)).orderBy("block")), F.lit(ends[0])).alias("next_block"))
    grouped = blocks.withColumn("high", F.shiftright("block", 16))
    above = following_blocks(grouped.select(F.col("high").alias("block")).distinct()).withColumnsRenamed({"block": "high", "next_block": "next_high"})
    firsts = grouped.groupBy(F.col("high").alias("next_high")).agg(F.min("block").alias("first_block"))
    inside = grouped.withColumn("inside", F.lead("block").over(Window.partitionBy("high").orderBy("block")))
    return inside.join(above.join(firsts, "next_high"), "high").select("block", F.coalesce("inside", "first_block").alias("next_block"))


def with_next(docs: DataFrame) -> DataFrame:
    """`block`, `doc_id`, `text`, and `next`, the id and text of the document with the next higher id; the last is followed by the first.

    Texts move once, to their block of ids. Documents without an id are left out.
    """
    blocked = docs.where(F.col("doc_id").isNotNull()).select(F.shiftright(F.col("doc_id").cast("long"), BLOCK_BITS).alias("block"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    firsts = blocked.groupBy(F.col("block").alias("next_block")).agg(F.min_by(F.struct("doc_id", "text"), F.col("doc_id")).alias("first"))
    after = following_blocks(blocked.select("block").distinct()).join(firsts, "next_block").select("block", "first")
    order = Window.partitionBy("block").orderBy("doc_id", "text")
    inside = blocked.withColumn("inside_id", F.lead("doc_id").over(order)).withColumn("inside_text", F.lead("text").over(order))
    following = F.struct(F.coalesce("inside_id", "first.doc_id").alias("doc_id"), F.coalesce("inside_text", "first.text").alias("text"))
    return inside.join(after, "block").select("block", "doc_id", "text", following.alias("next"))


def fingerprint_parts(texts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """`keys` and `parts`, the hashes by part of the lexicon, of every text.

    The sum of a part's distinct term hashes stands for the hash of its sorted terms: neither
    depends on the order of terms in the text.
    """
    found = texts.select(*keys, F.explode(terms(F.col("text"))).alias("term")).join(F.broadcast(lexicon), "term")  # bounded, see RAREST
    hashed = found.groupBy(*keys, "part").agg(F.sum(F.shiftright("hash", 16)).alias("hash"))
    return hashed.groupBy(*keys).agg(F.sort_array(F.collect_list(numbered(F.col("part"), F.col("hash")))).alias("parts"))


def numbered(part: Column, hash_: Column) -> Column:
    """A part's hash, cut to 48 bits, below the number of the part."""
    return F.shiftleft(part.cast("long"), 48).bitwiseOR(hash_.bitwiseAND(F.lit((1 << 48) - 1)))


def known_parts(found: str, whole: str) -> Column:
    """The parts that a text has terms in; if there are none, the hash of the whole text in their place."""
    return F.when(F.size(found) > 1, F.filter(found, lambda x: x >= 0)).otherwise(F.array(numbered(F.lit(-1), F.col(whole))))


def likeness(a: str, b: str) -> Column:
    """The share of lexicon parts, among those that either document has terms in, on which two fingerprints agree."""
    parts = (F.transform(side, lambda x: F.shiftright(x, 48)) for side in (a, b))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(*parts))


def as_text(parts: str) -> Column:
    return F.array_join(F.transform(parts, lambda x: F.lower(F.hex(x))), " ")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same document with its second half replaced by the beginning of the next one.

    Returns one row per document: code points, a digest of the edited text, both fingerprints,
    and how alike the document's is to the edited text's and to the next document's. A text
    without terms of the lexicon has the hash of its whole text as its only part, so equal
    texts always have equal fingerprints. A null text counts as empty. Rows that repeat an id count
    as one, see `one_row_each`; those without an id are left out.
    """
    docs = one_row_each(docs.where("doc_id is not null").select("doc_id", "text"))
    lexicon = medium_terms(docs)
    half = F.expr("length(text) div 2")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.substring(F.col("next.text"), F.lit(1), half))
    pairs = with_next(docs).select("block", "doc_id", "text", edited.alias("edited"), F.col("next.doc_id").alias("next_id"))
    kinds = F.explode(F.array(F.struct(F.lit(0).alias("kind"), "text"), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text"))))
    both = fingerprint_parts(pairs.select("block", "doc_id", kinds.alias("x")).select("block", "doc_id", "x.*"), lexicon, ["block", "doc_id", "kind"])
    of_kind = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("parts")))
    both = both.groupBy("block", "doc_id").agg(of_kind(0).alias("found"), of_kind(1).alias("edited_found"))
    alone = lambda text: F.shiftright(F.xxhash64(text), 16)
    facts = pairs.select("block", "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), alone("text").alias("whole"), alone("edited").alias("edited_whole"))
    made = facts.join(both, ["block", "doc_id"]).select("doc_id", "next_id", "n_chars", "edited_sha256", known_parts("found", "whole").alias("parts"), known_parts("edited_found", "edited_whole").alias("edited_parts"))
    made = written(made, "fingerprints")
    following = made.select(F.col("doc_id").alias("next_id"), F.col("parts").alias("next_parts"))
    return made.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("parts").alias("fingerprint"), as_text("edited_parts").alias("edited_fingerprint"),
        likeness("parts", "edited_parts").alias("near_edited"), likeness("parts", "next_parts").alias("near_next"),
    )
