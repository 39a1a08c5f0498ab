"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut at multiples of its length. How to combine what is
left is a cutting-stock problem: which patterns of piece lengths fill sequences best, and how
often to use each. Its linear program only sees a histogram of lengths, so it has one fixed
size for any number of documents; a knapsack finds the next pattern worth adding. The
rounded patterns are then dealt to the pieces by their rank among pieces of like length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.bpe import ChunkMemory, PairTable, encode_split, loaded, shared_file
from clickflow.llm.tables import written
from clickflow.llm.token_counts import byte_symbols
from clickflow.llm.words import find_words, text_slices

END_OF_DOCUMENT = 1
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Lengths are told apart in this many steps up to a full sequence.
LENGTH_STEPS = 256
#: The linear program ends when no pattern would save more than this share of a sequence.
TOLERANCE = 1e-3
#: Pieces ranked together in one window.
RANK_BLOCK = 100_000


class WordBpe:
    """Ids as a lower-casing tokenizer file with word ends gives them.

    White space only separates words there, so words are encoded one by one. Words with
    characters beyond Latin-1, or with a special token, go to the tokenizer library itself.
    """

    def __init__(self, tokenizer_file: bytes):
        self.file = tokenizer_file
        said = json.loads(tokenizer_file)
        vocab, end = said["model"]["vocab"], said["model"]["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in said["model"]["merges"]]
        self.table = PairTable({(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)})
        symbols = {b: symbol for symbol, b in byte_symbols().items()}
        self.inner = np.array([vocab[symbols[b]] for b in range(256)], dtype=np.int32)
        self.final = np.array([vocab[symbols[b] + end] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(WORD_PATTERN).findall
        self.library: Tokenizer | None = None
        self.memory = ChunkMemory(self.encode_words)

    def symbols(self, raw: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ids = self.inner[raw]
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[raw[last]]
        return ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = [i for i, word in enumerate(words) if max(word) > "\xff" or "<|" in word]
        plain = words.copy()
        for i in odd:
            plain[i] = ""
        ids, sizes = encode_split(self.table, [self.split(word.lower()) for word in plain], self.symbols)
        if odd:
            more = [self.encode_odd(words[i]) for i in odd]
            counts = np.fromiter(map(len, more), dtype=np.int64, count=len(more))
            ids = np.insert(ids, np.repeat(np.cumsum(sizes)[odd], counts), np.concatenate(more).astype(np.int32))
            sizes[odd] = counts
        return ids, sizes

    def encode_odd(self, word: str) -> list[int]:
        if self.library is None:
            self.library = Tokenizer.from_str(self.file.decode())
        return self.library.encode(word, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document's ids and its end id, cut after each `capacity` ids: place, length and checksum of each piece."""
    file = shared_file(docs, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(WordBpe, file.value)
        for batch in batches:
            rows = []
            for first, data, bounds in text_slices(batch.column(1)):
                ids, ends = bpe.memory.numbers(find_words(data, bounds))
                for key, a, b in zip(batch.column(0)[first : first + len(ends) - 1].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((key, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [[]] * 5)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_pattern(worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill a sequence with the greatest total worth (an unbounded knapsack)."""
    total, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        values = worth[:room] + total[room - 1 :: -1] if room > 1 else worth[:1]
        best = int(values.argmax())
        total[room], chosen[room] = (values[best], best + 1) if values[best] > total[room - 1] else (total[room - 1], 0)
    pattern, room = np.zeros(len(worth), dtype=np.int64), capacity
    while room:
        size = int(chosen[room])
        if size:
            pattern[size - 1] += 1
        room -= size or 1
    return pattern


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with their number of uses that cover `demand[s - 1]` pieces of each size s exactly."""
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(basis)
    needed = demand[sizes - 1].astype(float)
    for step in range(40 * len(sizes)):
        worth = np.zeros(capacity)
        worth[sizes - 1] = inverse.sum(axis=0)
        pattern = best_pattern(np.where(worth > 0, worth, -1.0), capacity)[sizes - 1].astype(float)
        if pattern @ worth[sizes - 1] <= 1 + TOLERANCE:
            break
        uses, change = inverse @ needed, inverse @ pattern
        ratios = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        if step % 64 == 63:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    uses = np.floor(np.maximum(np.linalg.solve(basis, needed), 0) + 1e-6).astype(np.int64)
    rest = demand[sizes - 1].astype(np.int64)
    patterns = []
    for column, times in zip(basis.T.round().astype(np.int64), uses.tolist(), strict=True):
        used = column > 0
        times = min(times, int((rest[used] // column[used]).min()))
        if times > 0:
            rest = rest - column * times
            patterns.append((column, times))
    while rest.any():  # fewer pieces than the patterns hold together: largest first into one sequence after another
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(rest[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        rest = rest - pattern * times
        patterns.append((pattern, times))
    out = []
    for column, times in patterns:
        whole = np.zeros(capacity, dtype=np.int64)
        whole[sizes - 1] = column
        out.append((whole, times))
    return out


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Add `rank`, counted from 0 among pieces of one `size`: by blocks, so that no window holds all pieces of a common size."""
    blocks = 1 + total // RANK_BLOCK
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("size", "block").count().select("size", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("size", "block").orderBy("doc_id", "start", "ids_crc32")
    return dealt.withColumn("own", F.row_number().over(own)).join(starts, ["size", "block"]).withColumn("rank", F.col("earlier") + F.col("own") - 1)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens; `pieces` is read three times."""
    spark = pieces.sparkSession
    step = -(-capacity // LENGTH_STEPS)
    sized = pieces.withColumn("size", F.ceil(F.col("length") / step).cast("int"))
    demand = np.zeros(capacity // step, dtype=np.int64)
    for size, count in sized.groupBy("size").count().collect():  # at most LENGTH_STEPS rows
        demand[size - 1] = count
    slots, given, sequences = [], np.zeros(len(demand), dtype=np.int64), 0
    for pattern, times in cutting_patterns(demand, capacity // step):
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            slots.append((size + 1, int(given[size]), int(given[size]) + each * times, each, sequences))
            given[size] += each * times
        sequences += times
    plan = spark.createDataFrame(slots, "slot_size int, from_rank long, to_rank long, each long, first_sequence long")
    in_slot = (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    placed = ranked(sized, int(demand.sum())).join(F.broadcast(plan), in_slot)  # a few rows for each of LENGTH_STEPS sizes
    placed = placed.withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most `capacity` tokens.

    A null or empty text is its end id alone. Equal documents are packed one by one, also
    under the same id or without one. An empty table gives no rows.
    """
    return pack_pieces(written(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)
