"""Byte-pair encoding of whole texts with numpy matrices, and decoding.

A text is cut into chunks (white space and the word after it), and each distinct chunk is
split by the vocabulary's pattern into pieces. Pieces of similar length share one padded
matrix; in each round every row merges its leftmost pair of lowest rank, and rows with
nothing left to merge leave the matrix. What a chunk encodes to is remembered per process,
up to a fixed number of chunks, so frequent words are encoded once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from clickflow.llm.words import Words, places, text_slices, word_spans

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(np.iinfo(np.int32).max)
MATRIX_CELLS = 1 << 18
LONG_PIECE = 512
REMEMBERED_CHUNKS = 400_000
#: White space outside ASCII, as UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class PairTable:
    """Which two neighbouring ids merge, at which rank and into which id: an open hash table."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        self.mask = (1 << (2 * len(pairs) + 16).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, dtype=np.int64)
        self.ranks = np.full(self.mask + 1, NONE, dtype=np.int32)
        self.merged = np.zeros(self.mask + 1, dtype=np.int32)
        left = np.fromiter(((a << 32) | b for a, b in pairs), dtype=np.int64, count=len(pairs))
        values = np.array(list(pairs.values()), dtype=np.int32).reshape(-1, 2)
        slots, waiting = self._slots(left), np.arange(len(left))
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] == -1]
            at, first = np.unique(slots[free], return_index=True)
            self.keys[at], self.ranks[at], self.merged[at] = left[free[first]], values[free[first], 0], values[free[first], 1]
            waiting = waiting[self.keys[slots[waiting]] != left[waiting]]
            slots[waiting] = (slots[waiting] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((spread >> np.uint64(40)) & np.uint64(self.mask)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if the two do not merge) and merged id of each pair; a negative id is padding."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found = self.keys[slots]
        unsettled = np.flatnonzero((found != keys) & (found != -1))
        while len(unsettled):
            slots[unsettled] = (slots[unsettled] + 1) & self.mask
            found = self.keys[slots[unsettled]]
            unsettled = unsettled[(found != keys[unsettled]) & (found != -1)]
        ranks = np.where((self.keys[slots] == keys) & (left >= 0) & (right >= 0), self.ranks[slots], NONE)
        return ranks, self.merged[slots]


def merge_rows(table: PairTable, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge every row of a matrix padded with -1; yields finished rows as (row numbers, their ids)."""
    rows = np.arange(len(ids))
    ranks, merged = (x.reshape(len(ids), -1) for x in table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()))
    while len(rows):
        if ids.shape[1] < 2:
            yield rows, ids
            return
        at = ranks.argmin(axis=1)
        lowest = ranks[np.arange(len(rows)), at]
        done = lowest == NONE
        if done.any():
            yield rows[done], ids[done]
            keep = ~done
            rows, ids, ranks, merged, at = rows[keep], ids[keep], ranks[keep], merged[keep], at[keep]
            if not len(rows):
                return
        each = np.arange(len(rows))
        new = merged[each, at]
        columns = np.arange(ids.shape[1] - 1)
        shifted = columns[None, :] > at[:, None]
        ids = np.where(shifted, ids[:, 1:], ids[:, :-1])
        ids[each, at] = new
        if ids.shape[1] < 2:
            continue
        shifted = shifted[:, :-1]
        ranks = np.where(shifted, ranks[:, 1:], ranks[:, :-1])
        merged = np.where(shifted, merged[:, 1:], merged[:, :-1])
        for side in (at - 1, at):
            inside = np.flatnonzero((side >= 0) & (side < ids.shape[1] - 1))
            column = side[inside]
            ranks[inside, column], merged[inside, column] = table.find(ids[inside, column], ids[inside, column + 1])


def merge_long(table: PairTable, ids: np.ndarray) -> np.ndarray:
    """Merge one long piece: each round merges all places of the lowest rank from left to right, which equals merging them singly."""
    while len(ids) > 1:
        ranks, merged = table.find(ids[:-1], ids[1:])
        if (lowest := ranks.min()) == NONE:
            break
        at = np.flatnonzero(ranks == lowest)
        run = np.concatenate(([0], np.flatnonzero(np.diff(at) > 1) + 1))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        ids = ids.copy()
        ids[at] = merged[at]
        ids = np.delete(ids, at + 1)
    return ids


def merge_pieces(table: PairTable, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many pieces, one after another, and each piece's number of ids, from the ids and numbers of their single symbols."""
    starts = np.cumsum(sizes) - sizes
    merged, left = symbols.astype(np.int32), sizes.copy()
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 1]
    ordered = sizes[order]
    at = 0
    while at < len(order):
        shortest = int(ordered[at])
        if shortest > LONG_PIECE:
            start = starts[order[at]]
            ids = merge_long(table, merged[start : start + shortest])
            merged[start : start + len(ids)], left[order[at]] = ids, len(ids)
            at += 1
            continue
        widest = min(LONG_PIECE, shortest + shortest // 4 + 1)
        upto = min(at + max(1, MATRIX_CELLS // widest), int(np.searchsorted(ordered, widest, side="right")))
        rows = order[at:upto]
        width = int(ordered[upto - 1])
        matrix = np.full((len(rows), width), -1, dtype=np.int32)
        matrix[np.arange(width)[None, :] < sizes[rows][:, None]] = merged[places(starts[rows], sizes[rows])]
        for done, ids in merge_rows(table, matrix):
            kept = ids >= 0
            left[rows[done]] = kept.sum(axis=1)
            merged[places(starts[rows[done]], left[rows[done]])] = ids[kept]
        at = upto
    return merged[places(starts, left)], left


def text_chunks(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Chunks that encode alike wherever they stand: white space with the word after it, or trailing white space.

    A text that holds white space outside ASCII is one chunk.
    """
    _, end, first = word_spans(data, bounds)
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    filled = np.diff(first) > 0
    begin = np.concatenate(([0], end[:-1])) if len(end) else end
    begin[first[:-1][filled]] = bounds[:-1][filled]
    tail = bounds[:-1].copy()
    tail[filled] = end[first[1:][filled] - 1]
    trailing = np.flatnonzero(tail < bounds[1:])
    raw = data.tobytes()
    if any(space in raw for space in WIDE_SPACES):
        wide = np.array([any(space in raw[a:b] for space in WIDE_SPACES) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        keep, trailing = ~wide[owner], trailing[~wide[trailing]]
        whole = np.flatnonzero(wide)
        begin, end, owner = begin[keep], end[keep], owner[keep]
    else:
        whole = np.zeros(0, dtype=np.int64)
    begin = np.concatenate((begin, tail[trailing], bounds[:-1][whole]))
    end = np.concatenate((end, bounds[1:][trailing], bounds[1:][whole]))
    owner = np.concatenate((owner, trailing, whole))
    order = np.lexsort((begin, owner)) if len(trailing) or len(whole) else slice(None)
    return Words.of_spans(data, begin[order], end[order], np.searchsorted(owner[order], np.arange(texts + 1)))


class ChunkMemory:
    """Number sequences by chunk hash, in arrays: what `encode` made of every chunk met so far.

    `encode` takes distinct chunks and returns all their numbers, one chunk after another, and
    how many each has. When more than `limit` chunks are held, all are forgotten, which only
    costs time.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = REMEMBERED_CHUNKS):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.int32), 0

    def look_up(self, chunks: Words) -> tuple[np.ndarray, np.ndarray]:
        """Place in `pool` and length of each chunk's numbers."""
        keys, first, inverse = np.unique(chunks.hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = np.flatnonzero(~known)
            raw = chunks.data.tobytes()
            added, sizes = self.encode([raw[a:b].decode() for a, b in zip(chunks.begin[first[new]].tolist(), chunks.end[first[new]].tolist(), strict=True)])
            if self.used + len(added) > len(self.pool):
                self.pool = np.concatenate((self.pool[: self.used], np.zeros(self.used // 2 + 2 * len(added), np.int32)))
            self.pool[self.used : self.used + len(added)] = added
            starts = self.used + np.cumsum(sizes, dtype=np.int64) - sizes
            self.used += len(added)
            self.keys, self.at, self.size = (np.insert(old, at[new], more) for old, more in ((self.keys, keys[new]), (self.at, starts), (self.size, sizes)))
            at = np.searchsorted(self.keys, keys)
        return self.at[at][inverse], self.size[at][inverse]

    def numbers(self, chunks: Words) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of the texts one after another, and each text's bounds in them."""
        at, size = self.look_up(chunks)
        ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        return self.pool[places(at, size)], ends[chunks.first]


def encode_split(table: PairTable, pieces_of: list[list[str]], symbols: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of chunks that are split into pieces; every distinct piece is merged once.

    `symbols` turns the bytes of all pieces, given with the pieces' sizes, into ids.
    """
    numbers: dict[str, int] = {}
    listed = np.array([numbers.setdefault(piece, len(numbers)) for pieces in pieces_of for piece in pieces], dtype=np.int64)
    raw = [piece.encode() for piece in numbers]
    sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    ids, left = merge_pieces(table, symbols(np.frombuffer(b"".join(raw), dtype=np.uint8), sizes), sizes)
    starts = np.cumsum(left) - left
    ends = np.concatenate(([0], np.cumsum(left[listed])))
    counts = np.fromiter(map(len, pieces_of), dtype=np.int64, count=len(pieces_of))
    upto = np.cumsum(counts)
    return ids[places(starts[listed], left[listed])], ends[upto] - ends[upto - counts]


class ByteBpe:
    """Encodes and decodes as a rank file and a split pattern say."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = (rank, rank)
        self.table = PairTable(pairs)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(pattern).findall
        self.memory = ChunkMemory(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_split(self.table, list(map(self.split, chunks)), lambda raw, _: self.single[raw])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a null is an empty text."""
        for _, data, bounds in text_slices(texts):
            ids, ends = self.memory.numbers(text_chunks(data, bounds))
            yield from (ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_loaded: dict[type, tuple[bytes, object]] = {}


def shared_file(df: DataFrame, path: str) -> Broadcast[bytes]:
    """The content of a vocabulary file (a few MB), sent once to every executor."""
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def loaded[T](kind: type[T], content: bytes) -> T:
    """`kind(content)`, made once per Python process as long as the same content is asked for."""
    if kind not in _loaded or _loaded[kind][0] != content:
        _loaded[kind] = (content, kind(content))
    return _loaded[kind][1]


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `ids`, the token ids of every whole text. A null or empty text has no ids; rows are kept one for one."""
    file = shared_file(docs, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ByteBpe, file.value)
        for batch in batches:
            keys, texts = batch.columns
            at = 0
            for _, data, bounds in text_slices(texts):
                ids, ends = bpe.memory.numbers(text_chunks(data, bounds))
                yield pa.RecordBatch.from_arrays([keys[at : at + len(ends) - 1], pa.ListArray.from_arrays(ends.astype(np.int32), ids)], ["key", "ids"])
                at += len(ends) - 1

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(encode, f"key {docs.schema[key].dataType.simpleString()}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """`key` and `bytes`, what every list of ids stands for. Null ids give empty bytes."""
    file = shared_file(encoded, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ByteBpe, file.value)
        for batch in batches:
            made = [bpe.decode(row or []) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["key", "bytes"])

    return encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids")).mapInArrow(decode, f"key {encoded.schema[key].dataType.simpleString()}, bytes binary").withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens, and digests of its decimal ids and of the bytes they decode to.

    Encoding and decoding happen in one pass, so ids never travel between processes. A null
    text counts as empty: no tokens, and the digests of nothing. Rows that repeat an id, or have
    none, are encoded one by one.
    """
    file = shared_file(docs, ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(ByteBpe, file.value)
        decimal = [b"%d" % i for i in range(len(bpe.bytes_of))]
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for ids in bpe.encode(batch.column(1)):
                listed = ids.tolist()
                counts.append(len(listed))
                of_ids.append(hashlib.sha256(b" ".join(map(decimal.__getitem__, listed))).hexdigest())
                of_bytes.append(hashlib.sha256(bpe.decode(listed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
