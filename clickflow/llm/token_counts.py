"""Exact token counts of texts and of all their prefixes.

In byte-pair encoding, the encoding of a prefix is the encoding of a shorter prefix plus one
last token, and only one last token fits. So one pass over a piece gives the number of
tokens at every prefix. These numbers are kept per distinct chunk of text; the count of a
text is a sum over its chunks, and where a text must be cut to fit a budget is looked up
instead of encoded again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickflow.llm.bpe import SPLIT_PATTERN, ChunkMemory, loaded, shared_file, text_chunks
from clickflow.llm.words import text_slices

REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_PIECES = 200_000
NEVER = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens at every prefix, as a byte-level tokenizer file (JSON with `vocab` and `merges`) encodes them."""

    def __init__(self, tokenizer_file: bytes):
        said = json.loads(tokenizer_file)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(map(symbols.__getitem__, token))
        specials = [t["content"] for t in said["added_tokens"]]
        self.ids = {as_bytes(token): i for token, i in said["model"]["vocab"].items() if token not in specials}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(said["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.made_of.setdefault(self.ids[left + right], (rank, *pair))
        self.spaced = regex.compile(r"\s*\S+|\s+").findall
        self.special = re.compile(f"({'|'.join(map(re.escape, specials))})" if specials else r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[str, list[int]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.memory = ChunkMemory(self.count_chunks, REMEMBERED_CHUNKS)

    def fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border comes before the merges that made them.

        Both are taken apart from the border outwards, the later merge first; a pair that stood
        at the border at some time must not have merged while it stood there.
        """
        key = left, right
        if (known := self.neighbours.get(key)) is not None:
            return known
        left_until = right_until = NEVER
        while True:
            across = self.rank.get((left, right), NEVER)
            if across < left_until and across <= right_until and across != NEVER:
                result = False
                break
            left_made, right_made = self.made_of.get(left, (-1,)), self.made_of.get(right, (-1,))
            if left_made[0] < 0 and right_made[0] < 0:
                result = True
                break
            if left_made[0] >= right_made[0]:
                left_until, left = left_made[0], left_made[2]
            else:
                right_until, right = right_made[0], right_made[1]
        if len(self.neighbours) >= 4 * REMEMBERED_PIECES:
            self.neighbours.clear()
        self.neighbours[key] = result
        return result

    def count_piece(self, piece: bytes) -> list[int]:
        """Number of tokens of `piece[:1]`, `piece[:2]` and so on."""
        last, counts, ids, neighbours = [-1], [0], self.ids, self.neighbours
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = ids.get(piece[start:end])
                if token is None:
                    continue
                before = last[start]
                fits = start == 0 or neighbours.get((before, token))
                if fits or fits is None and self.fits(before, token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts[1:]

    def count_text(self, text: str) -> list[int]:
        """The numbers of a text without special tokens, whose only white space before other characters leads it."""
        numbers: list[int] = []
        total = 0
        for piece in self.split(text):
            if (counts := self.pieces.get(piece)) is None:
                counts = self.count_piece(piece.encode())
                if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # "'re" is one piece, but its beginning "'r" is two
                    counts[:-1] = range(1, len(counts))
                if len(self.pieces) >= REMEMBERED_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = counts
            numbers += [n + total for n in counts] if total else counts
            total = numbers[-1]
        if text[1:2].isspace():  # text that ends within leading white space has all of it in one piece
            space = len(text) - len(text.lstrip())
            if space < len(text):
                counts = self.count_piece(text[:space].encode())
                numbers[: len(counts)] = counts
        return numbers

    def count_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens at every byte of each chunk, and each chunk's bytes."""
        made: list[int] = []
        sizes = []
        for chunk in chunks:
            before = len(made)
            if chunk.isascii() and not self.special.search(chunk):
                made += self.count_text(chunk)
            else:
                self.count_sections(self.special.split(chunk), made)
            sizes.append(len(made) - before)
        return np.array(made, dtype=np.int32), np.array(sizes, dtype=np.int64)

    def count_sections(self, sections: list[str], made: list[int]) -> None:
        """Add the numbers of a chunk that was split at special tokens, which stand at odd places."""
        total = before = 0
        for i, section in enumerate(sections):
            if i % 2:  # until its last byte, a special token is a continuation of the text before it
                made += [n + before for n in self.count_text(sections[i - 1] + section)[-len(section.encode()) :]]
                made[-1] = total = total + 1
                continue
            before = total
            for text in self.spaced(section):
                made += [n + total for n in self.count_text(text)]
                total = made[-1]


def cut_within(numbers: np.ndarray, raw: bytes, limit: int) -> int:
    """Bytes of the longest beginning of a chunk that has at most `limit` tokens and ends between characters."""
    for at in np.flatnonzero(numbers <= limit)[::-1].tolist():
        if at + 1 == len(raw) or raw[at + 1] & 0xC0 != 0x80:
            return at + 1
    return 0


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, whether the tokens exceed `limit`, and `fitting_bytes`, the length of its longest beginning within `limit`.

    Counts are those of the tokenizer file without added begin or end tokens; a special token
    written out in a text counts as that token. A null or empty text has no bytes and no tokens. Rows that repeat an id,
    or have none, are counted one by one.
    """
    file = shared_file(docs, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(PrefixCounter, file.value)
        pool = counter.memory
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                chunks = text_chunks(data, bounds)
                at, size = pool.look_up(chunks)
                ends = np.concatenate(([0], np.cumsum(pool.pool[at + size - 1], dtype=np.int64)))
                tokens = ends[chunks.first[1:]] - ends[chunks.first[:-1]]
                fitting = np.diff(bounds)
                for text in np.flatnonzero(tokens > limit).tolist():
                    before = ends[chunks.first[text]]
                    over = int(np.searchsorted(ends, before + limit, side="right")) - 1
                    begin, end = int(chunks.begin[over]), int(chunks.end[over])
                    numbers = pool.pool[at[over] : at[over] + size[over]]
                    fitting[text] = begin - bounds[text] + cut_within(numbers, data[begin:end].tobytes(), int(before + limit - ends[over]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(tokens)], pa.array(np.diff(bounds)), pa.array(tokens), pa.array(tokens > limit), pa.array(fitting)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long")
