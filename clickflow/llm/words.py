"""Hashes of words and word sequences, computed for many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are read from Arrow's UTF-8 buffers, so no Python object is made per
word. Memory stays bounded because texts are taken in slices of about `SLICE_BYTES`; one
longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Words:
    """Words of several texts: word i covers bytes `begin[i]:end[i]` of `data`, and text t has words `first[t]:first[t + 1]`."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_spans(cls, data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, lower: bool = False) -> Words:
        return cls(data, begin, end, first, _span_hashes((_LOWER if lower else _PLAIN)[data], begin, end, _BYTE_BASE))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


_powers_made: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of an odd base and of its inverse modulo 2**64."""
    if base not in _powers_made or len(_powers_made[base][0]) < size:
        made = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(1 << max(16, size.bit_length()), factor, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers_made[base] = (made[0], made[1])
    return _powers_made[base]


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes `start`, `start + 1`, ... of `size` items for each start, one after another."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of `values[begin:end]` for each span, whatever its place: prefix sums of values times powers."""
    powers, inverse = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * inverse[begin])


def _byte_values(lower: bool) -> np.ndarray:
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    if lower:
        table[65:91] = table[97:123]
    return table


_PLAIN, _LOWER = _byte_values(False), _byte_values(True)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string array: the first text's index, the bytes, and each text's bounds in them. A null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        yield at, whole[bounds[at] : bounds[upto]], bounds[at : upto + 1] - bounds[at]
        at = upto


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word of the texts between consecutive `bounds`, and the index of each text's first word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    word = inside[1:-1]
    starts, stops = word & ~inside[:-2], word & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends with its text
    starts[edges] = word[edges]
    stops[edges - 1] = word[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return begin, end, np.searchsorted(begin, bounds)


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """The words of the texts that lie in `data` between consecutive `bounds`; `lower` makes A-Z equal to a-z."""
    return Words.of_spans(data, *word_spans(data, bounds), lower)


def sequence_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `length` consecutive words of one text, with the index of the first word."""
    sizes = np.diff(words.first)
    counts = np.maximum(sizes - length + 1, 0)
    starts = places(words.first[:-1], counts)
    return _span_hashes(words.hashes, starts, starts + length, _WORD_BASE), starts


def stretch_hashes(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words from each `begin` up to its `end`, of whatever length."""
    return _span_hashes(words.hashes, begin, end, _WORD_BASE)


def whole_hashes(words: Words) -> np.ndarray:
    """One hash of each text's whole word sequence."""
    return stretch_hashes(words, words.first[:-1], words.first[1:])
