"""Words and rolling hashes of whole Arrow text columns, computed with numpy inside Spark tasks.

A word is a run of bytes other than the space and the control characters tab, line feed, vertical
tab, form feed and carriage return. Every function takes a whole column at once, so the cost per
document is a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"

_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, salt: int) -> np.ndarray:
    """n fixed odd 64-bit multipliers; another salt gives others."""
    start = np.uint64((salt * 0x9E3779B97F4A7C15 + 1) % 2**64)
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + start) | np.uint64(1)


@dataclass
class Bytes:
    """UTF-8 bytes of a text column, one text after the other; null texts are empty."""

    data: np.ndarray
    offsets: np.ndarray  # of each text in data, and the end


@dataclass
class Words:
    """Words of a text column; text i has words[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray  # 64 bits for each word
    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray  # behind its last byte
    data: np.ndarray


def column_bytes(texts: pa.Array) -> Bytes:
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return Bytes(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return Bytes(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def blank_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes are blanks."""
    return _IS_BLANK[data]


def column_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each text; lower: A to Z count as a to z."""
    found = column_bytes(texts)
    data, offsets = found.data, found.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_IS_BLANK[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words end with their text
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    word_offsets = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), word_offsets, starts, ends, data)
    if lower:
        data = _LOWER[data]
    lengths = ends - starts
    places = multipliers(int(lengths.max()), 1)
    kept = inside[1:-1]
    heads = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(heads, lengths)
    terms = (data[kept].astype(np.uint64) + np.uint64(1)) * places[within]
    return Words(mix(np.add.reduceat(terms, heads)), word_offsets, starts, ends, data)


def sequence_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n neighbouring items: result[i] covers items[i:i + n]; empty where there are fewer."""
    if len(items) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(items) - n + 1, np.uint64)
    for k, factor in enumerate(multipliers(n, 2)):
        total += items[k : k + len(total)] * factor
    return mix(total)


def part_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text that holds each place, for places by rising order within the texts."""
    return np.searchsorted(offsets, places, side="right") - 1
