"""Windows of n neighbouring items (bytes or words) that occur more than once in a corpus.

Only few windows repeat, so they are searched in two steps. Every window has an anchor: the run of q
items in it with the smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so anchors are few. Windows whose anchor occurs nowhere else cannot repeat; only the
others are compared in full, by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyspark.llm.words import mix

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE_BITS = np.uint64(28)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * _LEFT
    out ^= out >> np.uint64(29)
    out += right
    out *= _RIGHT
    out ^= out >> np.uint64(32)
    return out


class Runs:
    """Identifiers of all runs of items: those of length 2h come from two of length h, the second h
    items later, so every length builds on the shorter ones."""

    def __init__(self, items: np.ndarray):
        self._by_length = {1: items}

    def of(self, n: int) -> np.ndarray:
        """Identifier of items[i:i + n] for each i."""
        if n not in self._by_length:
            half = 1 << ((n - 1).bit_length() - 1)
            shorter = self.of(half)
            count = max(0, len(self._by_length[1]) - n + 1)
            self._by_length[n] = _joined(shorter[:count], shorter[n - half : n - half + count])
        return self._by_length[n]


@dataclass
class Windows:
    starts: np.ndarray  # first item of each window that lies within one text
    anchors: np.ndarray  # identifier of its anchor
    places: np.ndarray  # first item of that anchor
    runs: Runs
    width: int

    def seeds(self) -> np.ndarray:
        """Identifiers of the anchors, each place once."""
        return self.anchors[np.diff(self.places, prepend=-1) != 0]

    def identifiers(self, chosen: np.ndarray) -> np.ndarray:
        """64-bit identifier of each chosen window."""
        return mix(self.runs.of(self.width)[self.starts[chosen]])


def windows_of(items: np.ndarray, offsets: np.ndarray, width: int, q: int) -> Windows:
    """Windows of width items with their anchors of q items; text i has items[offsets[i]:offsets[i + 1]]."""
    runs = Runs(items)
    if len(items) < width:
        return Windows(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), runs, width)
    if len(items) > int(_PLACE):
        raise ValueError(f"a text has more than {int(_PLACE)} items")
    grams = runs.of(q)
    # Ranked by another hash than the identifier: the smallest identifiers would crowd at one end of their range.
    ranked = mix(grams)
    ranked &= ~_PLACE
    ranked |= np.arange(len(grams), dtype=np.uint64)
    span, reach = width - q + 1, 1
    while 2 * reach <= span:
        ranked = np.minimum(ranked[:-reach], ranked[reach:])
        reach *= 2
    if span > reach:
        ranked = np.minimum(ranked[: len(ranked) - (span - reach)], ranked[span - reach :])
    inside = np.zeros(len(items) + 1, dtype=np.int32)
    lengths = np.diff(offsets)
    long = lengths >= width
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - width + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1])[: len(ranked)] > 0)
    places = (ranked[starts] & _PLACE).astype(np.int64)
    return Windows(starts, grams[places], places, runs, width)


def distinct(parts: list[np.ndarray]) -> np.ndarray:
    """Sorted distinct values of several arrays."""
    if not parts:
        return np.zeros(0, np.uint64)
    values = np.concatenate(parts)
    values.sort()  # several times faster than the hash table of np.unique, and in place
    return _once(values)


def repeated(parts: list[np.ndarray]) -> np.ndarray:
    """Sorted values that occur twice or more in several arrays."""
    values = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
    return _once(values[1:][values[1:] == values[:-1]])


def _once(ordered: np.ndarray) -> np.ndarray:
    """Each value of a sorted array once."""
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array among."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[place] == values


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n items lie in a window that begins at one of starts."""
    steps = np.zeros(n + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, n), -1)
    return np.cumsum(steps[:-1]) > 0


def ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of set flags, end exclusive."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
