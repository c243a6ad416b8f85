"""Find stretches of words that repeat themselves, through a grammar that compresses the texts.

The word ids of many texts are compressed as Re-Pair does: two neighbouring symbols that occur often
are replaced by a new symbol that stands for both. When no pair repeats, what is left is folded two by
two, until every text is one symbol. A run of repeated words lies across the inner boundary of exactly
one symbol that holds it whole. So each new symbol is searched once, along its own boundary, and what
is found there holds at every place where the symbol stands. A symbol may cut a run that goes on
beside it; the symbol above then holds the whole run, and only the longest stretches are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.blocks import chunks
from tallyspark.llm.words import column_words

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1220703125)
_AT_ONCE = 1 << 20
_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Runs in every text, and the text with each run cut down to its first period.

    A run is a longest stretch of words in which each word equals the one period words before it. It
    counts with its smallest period if it has at least repeats periods (4 or more) and shortest words.

    Returns per row: doc_id, n_words, runs (first word, length and period, by start and then period) and
    collapsed_text (the words left, joined by one space). A null or blank text has no words and no runs.
    Repeated rows are judged each, other columns are ignored, and an empty table gives no rows. Texts are
    read whole, whatever their length.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more: one side of a boundary then holds two periods")

    def search(batches):
        for batch in batches:
            for first, texts in chunks(batch[1]):
                words = column_words(texts)
                runs = _runs(words.hashes, words.offsets, repeats, shortest)
                ids = batch[0].slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_columns(texts, words.offsets, *runs)], names=["doc_id", "n_words", "runs", "collapsed_text"])

    rows = documents.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"cast(`{text_column}` as string) as text")
    return rows.mapInArrow(search, _SCHEMA)


def _columns(texts: pa.Array, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    bounds = np.searchsorted(starts, offsets)
    dropped = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(dropped, starts + periods, 1)
    np.add.at(dropped, ends, -1)
    kept = np.cumsum(dropped) == 0
    within = starts - np.repeat(offsets[:-1], np.diff(bounds))
    listed = pa.StructArray.from_arrays([pa.array(within), pa.array(ends - starts), pa.array(periods)], fields=list(_RUNS.value_type))
    collapsed = []
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").encode().split()
        if bounds[i] < bounds[i + 1]:
            words = [word for word, stays in zip(words, kept[offsets[i] : offsets[i + 1]].tolist(), strict=True) if stays]
        collapsed.append(b" ".join(words).decode())
    return [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed, type=_RUNS), pa.array(collapsed, pa.string())]


class _Stretches:
    """Compares stretches of a sequence by polynomial sums modulo two primes."""

    def __init__(self, items: np.ndarray):
        self.items, self._sums, self._powers = items, [], []
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(items):
                powers = np.append(powers, powers * (int(powers[-1]) * base % prime) % prime)
            terms = (items % np.uint64(prime)).astype(np.int64) * powers[: len(items)] % prime
            self._sums.append(np.append(0, np.cumsum(terms)))
            self._powers.append(powers)

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the n items from a on equal those from b on, for a <= b."""
        same = np.ones(len(a), dtype=bool)
        for prime, sums, powers in zip(_PRIMES, self._sums, self._powers, strict=True):
            same &= (sums[a + n] - sums[a]) % prime * powers[b - a] % prime == (sums[b + n] - sums[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many items from a and b on are equal, forwards (step 1) or before them backwards (step -1)."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            half = (low[open_] + high[open_] + 1) // 2
            back = half if step < 0 else 0
            same = self.equal(a[open_] - back, b[open_] - back, half)
            low[open_[same]] = half[same]
            high[open_[~same]] = half[~same] - 1
        return low


def _periods(most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every period from 1 to most of each symbol, as (symbol, period), some at a time."""
    ends = np.cumsum(most)
    for low in range(0, int(ends[-1]) if len(ends) else 0, _AT_ONCE):
        flat = np.arange(low, min(low + _AT_ONCE, int(ends[-1])))
        symbol = np.searchsorted(ends, flat, side="right")
        yield symbol, flat - (ends - most)[symbol] + 1


def _across(text: _Stretches, begin: np.ndarray, middle: np.ndarray, end: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Stretches around the boundary in the middle of each symbol: (symbol, start, end, period).

    With four periods or more, one side of the boundary holds two of them, so only squares that touch
    the boundary need to be looked at.
    """
    items, found = text.items, []
    for left in (True, False):
        for symbol, period in _periods((middle - begin if left else end - middle) // 2):
            at = middle[symbol]
            # The last word of the first half, against the last of the second.
            last = at - 1 if left else at + 2 * period - 1
            near = np.flatnonzero(items[last] == items[last - period])
            symbol, period, at = symbol[near], period[near], at[near]
            a = at - 2 * period if left else at
            square = text.equal(a, a + period, period)
            symbol, period, a = symbol[square], period[square], a[square]
            back = text.reach(a, a + period, a - begin[symbol], -1)
            ahead = text.reach(a + period, a + 2 * period, end[symbol] - a - 2 * period, 1)
            start, stop = a - back, a + 2 * period + ahead
            long = stop - start >= np.maximum(repeats * period, shortest)
            found.append((symbol[long], start[long], stop[long], period[long]))
    return _smallest_periods(*map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 4


def _smallest_periods(symbol: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """A stretch of period p also has period 2p; keep each stretch once, with its smallest."""
    order = np.lexsort((period, end, start, symbol))
    columns = [x[order] for x in (symbol, start, end, period)]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns[:3]], axis=0)
    return tuple(x[new] for x in columns)


def _frequent(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those that occur twice or more, before rarer ones that overlap them.

    keys numbers the pair at each place, or is -1. In a stretch of one repeated symbol, every second pair goes.
    """
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    worth = np.where((keys >= 0) & (counts[keys] > 1), rank[keys], -1)
    heads = np.flatnonzero(np.append(True, worth[1:] != worth[:-1]))
    values = worth[heads]
    best = (values >= 0) & (values > np.append(-1, values[:-1])) & (values > np.append(values[1:], -1))
    sizes = np.diff(np.append(heads, len(worth)))
    return np.repeat(best, sizes) & ((np.arange(len(worth)) - np.repeat(heads, sizes)) % 2 == 0)


def _runs(hashes: np.ndarray, offsets: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in the texts of a chunk as (start, end, period), by start and then period."""
    text = _Stretches(hashes)
    known, symbols = np.unique(hashes, return_inverse=True)
    begin = np.arange(len(hashes))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    named, folding, found = len(known), False, []
    while len(symbols) > 1:
        together = owner[:-1] == owner[1:]
        if not together.any():
            break
        end = np.append(begin[1:], len(hashes))  # of each symbol; texts follow each other without gaps
        if not folding:
            keys = np.full(len(together), -1)
            pairs, first, which, counts = np.unique((symbols[:-1][together] << 32) | symbols[1:][together], return_index=True, return_inverse=True, return_counts=True)
            keys[together] = which
            chosen = np.flatnonzero(_frequent(keys, counts))
            if len(chosen) * 64 < len(symbols):
                folding = True  # hardly any pair repeats
        if folding:
            place = np.arange(len(symbols)) - np.searchsorted(owner, owner)
            chosen = np.flatnonzero(together & (place[:-1] % 2 == 0))
            which, first = np.arange(len(chosen)), chosen
        else:
            pairs, first, which = np.unique(keys[chosen], return_index=True, return_inverse=True)
            first = chosen[first]
        symbol, start, stop, period = _across(text, begin[first], begin[first + 1], end[first + 1], repeats, shortest)
        if len(symbol):
            found.append(_everywhere(symbol, start - begin[first][symbol], stop - start, period, which, begin[chosen]))
        symbols[chosen] = named + which
        named += len(first)
        stays = np.ones(len(symbols), dtype=bool)
        stays[chosen + 1] = False
        symbols, begin, owner = symbols[stays], begin[stays], owner[stays]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return _longest(*map(np.concatenate, zip(*found, strict=True)))


def _everywhere(symbol: np.ndarray, shift: np.ndarray, length: np.ndarray, period: np.ndarray, which: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Translate stretches within symbols to every place where the symbol stands."""
    order = np.argsort(which, kind="stable")
    low, high = (np.searchsorted(which[order], symbol, side=side) for side in ("left", "right"))
    times = high - low
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
    start = begin[order[place]] + np.repeat(shift, times)
    return start, start + np.repeat(length, times), np.repeat(period, times)


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop stretches that lie within another one of the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (end.max() + 1) + end
    keep = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]
