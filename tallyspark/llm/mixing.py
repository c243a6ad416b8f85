"""Sample documents so that their tokens follow target shares of several attributes at once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Targets = Mapping[str, Mapping[str, float] | None]
_REST = ""


def rake(totals: np.ndarray, margins: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """Iterative proportional fitting: scale totals until its shares along each axis meet margins.

    Empty cells stay empty, and a value without tokens gives its share to the others. Where the margins
    can't all be met, the last one is met and the others are as close as the rounds brought them.
    """
    fitted = totals / totals.sum()
    for _ in range(rounds):
        before = fitted
        for axis, margin in enumerate(margins):
            others = tuple(i for i in range(fitted.ndim) if i != axis)
            now = fitted.sum(axis=others)
            wanted = np.where(now > 0, margin, 0)
            scale = np.divide(wanted / max(wanted.sum(), 1e-300), now, out=np.zeros_like(now), where=now > 0)
            fitted = fitted * np.expand_dims(scale, others)
        if np.abs(fitted - before).max() < tolerance:
            break
    return fitted


def tempered(totals: np.ndarray, power: float) -> np.ndarray:
    """Shares of totals raised to a power and made to sum to 1: 1 leaves them as they are, 0 makes them equal."""
    wanted = np.where(totals > 0, (totals / totals.sum()) ** power, 0)
    return wanted / wanted.sum()


def chances(share: np.ndarray, wanted: np.ndarray, short: float, least_kept: float) -> np.ndarray:
    """Chance to stay for each cell, so that the shares of what stays approach the wanted ones.

    The chances follow wanted over share, up to 1. They are as small as the targets need, but cells that
    are to make up less than the share short may stay rarer than wanted, and so may more cells if less than
    least_kept would stay otherwise.
    """
    ratio = np.divide(wanted, share, out=np.zeros_like(share), where=share > 0)
    order = np.argsort(-ratio, axis=None)[: np.count_nonzero(ratio)]
    steps = 1 / ratio.ravel()[order]  # the factor from which on a cell stays whole
    whole = np.cumsum(wanted.ravel()[order])
    kept = np.cumsum(share.ravel()[order]) + steps * (whole[-1] - whole)
    needed = steps[min(np.searchsorted(whole, short, side="right"), len(steps) - 1)]
    return np.minimum(1, ratio * max(needed, np.interp(least_kept, np.append(0, kept), np.append(0, steps))))


def mix_to_targets(
    documents: DataFrame,
    tokens: Column,
    targets: Targets,
    keys: list[str],
    attributes: Mapping[str, Column] | None = None,
    seed: int = 0,
    power: float = 0.5,
    short: float = 0.0,
    least_kept: float = 0.0,
) -> DataFrame:
    """Keep documents at random so that tokens of the sample meet the target share of every attribute.

    targets has shares for named values of each attribute, which is a column or one of attributes. All
    other values, null included, share what is left to 1. An attribute with None instead of shares gets
    a target for every value that the corpus has: its measured share to this power, so that rare values
    gain and common ones lose (0.5 turns 80 and 20 percent into 67 and 33). Null then counts as an empty
    value, and the table of token totals grows with the number of values; otherwise targets fix its size.

    The cells of that table are raked to the targets, and a cell's weight over its present share is the
    chance of its documents, scaled so that the most wanted cell is kept whole. Rare cells that are wanted
    often would cost most of the corpus. Those that make up less than the share short of the targets may
    therefore fall short of them, and so may more of them where less than the share least_kept of all tokens
    would stay; they are kept whole. Values with a target of 0 go in any case. The choice depends on keys and
    seed alone, so it can be repeated, and rows with equal keys stay or go together.

    Adds sampling_probability; a column of that name is replaced. Documents without tokens follow their
    cell. An empty table gives no rows.
    """
    attributes = attributes or {}
    names, cells = list(targets), []
    for name in names:
        value = attributes.get(name, F.col(name)).cast("string")
        cells.append(F.coalesce(value, F.lit(_REST)) if targets[name] is None else F.when(value.isin(*targets[name]), value).otherwise(_REST))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "sampling_probability"]
    totals = documents.select(*(c.alias(f"c{i}") for i, c in enumerate(cells)), tokens.cast("double").alias("n"))
    totals = totals.groupBy(*(f"c{i}" for i in range(len(cells)))).agg(F.sum("n")).collect()
    values = [sorted({_REST, *(row[i] for row in totals)}) if targets[name] is None else [*targets[name], _REST] for i, name in enumerate(names)]
    places = [{v: i for i, v in reversed(list(enumerate(known)))} for known in values]
    table = np.zeros([len(v) for v in values])
    for *cell, n in totals:
        table[tuple(place[c] for place, c in zip(places, cell, strict=True))] = n or 0
    chance = np.ones_like(table)
    if table.sum() > 0:
        margins = []
        for axis, name in enumerate(names):
            if targets[name] is None:
                margins.append(tempered(table.sum(axis=tuple(i for i in range(table.ndim) if i != axis)), power))
            else:
                margins.append(np.array([*targets[name].values(), max(0.0, 1 - sum(targets[name].values()))]))
        chance = chances(table / table.sum(), rake(table, margins), short, least_kept)
    place = reduce(lambda total, i: total * len(values[i]) + F.array_position(F.array(*map(F.lit, values[i])), cells[i]) - 1, range(len(cells)), F.lit(0))
    probability = F.element_at(F.array(*(F.lit(float(p)) for p in chance.ravel())), (place + 1).cast("int"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 53)) / float(1 << 53)
    return documents.select(*kept, probability.alias("sampling_probability")).where(drawn < F.col("sampling_probability"))
