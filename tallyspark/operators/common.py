"""Helpers shared by operators: bounded broadcasts and null-safe key joins."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to shuffle.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the small tables it is
    meant for. With ``max_rows=None`` the choice is left to the optimizer and AQE, which
    broadcast by measured size and split skewed partitions of a shuffled join.
    """
    if max_rows is None:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize_if_bounded(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Compute a small derived table once and broadcast it if its size stays under ``max_rows``.

    The table is cached (recomputed from lineage if an executor is lost) so that the size check
    and the later join do not compute it twice.
    """
    if max_rows is None:
        return df
    cached = df.cache()
    if cached.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(cached)
    return cached


def prefixed(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Rename ``cols`` with ``prefix`` so a join of derived tables has no ambiguous columns."""
    return df.withColumnsRenamed({c: prefix + c for c in cols})


def key_condition(keys: Sequence[str], prefix: str, null_safe: Sequence[str] = ()) -> Column:
    """Join condition ``key = prefix+key`` over ``keys``; keys in ``null_safe`` match NULL to NULL."""
    cond = None
    for k in keys:
        left, right = F.col(k), F.col(prefix + k)
        term = left.eqNullSafe(right) if k in null_safe else left == right
        cond = term if cond is None else cond & term
    return cond


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Large inputs already arrive in many splits and are returned unchanged. A small input stored
    as a few large row groups would otherwise run its CPU-heavy row cleaning in a few tasks, so
    it is redistributed round-robin (an explicit count, which AQE does not coalesce away).
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) keep the scan's own splits.
        return df
    if current >= target:
        return df
    return df.repartition(target)
