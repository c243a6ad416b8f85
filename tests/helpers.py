"""Helpers for tests: order-insensitive row comparison and small input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import SparkSession

from tallyspark.schemas import FEED_SCHEMA, PRODUCT_SCHEMA


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same_rows(got, expected):
    g, e = canon(got), canon(expected)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)}"
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"only here: {list(gs - es)[:3]}; only expected: {list(es - gs)[:3]}")


FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def feed(spark: SparkSession, rows: list[dict]):
    """A feed DataFrame from dicts; missing columns are null."""
    data = [tuple(r.get(c) for c in FEED_COLUMNS) for r in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)
