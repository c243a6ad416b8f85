"""Quality reports and the approximate median against brute-force pandas / Python versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import impute_group_median
from tallyspark.plans import reports as R


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _pandas(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_column_profile_matches_pandas(spark, base):
    got = {(r.sheet, r.column_name): r for r in R.column_profile_report(spark, base).collect()}
    for name in ("retail_data1", "retail_data2", "product_details"):
        df = _pandas(base, name).drop(columns=["row_no"], errors="ignore")
        nulls = df.isnull().sum()
        pct = (nulls / len(df) * 100).round(2)
        for col in df.columns:
            r = got[(name, col)]
            assert r.null_count == nulls[col] and r.total_rows == len(df) and r.total_columns == len(df.columns)
            assert r.null_percentage == pytest.approx(float(pct[col]), abs=1e-9)


def test_duplicate_row_count_matches_pandas(spark, base):
    got = {r.sheet: r for r in R.duplicate_row_count_report(spark, base).collect()}
    for name in ("retail_data1", "retail_data2", "product_details"):
        df = _pandas(base, name).drop(columns=["row_no"], errors="ignore")
        assert got[name].duplicate_rows == int(df.duplicated().sum())
        assert got[name].total_rows == len(df)


def test_approximate_median_within_one_percent_rank(spark):
    rng = np.random.default_rng(7)
    # Made-up prices: one large group with many distinct values, one small group, null prices.
    rows = [(i, "wide", float(p)) for i, p in enumerate(rng.gamma(2.0, 500.0, 5000).round(2))]
    rows += [(10_000 + i, "small", float(p)) for i, p in enumerate([5.0, 1.0, 3.0])]
    rows += [(20_000, "wide", None), (20_001, "small", None), (20_002, None, None)]
    df = spark.createDataFrame(rows, "row_no long, category string, price double")
    df = df.withColumn("price_source", F.when(F.col("price").isNotNull(), F.lit("given")))
    out = {r.row_no: r for r in impute_group_median(df, relative_error=0.001).collect()}
    for group, row in (("wide", 20_000), ("small", 20_001)):
        known = sorted(p for _, g, p in rows if g == group and p is not None)
        n = len(known)
        lo, hi = known[max(1, math.floor(0.49 * n)) - 1], known[min(n, math.ceil(0.51 * n)) - 1]
        assert lo <= out[row].price <= hi and out[row].price_source == "median"
    assert out[20_002].price is None and out[20_002].price_source is None
