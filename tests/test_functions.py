"""Scalar expressions against Python's own string, hash and rounding semantics."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import (canonical_label, normalized_name, parse_timestamp, round2, salted_hash,
                                  strip, title_case)
from tallyspark.config import CATEGORY_ALIASES


def _apply(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


WS = " \t\n  　"
text = st.text(alphabet=st.sampled_from(list("abcXYZ éÉ'-_4 .&/çÖ") + list(WS)), max_size=20)


@settings(max_examples=40, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, strip) == [v.strip() for v in values]


def python_title(s: str) -> str:
    """Reference rule: a letter after a letter is lower case, any other letter upper case."""
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


@pytest.fixture(params=["false", "true"], ids=["jvm-case", "icu-case"])
def case_mapping(request, spark):
    """Run under both case-mapping implementations Spark offers; results must not change."""
    key = "spark.sql.icu.caseMappings.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, old)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=20))
def test_title_case_matches_rule_and_python(spark, case_mapping, values):
    got = _apply(spark, values, title_case)
    assert got == [python_title(v) for v in values]
    assert got == [v.title() for v in values]
    assert _apply(spark, values, lambda c: title_case(F.concat(c, F.lit("")))) == got


def test_title_case_examples(spark, case_mapping):
    vals = ["UPI", "NetBanking", "New delhi", "o'neil", "4k tv", "CREDIT CARD", "", None]
    assert _apply(spark, vals, title_case) == ["Upi", "Netbanking", "New Delhi", "O'Neil", "4K Tv",
                                               "Credit Card", "", None]


def test_normalized_name_examples(spark, case_mapping):
    vals = ["  Laptop  ", "sofa_bed-deluxe", "TV", "-tv", "Fiqui  Phone  V90", "A\tB", None]
    got = _apply(spark, vals, lambda c: normalized_name(c, "Nan"))
    assert got == ["Laptop", "Sofa Bed Deluxe", "Tv", " Tv", "Fiqui Phone V90", "A B", "Nan"]


def test_canonical_label_examples(spark):
    vals = ["Elec", " clothing ", "home & garden", "\tHOME", "furn", "Toys", None]
    got = _apply(spark, vals, lambda c: canonical_label(c, CATEGORY_ALIASES, "NAN"))
    assert got == ["Electronics", "Clothing", "HOME & GARDEN", "Home Appliances", "Furniture", "TOYS", "NAN"]


def test_parse_timestamp_layouts(spark):
    import datetime as dt
    vals = ["01/06/2026", "2026-06-01", "06-01-2026", "2026-6-1 10:20:30", "2026-06-01T10:20:30",
            "31/02/2026", "2025-13-45", "junk", "", "01/06/26", "N/A", " 2026-06-01", "12026-06-01", None]
    got = _apply(spark, vals, parse_timestamp)
    d = dt.datetime(2026, 6, 1)
    assert got == [d, d, d, dt.datetime(2026, 6, 1, 10, 20, 30), dt.datetime(2026, 6, 1, 10, 20, 30),
                   None, None, None, None, None, None, None, None, None]


def test_dates_match_the_whole_text(spark):
    assert set(_apply(spark, ["2026-06-01\n", "1/6/2026\n", "6-1-2026\n"], parse_timestamp)) == {None}


def test_salted_hash_matches_hashlib(spark):
    # Made-up names and numbers, for the test only.
    vals = ["Asha Rao", "9876543210", " spaced ", "Ünïcode", None]
    got = _apply(spark, vals, lambda c: salted_hash(c, "test-salt"))
    want = [hashlib.sha256(f"{v}_test-salt".encode()).hexdigest()[:16] if v is not None else "MASKED_NULL"
            for v in vals]
    assert got == want
    assert got[0] == "068609c77e1b931b" and got[1] == "e9987e8db1bf4407"


def test_salted_hash_needs_salt():
    with pytest.raises(ValueError):
        salted_hash("x", "")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=30))
def test_round2_matches_numpy(spark, values):
    got = _apply(spark, values, round2, "double")
    assert got == [float(np.round(v, 2)) for v in values]


def test_round2_half_even_cases(spark):
    vals = [0.125, 1.015, 2.675, -0.125]
    assert _apply(spark, vals, round2, "double") == [0.12, 1.01, 2.68, -0.12] == [float(np.round(v, 2)) for v in vals]
