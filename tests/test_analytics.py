"""The planned analyses against brute-force Python versions on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pytest

from tallyspark.operators import analytics as A
from tallyspark.schemas import CURATED_SCHEMA

NAMES = [f.name for f in CURATED_SCHEMA.fields]


def curated_rows():
    """Made-up curated rows: four customers and guests, four products, one undated row."""
    rows = []
    specs = [
        # (id, customer, product, category, day, quantity, revenue)
        (1, 1, "Laptop", "Electronics", dt.datetime(2025, 1, 3), 1, 1000.0),
        (2, 1, "Mouse", "Electronics", dt.datetime(2025, 1, 20), 2, 40.0),
        (3, 1, "Laptop", "Electronics", dt.datetime(2025, 3, 5), 1, 1000.0),
        (4, 2, "Sofa", "Furniture", dt.datetime(2025, 2, 14), 1, 800.0),
        (5, 2, "Chair", "Furniture", dt.datetime(2025, 2, 14), 4, 400.0),
        (6, 2, "Mouse", "Electronics", dt.datetime(2025, 4, 1), 1, 20.0),
        (7, 3, "Chair", "Furniture", dt.datetime(2025, 4, 2), 2, 200.0),
        (8, None, "Laptop", "Electronics", dt.datetime(2025, 4, 30), 3, 3000.0),
        (9, 3, "Sofa", "Furniture", None, 1, 800.0),
        (10, 3, "Mouse", None, dt.datetime(2025, 4, 2), 5, None),
        (11, 4, "Mouse", "Electronics", dt.datetime(2025, 4, 10), 1, 20.0),
    ]
    for tid, cust, prod, cat, day, qty, rev in specs:
        r = dict.fromkeys(NAMES)
        r.update(transaction_id=tid, customer_id=cust, product_name_standardized=prod, category_prod=cat,
                 transaction_date=day, quantity=qty, revenue=rev,
                 transaction_year=day.year if day else None, transaction_month=day.month if day else None)
        rows.append(r)
    return rows


@pytest.fixture(scope="module")
def curated(spark):
    rows = curated_rows()
    return spark.createDataFrame([tuple(r[n] for n in NAMES) for r in rows], CURATED_SCHEMA)


def test_daily_anomalies_brute_force(curated):
    rows = [r for r in curated_rows() if r["transaction_date"]]
    days = {}
    for r in rows:
        d = r["transaction_date"].date()
        rev, n = days.get(d, (0.0, 0))
        days[d] = (rev + (r["revenue"] or 0.0), n + 1)
    med = statistics.median(v[0] for v in days.values())
    mad = statistics.median(abs(v[0] - med) for v in days.values())
    got = {r.sale_date: r for r in A.daily_anomalies(curated).collect()}
    assert set(got) == set(days)
    for d, (rev, n) in days.items():
        assert got[d].revenue == pytest.approx(rev) and got[d].transactions == n
        assert got[d].revenue_z == pytest.approx(0.6745 * (rev - med) / mad)


def test_seasonality_brute_force(curated):
    rows = [r for r in curated_rows() if r["transaction_year"]]
    months = {}
    for r in rows:
        k = (r["transaction_year"], r["transaction_month"])
        months[k] = months.get(k, 0.0) + (r["revenue"] or 0.0)
    overall = np.mean(list(months.values()))
    got = {(r.period_type, r.period): r for r in A.seasonality(curated).collect()}
    for (y, m), v in months.items():
        assert got[("month", m)].seasonal_index == pytest.approx(v / overall)
    assert {p for t, p in got if t == "weekday"} <= set(range(1, 8))


def test_demand_forecast_brute_force(curated):
    got = {r.product_name: r for r in A.demand_forecast(curated).collect()}
    series = {}
    for r in curated_rows():
        if r["transaction_year"]:
            months = series.setdefault(r["product_name_standardized"], {})
            months[r["transaction_month"]] = months.get(r["transaction_month"], 0) + r["quantity"]
    assert set(got) == set(series)
    for p, months in series.items():
        y = [months.get(m, 0) for m in range(min(months), 5)]
        expected = np.polyval(np.polyfit(range(len(y)), y, 1), len(y)) if len(y) > 1 else y[0]
        assert got[p].forecast_units == pytest.approx(max(expected, 0.0), abs=1e-6)
        assert got[p].forecast_month == dt.date(2025, 5, 1)


def test_forecast_carries_a_straight_line_on(spark):
    rows = [("Lamp", 2025, m, 10 * m) for m in (1, 2, 3)] + [("Desk", 2025, 1, 6)]
    frame = spark.createDataFrame(rows, "product_name_standardized string, transaction_year int, transaction_month int, quantity int")
    got = {r.product_name: r.forecast_units for r in A.demand_forecast(frame).collect()}
    assert got["Lamp"] == pytest.approx(40.0)
    assert got["Desk"] == 0.0


def test_recommendations_reach_beyond_the_best_sellers(spark):
    rows = [(1, "Toys", f"P{n:02}", 100 - n, 1.0) for n in range(30)] + [(2, "Toys", f"P{n:02}", 1, 1.0) for n in range(20)]
    frame = spark.createDataFrame(rows, "customer_id long, category_prod string, product_name_standardized string, quantity int, revenue double")
    got = [r.product_name for r in A.recommendations(frame).where("customer_id = 2").orderBy("rank").collect()]
    assert got == ["P20", "P21", "P22", "P23", "P24"]


def test_churn_brute_force(curated):
    got = {r.customer_id: r for r in A.churn_risk(curated, min_gap_days=30, factor=2.0).collect()}
    assert set(got) == {1, 2, 3, 4}
    latest = dt.date(2025, 4, 30)
    c1 = got[1]
    days = sorted({dt.date(2025, 1, 3), dt.date(2025, 1, 20), dt.date(2025, 3, 5)})
    gap = (days[-1] - days[0]).days / (len(days) - 1)
    assert c1.mean_gap_days == pytest.approx(gap)
    assert c1.recency_days == (latest - days[-1]).days
    assert c1.churn_score == pytest.approx((latest - days[-1]).days / max(2 * gap, 30))


def test_trend_correlation_brute_force(curated):
    got = {r.product_name: r for r in A.trend_correlation(curated).collect()}
    rows = [r for r in curated_rows() if r["transaction_year"]]
    months = sorted({r["transaction_month"] for r in rows})
    total = [sum(r["quantity"] for r in rows if r["transaction_month"] == m) for m in months]
    for p in {r["product_name_standardized"] for r in rows}:
        series = [sum(r["quantity"] for r in rows if r["transaction_month"] == m
                      and r["product_name_standardized"] == p) for m in months]
        others = [t - s for t, s in zip(total, series, strict=True)]
        assert got[p].corr_with_others == pytest.approx(np.corrcoef(series, others)[0, 1])


def test_recommendations_brute_force(curated):
    got = {}
    for r in A.recommendations(curated, per_customer=5).collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.product_name))
    # Customer 3's favourite category is Furniture (Sofa 800 + Chair 200); both bought: nothing left.
    assert 3 not in got
    # Customer 2 favours Furniture, has bought Sofa and Chair; customer 1 favours Electronics,
    # has bought Laptop and Mouse: nothing to recommend either.
    assert 1 not in got and 2 not in got
    # Customer 4 bought only a Mouse; the Electronics pool by units is Laptop (5), Mouse (4).
    assert got[4] == [(1, "Laptop")]
