"""A hand-written twelve-row case that pins the order of the cleaning steps and the measures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import kpis
from tallyspark.operators.quality import quality_funnel
from tallyspark.plans.curated import build_sales_plan
from tests.helpers import feed, products

BASE = dict(customer_id=1, customer_name="Made Up", product_name="x", transaction_date="2024-01-05",
            city="Delhi", payment_method="Card", email="a@example.com", phone="9000000000",
            payment_status="Successful")


def row(src, rid, tid, pid, cat, price, qty, disc):
    return dict(BASE, _src=src, row_no=rid, transaction_id=tid, product_id=pid, category=cat,
                price=price, quantity=qty, discount=disc)


ROWS = [
    row(1, 1, 1, 1, "ELEC", None, 2, 10.0),
    row(1, 2, 1, 1, "ELEC", None, 2, 10.0),
    row(1, 3, 2, 2, "Electronics", 500.0, 0, 0.0),
    row(1, 4, 3, 3, "furn", 800.0, 1, 0.0),
    row(1, 5, 4, 4, "cloth", 20.0, 1, 50.0),
    row(1, 6, 5, 99, "HOME", None, 1, 0.0),
    row(1, 7, 6, 5, "HOME", 100.0, 3, None),
    row(2, 1, 7, 5, "HOME", 300.0, -1, 0.0),
    row(2, 2, 2, 2, "elec", 500.0, 1, 0.0),
    row(2, 3, 3, 3, "Furniture", 999.0, 5, 0.0),
    row(2, 4, 8, 98, "toys", None, 1, 0.0),
    row(2, 5, 9, 4, "Clothing", 20.0, None, 0.0),
]
DIM = [(1, "Laptop", "Electronics", 1000.0), (2, "TV", "Electronics", 500.0), (3, "Sofa", "Furniture", 800.0),
       (4, "Shirt", "Clothing", 20.0), (5, "Microwave", "Home Appliances", 100.0)]


@pytest.fixture(scope="module")
def plan(spark):
    f1 = feed(spark, [r for r in ROWS if r["_src"] == 1])
    f2 = feed(spark, [r for r in ROWS if r["_src"] == 2])
    return build_sales_plan([f1, f2], products(spark, DIM), "test-salt")


def test_rows_and_measures(plan):
    got = {r.transaction_id: r for r in plan.curated.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 8]
    assert got[1].price == 1000.0 and got[1].revenue == 1990.0 and got[1].profit == pytest.approx(390.0)
    assert got[2]._src == 2 and got[2].revenue == 500.0 and got[2].profit == pytest.approx(100.0)
    assert got[3]._src == 1 and got[3].revenue == 800.0 and got[3].profit == pytest.approx(320.0)
    assert got[4].revenue == 0.0 and got[4].profit == pytest.approx(-10.0)
    assert got[4].profit_margin_pct == 0.0 and got[4].discount_rate == 2.5
    assert got[5].price == 200.0 and got[5].cost_ratio == 0.6 and got[5].profit == pytest.approx(80.0)
    assert got[5].product_name_prod is None and got[5].category_trans == "Home Appliances"
    assert got[6].revenue is None and got[6].total_cost == pytest.approx(210.0)
    assert got[6].profit_margin_pct == 0.0 and got[6].discount_rate is None
    assert got[8].price is None and got[8].category_trans == "TOYS"
    assert got[8].profit_margin_pct == 0.0 and got[8].discount_rate == 0.0
    assert got[2].product_name_standardized == "TV"


def test_funnel(plan):
    f = quality_funnel(plan.priced, plan.enriched).first()
    assert (f.rows_loaded, f.missing_prices, f.invalid_quantities, f.duplicates_removed, f.rows_out,
            f.orphan_rows) == (12, 4, 3, 2, 7, 2)
    assert f.filled_by_lookup == 2 and f.filled_by_median == 1 and f.still_missing == 1
    assert f.rows_out == f.rows_loaded - f.invalid_quantities - f.duplicates_removed


def test_totals_and_categories(plan):
    t = kpis.totals(plan.curated).first()
    assert t.total_revenue == 3490.0 and t.total_transactions == 7 and t.total_quantity == 10
    assert t.total_discount == 60.0 and t.total_profit == pytest.approx(880.0)
    assert t.average_order_value == pytest.approx(3490.0 / 7)
    cats = {r.category: r.revenue for r in kpis.breakdown(plan.curated, "category_prod", "category").collect()}
    assert cats == {"Electronics": 2490.0, "Furniture": 800.0, "Clothing": 0.0, "Home Appliances": 0.0}


def test_kpi_summary_agrees_with_single_kpis(plan):
    rows = kpis.kpi_summary(plan.curated).collect()
    got = {(r.kpi, r.label): r.value for r in rows}
    assert got[("Total Revenue", None)] == 3490.0
    assert got[("Total Transactions", None)] == 7.0
    assert got[("Revenue by Category", "Electronics")] == 2490.0
    ranks = sorted((r.rank, r.label) for r in rows if r.kpi == "Top Products by Revenue")
    assert ranks[0] == (1, "Laptop")
    assert {r.kpi for r in rows} == set(__import__("tallyspark.config", fromlist=["KPI_NAMES"]).KPI_NAMES)


def test_masking_drops_raw_pii(plan):
    cols = set(plan.curated.columns)
    assert not cols & {"customer_name", "email", "phone"}
    assert {"customer_name_masked", "email_masked", "phone_masked"} <= cols


def test_repartitioning_does_not_change_results(spark, plan):
    f1 = feed(spark, [r for r in ROWS if r["_src"] == 1]).repartition(5)
    f2 = feed(spark, [r for r in ROWS if r["_src"] == 2]).repartition(3)
    other = build_sales_plan([f1, f2], products(spark, DIM), "test-salt").curated
    assert other.exceptAll(plan.curated).count() == 0 and plan.curated.exceptAll(other).count() == 0


def test_kpi_summary_unique_id_path_equals_exact_path(plan):
    fast = {(r.kpi, r.label): (r.value, r.rank) for r in kpis.kpi_summary(plan.curated, unique_ids=True).collect()}
    exact = {(r.kpi, r.label): (r.value, r.rank) for r in kpis.kpi_summary(plan.curated).collect()}
    assert fast == exact
