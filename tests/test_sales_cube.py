"""The sales cube on made-up sales with nulls in every kind of column."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyspark.operators.kpis import _CUBE, sales_cube

COLUMNS = ("transaction_year int, transaction_month int, category_prod string, city string, payment_method string, "
           "revenue double, profit double, quantity long, customer_id long")
SALES = [
    (2024, 1, "Toys", "Delhi", "Card", 10.0, 1.0, 2, 1),
    (2024, 1, None, "Delhi", "Card", 5.0, None, 1, 1),
    (None, None, "Toys", "Delhi", "Cash", None, None, None, None),
]


def test_totals_and_null_groups(spark):
    rows = sales_cube(spark.createDataFrame(SALES, COLUMNS)).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(found) == len(rows)
    assert len({r.level for r in rows}) == 24
    assert found["all", None, None, None, None, None] == (15.0, 1.0, 3, 3, 1)
    assert found["category", None, None, "Toys", None, None] == (10.0, 1.0, 2, 2, 1)
    assert found["category", None, None, None, None, None] == (5.0, 0.0, 1, 1, 1)
    assert found["year,month", 2024, 1, None, None, None] == (15.0, 1.0, 3, 2, 1)
    assert found["year,month", None, None, None, None, None] == (0.0, 0.0, 0, 1, 0)
    assert all(sum(r.transactions for r in rows if r.level == level) == 3 for level in {r.level for r in rows})


def test_customers_are_counted_once_per_group(spark):
    rng = random.Random(1)
    pick = lambda *values: rng.choice([None, *values])
    sales = [(pick(2023, 2024), pick(1, 2), pick("a", "b"), pick("c", "d"), pick("e", "f"), 1.0, 1.0, 1, pick(*range(6))) for _ in range(300)]
    frame = spark.createDataFrame(sales, COLUMNS)
    for row in sales_cube(frame).collect():
        split = [] if row.level == "all" else row.level.split(",")
        group = [s for s in sales if all(s[list(_CUBE).index(c)] == row[c] for c in split)]
        assert (row.transactions, row.customers) == (len(group), len({s[8] for s in group} - {None}))


def test_only_finest_groups_are_expanded(spark):
    frame = spark.range(5000).select(
        F.lit(2024).alias("transaction_year"), F.lit(1).alias("transaction_month"), F.lit("a").alias("category_prod"), F.lit("b").alias("city"),
        F.lit("c").alias("payment_method"), F.lit(1.0).alias("revenue"), F.lit(1.0).alias("profit"), F.lit(1).alias("quantity"), F.col("id").alias("customer_id"))
    plan = sales_cube(frame)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Expand"):].splitlines()[1]
    assert "Aggregate" in below and "customer_id" not in below.split("[")[1]
