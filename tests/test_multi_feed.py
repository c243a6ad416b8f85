"""Feeds with their own date layouts and columns, on a few made-up sales."""

from __future__ import annotations

import datetime as dt

from tallyspark.plans.curated import build_sales_plan
from tallyspark.plans.validation import validate_sales_inputs
from tallyspark.sources.tables import Feed, further_columns, load_feeds
from tests.helpers import assert_same_rows, feed, products

SHOP = Feed("shop", month_first=True)


def curated(spark, folder, feeds):
    inputs = load_feeds(spark, folder, feeds)
    validate_sales_inputs(spark, inputs)
    carry = dict.fromkeys(c for f in inputs.feeds for c in further_columns(f.columns))
    return build_sales_plan(inputs.feeds, inputs.products, "test-salt", carry=tuple(carry), price_every_sale=True).curated


def sale(number, date, price=None, category="Toys", product=None):
    return {"transaction_id": number, "row_no": number, "quantity": 1, "discount": 0.0, "transaction_date": date, "price": price,
            "category": category, "product_id": product}


def test_date_layouts_further_columns_and_last_prices(spark, tmp_dir):
    feed(spark, [sale(1, "1/11/2024", 10.0), sale(2, "13/1/2024", 30.0), sale(3, None, None, "Games")]).write.parquet(f"{tmp_dir}/store.parquet")
    shop = feed(spark, [sale(11, "1/11/2024", None), sale(12, "13/1/2024", None, "Games", 7), sale(3, "2024-02-01")])
    shop.selectExpr("*", "' A ' AS `coupon.code`", "double('NaN') AS weight", "'x' AS revenue").write.parquet(f"{tmp_dir}/shop.parquet")
    products(spark, [(7, "Ball", "Toys", 50.0)]).write.parquet(f"{tmp_dir}/product_details.parquet")
    found = {r.transaction_id: r for r in curated(spark, tmp_dir, [Feed("store"), SHOP]).collect()}
    assert {k: r.transaction_date for k, r in found.items()} == {
        1: dt.datetime(2024, 11, 1), 2: dt.datetime(2024, 1, 13), 3: None, 11: dt.datetime(2024, 1, 11), 12: None}
    assert {k: r.price for k, r in found.items()} == {1: 10.0, 2: 30.0, 3: 50.0, 11: 20.0, 12: 50.0}
    assert {k: r["coupon.code"] for k, r in found.items()} == {1: None, 2: None, 3: None, 11: " A ", 12: " A "}
    assert found[11].weight != found[11].weight and found[11].revenue == 20.0


def test_categories_without_any_price_take_the_median_of_all(spark, tmp_dir):
    feed(spark, [sale(1, None, 10.0), sale(2, None, 30.0), sale(3, None, None, "Games")]).write.parquet(f"{tmp_dir}/store.parquet")
    feed(spark, []).write.parquet(f"{tmp_dir}/shop.parquet")
    products(spark, []).write.parquet(f"{tmp_dir}/product_details.parquet")
    alone, both = curated(spark, tmp_dir, [Feed("store")]), curated(spark, tmp_dir, [Feed("store"), SHOP])
    assert {r.transaction_id: r.price for r in alone.collect()} == {1: 10.0, 2: 30.0, 3: 20.0}
    assert_same_rows(alone.collect(), both.collect())
