"""Each report against its reference SQL, run by DuckDB over the same Parquet tables.

Runs on the sf0.01 tables and on the small 'odd' copy (nulls, repeated rows, repeated keys)
when it sits next to them.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tallyspark.plans import reference_sql as S
from tallyspark.plans import reports as R
from tests.helpers import assert_same_rows

PAIRS = [
    (R.union_sources_report, S.UNION_SOURCES_SQL),
    (R.impute_lookup_report, S.IMPUTE_LOOKUP_SQL),
    (R.impute_group_median_report, S.IMPUTE_GROUP_MEDIAN_SQL),
    (R.filter_positive_report, S.FILTER_POSITIVE_SQL),
    (R.dedup_exact_report, S.DEDUP_EXACT_SQL),
    (R.dedup_keep_first_report, S.DEDUP_KEEP_FIRST_SQL),
    (R.dedup_business_key_report, S.DEDUP_BUSINESS_KEY_SQL),
    (R.canonicalize_category_report, S.CANONICALIZE_CATEGORY_SQL),
    (R.title_case_labels_report, S.TITLE_CASE_LABELS_SQL),
    (R.parse_dates_report, S.PARSE_DATES_SQL),
    (R.normalize_names_report, S.NORMALIZE_NAMES_SQL),
    (R.mask_pii_report, S.MASK_PII_SQL),
    (R.clean_transactions_report, S.CLEAN_TRANSACTIONS_SQL),
    (R.enrich_dimension_report, S.ENRICH_DIMENSION_SQL),
    (R.unmatched_keys_report, S.UNMATCHED_KEYS_SQL),
    (R.orphan_products_report, S.ORPHAN_PRODUCTS_SQL),
    (R.curated_sales_report, S.CURATED_SALES_SQL),
    (R.multi_feed_sales_report, S.MULTI_FEED_SALES_SQL),
    (R.total_revenue, S.TOTAL_REVENUE_SQL),
    (R.total_transactions, S.TOTAL_TRANSACTIONS_SQL),
    (R.total_quantity, S.TOTAL_QUANTITY_SQL),
    (R.average_order_value, S.AVERAGE_ORDER_VALUE_SQL),
    (R.total_discount, S.TOTAL_DISCOUNT_SQL),
    (R.total_profit, S.TOTAL_PROFIT_SQL),
    (R.revenue_by_category, S.REVENUE_BY_CATEGORY_SQL),
    (R.transactions_by_category, S.TRANSACTIONS_BY_CATEGORY_SQL),
    (R.avg_price_by_category, S.AVG_PRICE_BY_CATEGORY_SQL),
    (R.revenue_by_city, S.REVENUE_BY_CITY_SQL),
    (R.transactions_by_city, S.TRANSACTIONS_BY_CITY_SQL),
    (R.revenue_by_payment_method, S.REVENUE_BY_PAYMENT_METHOD_SQL),
    (R.revenue_by_payment_status, S.REVENUE_BY_PAYMENT_STATUS_SQL),
    (R.top_products_by_revenue, S.TOP_PRODUCTS_BY_REVENUE_SQL),
    (R.top_products_by_quantity, S.TOP_PRODUCTS_BY_QUANTITY_SQL),
    (R.top_products_by_profit, S.TOP_PRODUCTS_BY_PROFIT_SQL),
    (R.top_categories, S.TOP_CATEGORIES_SQL),
    (R.top_cities, S.TOP_CITIES_SQL),
    (R.product_performance, S.PRODUCT_PERFORMANCE_SQL),
    (R.category_performance, S.CATEGORY_PERFORMANCE_SQL),
    (R.city_performance, S.CITY_PERFORMANCE_SQL),
    (R.monthly_trends, S.MONTHLY_TRENDS_SQL),
    (R.sales_cube, S.SALES_CUBE_SQL),
    (R.null_ratio_gate_report, S.NULL_RATIO_GATE_SQL),
    (R.quality_funnel_report, S.QUALITY_FUNNEL_SQL),
    (R.customer_cohorts_report, S.CUSTOMER_COHORTS_SQL),
    (R.duplicate_conflicts_report, S.DUPLICATE_CONFLICTS_SQL),
    (R.warehouse_changes_report, S.WAREHOUSE_CHANGES_SQL),
    (R.quality_monitoring_report, S.QUALITY_MONITORING_SQL),
    (R.customer_rfm, S.CUSTOMER_RFM_SQL),
    (R.key_unique_table, S.KEY_UNIQUE_SQL),
]


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    folders = {os.path.basename(f): f for f in _folders(data_dir)}
    if request.param not in folders:
        pytest.skip(f"no {request.param} tables")
    return folders[request.param]


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("retail_data1", "retail_data2", "retail_data3", "retail_arrivals1", "retail_arrivals2", "product_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("report,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_reference_sql(spark, folder, duck, report, sql):
    from tallyspark.plans.validation import SalesValidationError
    try:
        got = report(spark, folder).collect()
    except SalesValidationError as exc:
        pytest.skip(f"inputs rejected by validation: {exc}")
    assert_same_rows(got, duck.execute(sql).fetchall())
