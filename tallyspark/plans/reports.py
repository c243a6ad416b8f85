"""Report tables over the sales inputs stored as Parquet under one folder.

Each function takes ``(spark, base_dir)``, reads ``retail_data1``, ``retail_data2`` and
``product_details`` from ``base_dir`` and returns a lazy DataFrame: one stage of the sales
job, a KPI, a dashboard table or a quality measure. The masking salt comes from the session
setting ``tallyspark.pii.salt``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG
from tallyspark.functions import canonical_label, normalized_name, parse_timestamp, salted_hash
from tallyspark.functions import strip, title_case
from tallyspark.operators import kpis
from tallyspark.operators.cleaning import (dedup_exact, filter_positive, first_per_group, group_medians,
                                           impute_group_median, impute_lookup, mask_pii, pack_masks)
from tallyspark.operators.cohorts import customer_cohorts
from tallyspark.operators.conflicts import duplicate_conflicts
from tallyspark.operators.identities import CONTACT_KEYS, customer_identities, with_contact_keys
from tallyspark.operators.quality import (column_profile, duplicate_row_count, null_keys,
                                          null_ratio_gate, orphan_products, quality_funnel,
                                          quality_warnings, repeated_keys, unmatched_keys)
from tallyspark.plans.curated import SalesPlan, build_sales_plan
from tallyspark.plans.validation import validate_sales_inputs
from tallyspark.session import session_salt
from tallyspark.sources.tables import (Feed, further_columns, load_feeds, load_sales_inputs, read_feed,
                                       read_products, stored_columns, table_path, union_sources)

CFG = DEFAULT_CONFIG
log = logging.getLogger("tallyspark.reports")


def sales_plan(spark: SparkSession, base_dir: str, *, validate: bool = True,
               relative_error: float | None = None) -> SalesPlan:
    """Validate the inputs under ``base_dir`` and build the lazy sales plan over them."""
    inputs = load_sales_inputs(spark, base_dir)
    checked = validate_sales_inputs(spark, inputs, CFG) if validate else {}
    return build_sales_plan(inputs.feeds, inputs.products, session_salt(spark), config=CFG,
                            relative_error=relative_error, products_rows=checked.get("products"),
                            median_groups=checked.get("category_groups"))


def _logged(check: str, found: DataFrame, flagged: Column) -> DataFrame:
    """Compute the few rows of a quality check once and log a warning for each flagged one."""
    from tallyspark.plans.workbooks import materialize
    found = materialize(found)
    for row in found.where(flagged).collect():
        log.warning("data quality warning %s: %s", check, row.asDict())
    return found


def _union(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_sources(list(load_sales_inputs(spark, base_dir).feeds))


def _priced(spark: SparkSession, base_dir: str, relative_error: float | None = None) -> DataFrame:
    inputs = load_sales_inputs(spark, base_dir)
    priced = impute_lookup(union_sources(list(inputs.feeds)), inputs.products)
    return impute_group_median(priced, relative_error=relative_error)


# ---- sources and cleaning steps -------------------------------------------------------------

def union_sources_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds stacked by column name, tagged ``_src`` 1 and 2; NaN prices become null."""
    return _union(spark, base_dir)


def impute_lookup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union rows with the price before (``price_in``) and after the product-master lookup."""
    inputs = load_sales_inputs(spark, base_dir)
    union = union_sources(list(inputs.feeds))
    out = impute_lookup(union.withColumn("price_in", F.col("price")), inputs.products)
    return out.select("_src", "row_no", "transaction_id", "product_id", "price_in", "price")


def impute_group_median_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union rows after the lookup and the exact median fill by raw category, with the source."""
    return _priced(spark, base_dir).select("_src", "row_no", "transaction_id", "category", "price",
                                           "price_source")


def approx_impute_group_median_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the exact median fill, with a quantile sketch of 0.1% rank error per category."""
    return _priced(spark, base_dir, relative_error=0.001).select(
        "_src", "row_no", "transaction_id", "category", "price", "price_source")


def filter_positive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union rows with a positive quantity."""
    return filter_positive(_union(spark, base_dir)).select("_src", "row_no", "transaction_id", "quantity")


def dedup_exact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of union rows equal in every data column: the first row and the number of copies."""
    return dedup_exact(_union(spark, base_dir))


def dedup_keep_first_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction id among valid-quantity rows: the first row by (_src, row_no) and rows seen."""
    valid = filter_positive(_union(spark, base_dir))
    out = first_per_group(valid, ["transaction_id"], CFG.order_columns, count_name="rows_seen")
    return out.select("transaction_id", "_src", "row_no", "rows_seen")


def dedup_business_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep-first on customer, product, parsed date, quantity and price (the documented rule)."""
    rows = filter_positive(_priced(spark, base_dir))
    rows = rows.withColumn("_date", parse_timestamp("transaction_date"))
    keys = ["customer_id", "product_id", "_date", "quantity", "price"]
    out = first_per_group(rows, keys, CFG.order_columns, carry=["transaction_id"])
    return out.select("_src", "row_no", "transaction_id", "copies")


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def canonicalize_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw category with its canonical label and row count."""
    d = _distinct_values(_union(spark, base_dir), "category")
    return d.select("category", canonical_label("category", CFG.category_aliases,
                                                CFG.null_category_label).alias("category_clean"), "rows")


def _stack_values(df: DataFrame, columns) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (df.select(F.inline(entries)).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def title_case_labels_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct payment method, payment status and city value with its tidy label."""
    d = _stack_values(_union(spark, base_dir), ["payment_method", "payment_status", "city"])
    return d.select("column_name", "value", title_case(strip("value")).alias("label"), "rows")


def parse_dates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw date text with its parsed timestamp."""
    d = _distinct_values(_union(spark, base_dir), "transaction_date")
    return d.select("transaction_date", parse_timestamp("transaction_date").alias("parsed"), "rows")


def normalize_names_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw product name with its normalised form."""
    d = _distinct_values(_union(spark, base_dir), "product_name")
    return d.select("product_name", normalized_name("product_name", CFG.null_name_label)
                    .alias("product_name_clean"), "rows")


def mask_pii_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct customer name, e-mail and phone with its salted mask."""
    d = _stack_values(_union(spark, base_dir), list(CFG.pii_columns))
    return d.select("column_name", "value", salted_hash("value", session_salt(spark)).alias("masked"), "rows")


def clean_transactions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned transactions: one row per surviving transaction id, masked, before enrichment."""
    return sales_plan(spark, base_dir).cleaned.drop("price_source")


def enrich_dimension_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned transactions with the product master's raw name and category."""
    return sales_plan(spark, base_dir).enriched.select(
        "transaction_id", "product_id", "product_name_trans", "category_trans",
        "product_name_prod", "category_prod")


def preferred_name_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting product name of each transaction."""
    return sales_plan(spark, base_dir).enriched.select("transaction_id", "product_name_standardized")


def unmatched_keys_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of cleaned transactions without a usable master name; logs a warning if there are any."""
    found = unmatched_keys(sales_plan(spark, base_dir).enriched)
    return _logged("unmatched products", found, F.col("unmatched_rows") > 0)


def orphan_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids missing from the master, with their rows and revenue."""
    return orphan_products(sales_plan(spark, base_dir).enriched, CFG)


def _measure(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return sales_plan(spark, base_dir).curated.select("transaction_id", *cols)


def revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue of each transaction."""
    return _measure(spark, base_dir, "revenue")


def cost_ratio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost ratio of each transaction, by master category."""
    return _measure(spark, base_dir, "cost_ratio")


def total_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line cost of each transaction."""
    return _measure(spark, base_dir, "total_cost")


def profit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line profit of each transaction."""
    return _measure(spark, base_dir, "profit")


def profit_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit margin percentage of each transaction."""
    return _measure(spark, base_dir, "profit_margin_pct")


def calendar_features_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month, ISO week and weekday name of each transaction's date."""
    return _measure(spark, base_dir, "transaction_year", "transaction_month", "transaction_week",
                    "day_of_week")


def discount_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount as a fraction of the gross line value, per transaction."""
    return _measure(spark, base_dir, "discount_rate")


def curated_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated sales table (lazy; the job in ``plans.job`` also writes it)."""
    return sales_plan(spark, base_dir).curated


# The stores' two feeds and the web shop, which writes 1/31/2024 for the last of January.
ALL_FEEDS = (Feed("retail_data1"), Feed("retail_data2"), Feed("retail_data3", month_first=True))


def multi_feed_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table over the feeds of stores and web shop, with the further columns of each feed.

    Sales without a price in their category take the median of all prices.
    """
    inputs = load_feeds(spark, base_dir, ALL_FEEDS)
    checked = validate_sales_inputs(spark, inputs, CFG)
    carry = dict.fromkeys(c for feed in inputs.feeds for c in further_columns(feed.columns))
    return build_sales_plan(inputs.feeds, inputs.products, session_salt(spark), config=CFG,
                            products_rows=checked["products"], median_groups=checked["category_groups"],
                            carry=tuple(carry), price_every_sale=True).curated


# ---- KPIs and dashboard tables --------------------------------------------------------------

def _curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_plan(spark, base_dir).curated


def kpi_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sixteen KPIs as (kpi, label, value, rank)."""
    return kpis.kpi_summary(_curated(spark, base_dir), CFG, unique_ids=True)


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total Revenue."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("total_revenue")


def total_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total Transactions (distinct ids)."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("total_transactions")


def total_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total Quantity Sold."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("total_quantity")


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average Order Value."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("average_order_value")


def total_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total Discount Given."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("total_discount")


def total_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total Profit."""
    return kpis.totals(_curated(spark, base_dir), CFG).select("total_profit")


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by master category."""
    return kpis.breakdown(_curated(spark, base_dir), kpis.CATEGORY, "category", config=CFG)


def transactions_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rows by master category."""
    return kpis.breakdown(_curated(spark, base_dir), kpis.CATEGORY, "category",
                          measures=("transactions",), config=CFG)


def avg_price_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unit price by master category, 2 decimals."""
    return kpis.breakdown(_curated(spark, base_dir), kpis.CATEGORY, "category",
                          measures=("avg_price",), config=CFG)


def revenue_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by cleaned city."""
    return kpis.breakdown(_curated(spark, base_dir), "city", config=CFG)


def transactions_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rows by cleaned city."""
    return kpis.breakdown(_curated(spark, base_dir), "city", measures=("transactions",), config=CFG)


def revenue_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by cleaned payment method."""
    return kpis.breakdown(_curated(spark, base_dir), "payment_method", config=CFG)


def revenue_by_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by cleaned payment status (failed payments included)."""
    return kpis.breakdown(_curated(spark, base_dir), "payment_status", config=CFG)


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return kpis.top_products(_curated(spark, base_dir), "revenue", CFG.top_products, config=CFG)


def top_products_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the most units sold."""
    return kpis.top_products(_curated(spark, base_dir), "quantity", CFG.top_products, config=CFG)


def top_products_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most profitable products."""
    return kpis.top_products(_curated(spark, base_dir), "profit", CFG.top_products, config=CFG)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three master categories with the highest revenue."""
    return kpis.top_groups(_curated(spark, base_dir), kpis.CATEGORY, "category", CFG.top_groups, config=CFG)


def top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three cities with the highest revenue."""
    return kpis.top_groups(_curated(spark, base_dir), "city", "city", CFG.top_groups, config=CFG)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, units and transactions of every reported product."""
    return kpis.performance(_curated(spark, base_dir), kpis.PRODUCT, "product_name",
                            ("revenue", "profit", "quantity", "transactions"), config=CFG)


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit and units per master category."""
    return kpis.performance(_curated(spark, base_dir), kpis.CATEGORY, "category",
                            ("revenue", "profit", "quantity"), config=CFG)


def city_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit and transactions per city."""
    return kpis.performance(_curated(spark, base_dir), "city", "city",
                            ("revenue", "profit", "transactions"), config=CFG)


def monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit and transactions per calendar month."""
    return kpis.monthly_trends(_curated(spark, base_dir), CFG)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by every combination of period, category, city and payment method."""
    return kpis.sales_cube(_curated(spark, base_dir), CFG)


def customer_cohorts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers won in each month come back later, and what they spend."""
    return customer_cohorts(_curated(spark, base_dir), CFG)


def warehouse_changes_report(spark: SparkSession, base_dir: str, last_load: str = "2026-01-01 00:00:00") -> DataFrame:
    """Write and return the curated sales that are new or changed since the warehouse's last load.

    The state at the last load is what the rows that had arrived by then give, with their own medians.
    """
    from tallyspark.plans.warehouse import changed_sales, first_arrivals
    from tallyspark.session import export_dir
    inputs = load_sales_inputs(spark, base_dir)
    checked = validate_sales_inputs(spark, inputs, CFG)
    salt = session_salt(spark)

    def state(**rows) -> DataFrame:
        return build_sales_plan(inputs.feeds, inputs.products, salt, config=CFG, products_rows=checked["products"],
                                median_groups=checked["category_groups"], **rows).curated

    early = F.col("arrived_at") < F.lit(last_load).cast("timestamp_ntz")
    one, two = (spark.read.parquet(table_path(base_dir, f"retail_arrivals{i}")).where(early).select(F.lit(i).alias("_src"), "row_no")
                for i in (1, 2))
    union = pack_masks(mask_pii(union_sources(list(inputs.feeds)), salt, CFG.pii_columns))
    arrived = union.join(one.union(two), ["_src", "row_no"], "left_semi")
    medians = group_medians(impute_lookup(arrived, inputs.products))
    if checked["category_groups"] <= CFG.broadcast_max_rows:
        medians = F.broadcast(medians)
    old = state(union=first_arrivals(union, arrived, CFG), medians=medians)
    out = export_dir(spark, "warehouse-changes")
    changed_sales(old, state(), CFG).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_identities_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person behind the customer ids, guest sales and contact data of the curated sales.

    Contact data is turned into keyed digests before the plan shuffles or stores a row.
    """
    inputs = load_sales_inputs(spark, base_dir)
    checked = validate_sales_inputs(spark, inputs, CFG)
    salt = session_salt(spark)
    plan = build_sales_plan([with_contact_keys(feed, salt) for feed in inputs.feeds], inputs.products, salt, config=CFG,
                            products_rows=checked["products"], median_groups=checked["category_groups"],
                            carry=CONTACT_KEYS)
    return customer_identities(plan.curated, CFG)


# ---- quality ----------------------------------------------------------------------------------

def _raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = table_path(base_dir, name)
    reader = read_products if name == "product_details" else read_feed
    return reader(spark, path).select(*stored_columns(spark, path))


def column_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table and column: null count, null percentage and type, with table sizes."""
    names = ("retail_data1", "retail_data2", "product_details")
    parts = [column_profile(_raw_table(spark, base_dir, n), n) for n in names]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_row_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table: rows repeating an earlier row in every column but row_no."""
    names = ("retail_data1", "retail_data2", "product_details")
    parts = [duplicate_row_count(_raw_table(spark, base_dir, n), n) for n in names]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_conflicts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales whose copies disagree in a column, with the units that deduplication drops."""
    return duplicate_conflicts(_union(spark, base_dir), CFG)


def null_ratio_gate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of null cells in the combined feed and the warning flag, which is also logged."""
    found = null_ratio_gate(_union(spark, base_dir), CFG.null_ratio_threshold)
    return _logged("null ratio", found, F.col("warning"))


def quality_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row funnel of the cleaning: loaded, price fills, invalid quantities, duplicates, out, orphans."""
    plan = sales_plan(spark, base_dir)
    return quality_funnel(plan.priced, plan.enriched)


def quality_warnings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warnings one run raises (null ratio, unmatched products); each is also logged."""
    plan = sales_plan(spark, base_dir)
    found = quality_warnings(null_ratio_gate(plan.union, CFG.null_ratio_threshold),
                             unmatched_keys(plan.enriched))
    return _logged("of the run", found, F.lit(True))


def key_not_null_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed tables with null transaction ids: (source, sheet, null_ids, rows)."""
    parts = []
    for name in ("retail_data1", "retail_data2"):
        t = _raw_table(spark, base_dir, name).withColumn("source", F.lit(name)).withColumn("sheet", F.lit(name))
        parts.append(null_keys(t, "transaction_id", ["source", "sheet"]))
    return parts[0].unionByName(parts[1])


def key_unique_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated product ids of the product master: (source, product_id, occurrences)."""
    products = read_products(spark, table_path(base_dir, "product_details"))
    return repeated_keys(products.withColumn("source", F.lit("product_details")), "product_id", ["source"])


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer (raw measures, no scores).

    Recency counts days from the customer's last purchase to the latest sale date in the
    whole table. The per-customer aggregate is checkpointed once; the latest date is a scalar
    read from it, so no join is needed.
    """
    from tallyspark.plans.workbooks import materialize
    curated = _curated(spark, base_dir)
    day = F.to_date("transaction_date")
    # Guests (null customer id) are one group here, so the latest date covers every sale.
    per = materialize(curated.groupBy("customer_id")
                      .agg(F.max(day).alias("last_purchase"),
                           F.count_distinct("transaction_id").alias("frequency"),
                           kpis.money_sum("revenue", CFG.money_type).alias("monetary")))
    latest = per.select(F.max("last_purchase")).scalar()
    per = per.where(F.col("customer_id").isNotNull())
    return per.select("customer_id", "last_purchase",
                      F.datediff(latest, F.col("last_purchase")).cast("int").alias("recency_days"),
                      F.col("frequency").cast("bigint"), "monetary")


# ---- uploaded workbooks -----------------------------------------------------------------------

def _workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    from tallyspark.sources.tables import read_workbook_files
    return read_workbook_files(spark, table_path(base_dir, "workbook_files"))


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    from tallyspark.sources.workbook import decode_workbooks
    return decode_workbooks(_workbook_files(spark, base_dir))


def workbook_scan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every sheet of every uploaded workbook, decoded in parallel across files."""
    from tallyspark.sources.workbook import workbook_scan
    return workbook_scan(_decoded(spark, base_dir))


def workbook_sheet_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed and product sheets of each workbook typed into transaction-schema rows."""
    from tallyspark.sources.workbook import decode_sheets, sheet_rows
    return sheet_rows(decode_sheets(_workbook_files(spark, base_dir), config=CFG))


def sheet_manifest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of every workbook with its position, data rows and header cells."""
    from tallyspark.sources.workbook import sheet_manifest
    return sheet_manifest(_decoded(spark, base_dir))


def required_sheets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks lacking one of the three required sheets. Only their lists of sheets are read."""
    from tallyspark.plans.workbooks import required_sheets
    from tallyspark.sources.workbook import decode_sheets, listed_sheets
    files = _workbook_files(spark, base_dir)
    return required_sheets(files.select("file_name"), listed_sheets(decode_sheets(files, last_row=0)), CFG)


def required_columns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns absent from each required sheet's header. Only first rows are read."""
    from tallyspark.plans.workbooks import required_columns
    from tallyspark.sources.workbook import decode_sheets, listed_sheets
    return required_columns(listed_sheets(decode_sheets(_workbook_files(spark, base_dir), last_row=1)), CFG)


def type_conformance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook feed column: filled cells that do not fit the column's type."""
    from tallyspark.sources.workbook import type_conformance
    return type_conformance(_decoded(spark, base_dir), CFG)


def key_not_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed sheets (workbooks and tables) with empty transaction ids."""
    from tallyspark.plans.workbooks import null_id_sheets
    from tallyspark.sources.workbook import decode_sheets
    decoded = decode_sheets(_workbook_files(spark, base_dir), columns=(CFG.id_column,))
    return null_id_sheets(decoded, CFG.id_column).unionByName(key_not_null_tables(spark, base_dir))


def key_unique_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated product ids in the product master and in each workbook's product sheet."""
    from tallyspark.plans.workbooks import repeated_products
    from tallyspark.sources.workbook import decode_sheets, sheet_rows
    decoded = decode_sheets(_workbook_files(spark, base_dir), ("product_details",), ("product_id",))
    return key_unique_table(spark, base_dir).unionByName(repeated_products(sheet_rows(decoded)))


def workbook_batch_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per uploaded workbook: SUCCESS with row counts, or FAILED with the reason."""
    from tallyspark.plans.workbooks import workbook_batch
    return workbook_batch(_workbook_files(spark, base_dir), session_salt(spark), CFG).audit


def workbook_batch_curated_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated sales rows of every workbook whose run succeeds, tagged with its file name.

    Runs the per-workbook job into a fresh output folder and
    returns the rows read back from it.
    """
    from tallyspark.plans.workbooks import read_workbook_curated, run_workbook_batch
    from tallyspark.session import output_dir
    out = output_dir(spark, "workbook-batch")
    run_workbook_batch(_workbook_files(spark, base_dir), out, session_salt(spark), CFG)
    return read_workbook_curated(spark, out)


# ---- job, audit and sinks ---------------------------------------------------------------------

def run_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole sales job, replacing the outputs of the last run, and return its audit record.

    On failure the FAILED record (with the error) is returned instead of raising.
    """
    return _job_audit(spark, base_dir, "sales-run")


def _job_audit(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    from tallyspark.plans.job import run_sales_job
    from tallyspark.session import export_dir
    from tallyspark.sources.sinks import read_audit_json
    out = export_dir(spark, folder)
    try:
        run_sales_job(spark, base_dir, out, session_salt(spark), CFG)
    except Exception:
        pass
    return read_audit_json(spark, f"{out}/audit_log")


def audit_sink_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit JSON document of a job run, which replaces the last one, read back (absent keys as null)."""
    return _job_audit(spark, base_dir, "audited-run")


def csv_sink_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the curated table as CSV in place of the last export and read it back with its types."""
    from tallyspark.session import export_dir
    from tallyspark.sources.sinks import read_csv, write_csv
    out = export_dir(spark, "curated-csv")
    write_csv(_curated(spark, base_dir), out)
    return read_csv(spark, out)


def kpi_json_sink_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the KPI document in place of the last export and read it back as (kpi, label, value, rank)."""
    from tallyspark.session import export_dir
    from tallyspark.sources.sinks import read_kpi_json, write_kpi_json
    out = export_dir(spark, "kpis")
    write_kpi_json(kpis.kpi_summary(_curated(spark, base_dir), CFG, unique_ids=True), out)
    return read_kpi_json(spark, out)


# ---- streaming --------------------------------------------------------------------------------

def incremental_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both feeds into an incrementally maintained curated table; return its final state."""
    from tallyspark.schemas import FEED_SCHEMA
    from tallyspark.session import output_dir
    from tallyspark.streaming.incremental import IncrementalSalesLoader, feed_stream, run_incremental_load
    inputs = load_sales_inputs(spark, base_dir)
    validate_sales_inputs(spark, inputs, CFG)
    root = output_dir(spark, "incremental")
    loader = IncrementalSalesLoader(spark, inputs.products, root, session_salt(spark), CFG)
    feeds = [feed_stream(spark, base_dir, "retail_data1.parquet", 1, FEED_SCHEMA),
             feed_stream(spark, base_dir, "retail_data2.parquet", 2, FEED_SCHEMA)]
    run_incremental_load(spark, feeds, loader, f"{root}/_checkpoint")
    return loader.current()


def quality_monitoring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both feeds through the quality monitor; return the quality of every day of arrival."""
    from tallyspark.schemas import FEED_SCHEMA
    from tallyspark.session import output_dir
    from tallyspark.streaming.incremental import feed_stream
    from tallyspark.streaming.monitoring import QualityMonitor, checked_rows
    monitor, streams = QualityMonitor(spark, output_dir(spark, "quality"), CFG), []
    for src in (1, 2):
        name = f"retail_data{src}"
        arrivals = spark.read.parquet(table_path(base_dir, f"retail_arrivals{src}"))
        rows = feed_stream(spark, base_dir, f"{name}.parquet", src, FEED_SCHEMA).drop("_src").join(arrivals, "row_no", "left")
        streams.append(checked_rows(rows, src, stored_columns(spark, table_path(base_dir, name))))
    monitor.run(streams[0].union(streams[1]))
    return monitor.report()


def workbook_stream_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the uploaded workbooks as a stream; return one audit row per processed workbook."""
    from tallyspark.session import output_dir
    from tallyspark.streaming.workbooks import WorkbookIngest, run_workbook_ingest, upload_stream
    root = output_dir(spark, "workbook-stream")
    ingest = WorkbookIngest(spark, root, session_salt(spark), CFG)
    run_workbook_ingest(upload_stream(spark, base_dir), ingest, f"{root}/_checkpoint")
    return ingest.audit()


# ---- planned analyses -------------------------------------------------------------------------

def seasonality_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal revenue indices by month of year and by weekday."""
    from tallyspark.operators.analytics import seasonality
    return seasonality(_curated(spark, base_dir), CFG)


def anomaly_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale day with robust z-scores of revenue and transactions, and an anomaly flag."""
    from tallyspark.operators.analytics import daily_anomalies
    return daily_anomalies(_curated(spark, base_dir), config=CFG)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units forecast per product for the month after the last month with sales."""
    from tallyspark.operators.analytics import demand_forecast as forecast
    return forecast(_curated(spark, base_dir))


def demand_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save a demand model, test it on the latest month and forecast the next one per product.

    The model and its total error next to that of the three-month mean are written to an export folder.
    """
    from tallyspark.operators.demand import forecast_demand, monthly_history, train_demand_model
    from tallyspark.session import export_dir
    out = export_dir(spark, "demand-model")
    history = monthly_history(_curated(spark, base_dir))
    train_demand_model(history).coalesce(1).write.mode("overwrite").parquet(f"{out}/model")
    forecast_demand(history, spark.read.parquet(f"{out}/model")).write.mode("overwrite").parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    off = lambda c: F.coalesce(F.sum(F.abs(F.col(c) - F.col("actual_units"))), F.lit(0.0))
    forecast.agg(off("predicted_units").alias("model_error"), off("baseline_units").alias("three_month_mean_error")).coalesce(1).write.mode("overwrite").json(f"{out}/errors")
    error = spark.read.schema("model_error double, three_month_mean_error double").json(f"{out}/errors").first()
    log.info("demand model: off by %.0f units in the latest month, the three-month mean by %.0f", error[0], error[1])
    return forecast.drop("baseline_units")


def churn_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn risk per customer from the rhythm of their purchases."""
    from tallyspark.operators.analytics import churn_risk
    return churn_risk(_curated(spark, base_dir), config=CFG)


def product_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each product's monthly units with the total monthly units."""
    from tallyspark.operators.analytics import trend_correlation
    return trend_correlation(_curated(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five products per customer from their favourite category, not yet bought."""
    from tallyspark.operators.analytics import recommendations
    return recommendations(_curated(spark, base_dir), config=CFG)
