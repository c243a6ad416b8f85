"""Declared schemas of the inputs and the column order of the job's outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# A transaction feed as exported by a source system. store_code is optional (feed 2 only).
FEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("row_no", T.LongType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

# Data columns of the combined feed, in output order; lineage columns follow.
UNION_COLUMNS = [f.name for f in FEED_SCHEMA.fields if f.name != "row_no"] + ["row_no", "_src"]
UNION_DATA_COLUMNS = [c for c in UNION_COLUMNS if c not in ("row_no", "_src")]

# Columns of the cleaned transactions (before enrichment).
CLEAN_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "product_name", "price", "quantity",
    "transaction_date", "city", "category", "payment_method", "discount", "payment_status",
    "store_code", "row_no", "_src", "customer_name_masked", "email_masked", "phone_masked",
]

# Columns of the curated sales table, in export order.
CURATED_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "product_name_trans", "price", "quantity",
    "transaction_date", "city", "category_trans", "payment_method", "discount", "payment_status",
    "store_code", "row_no", "_src", "customer_name_masked", "email_masked", "phone_masked",
    "product_name_prod", "category_prod", "product_name_standardized", "revenue", "cost_ratio",
    "total_cost", "profit", "profit_margin_pct", "transaction_year", "transaction_month",
    "transaction_week", "day_of_week", "discount_rate",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name_trans", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("category_trans", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("_src", T.IntegerType()),
    T.StructField("customer_name_masked", T.StringType()),
    T.StructField("email_masked", T.StringType()),
    T.StructField("phone_masked", T.StringType()),
    T.StructField("product_name_prod", T.StringType()),
    T.StructField("category_prod", T.StringType()),
    T.StructField("product_name_standardized", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cost_ratio", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("profit_margin_pct", T.DoubleType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("transaction_week", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("discount_rate", T.DoubleType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_cleaned", T.LongType()),
    T.StructField("rows_exported", T.LongType()),
    T.StructField("pipeline_status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
])
