"""Sales whose copies disagree, which keep-first deduplication hides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import canonical_label, normalized_name, parse_timestamp, strip, title_case
from tallyspark.operators.cleaning import filter_positive

AS_STORED = ("customer_id", "product_id", "price", "quantity", "discount", "store_code")


def duplicate_conflicts(union: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions with rows of valid quantity that disagree in a column, and the units that are dropped.

    Labels, names and dates are compared after cleaning, so that spelling doesn't matter; missing values
    disagree with nothing. Re-delivered rows, equal in feed and row number, count once. A column
    disagrees if its least and greatest values differ, which map-side aggregation finds without
    bringing a transaction's rows together.
    """
    order = list(config.order_columns)
    rows = filter_positive(union).dropDuplicates(order)
    compared = {c: F.col(c) for c in AS_STORED}
    compared |= {c: title_case(strip(c)) for c in ("city", "payment_method", "payment_status")}
    compared |= {
        "transaction_date": parse_timestamp("transaction_date"),
        "category": canonical_label("category", config.category_aliases),
        "product_name": normalized_name("product_name"),
    }
    names = sorted(compared)
    cleaned = rows.select("transaction_id", F.struct(*order).alias("place"), *[compared[c].alias(c) for c in names])
    merged = cleaned.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min_by("quantity", "place").alias("kept_quantity"), F.sum("quantity").alias("units"),
        *[(F.min(c) != F.max(c)).alias(f"differs_{c}") for c in names])
    conflicts = F.array_compact(F.array(*[F.when(F.col(f"differs_{c}"), F.lit(c)) for c in names]))
    return merged.select("transaction_id", "copies", conflicts.alias("conflicts"), "kept_quantity",
                         (F.col("units") - F.col("kept_quantity")).alias("dropped_quantity")).where(F.size("conflicts") > 0)
