"""Enrichment with the product master and the line-level business measures."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import safe_divide
from tallyspark.operators.common import broadcast_if_bounded, key_condition, prefixed

# English weekday names indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def enrich_dimension(clean: DataFrame, products: DataFrame, *, scope: Sequence[str] = (),
                     key: str = "product_id",
                     broadcast_rows: int | None = DEFAULT_CONFIG.broadcast_max_rows) -> DataFrame:
    """Left join on ``key`` adding the master's name and category exactly as stored.

    The transaction's own name and category become ``product_name_trans`` / ``category_trans``;
    the master's are ``product_name_prod`` / ``category_prod``. A null or unknown key finds no
    match. The master price is not attached. ``_matched`` marks rows that found a master row.
    """
    keys = [*scope, key]
    dim = (products.where(F.col(key).isNotNull())
           .select(*keys, F.col("product_name").alias("product_name_prod"),
                   F.col("category").alias("category_prod"), F.lit(True).alias("_matched")))
    dim = broadcast_if_bounded(prefixed(dim, keys, "_d_"), broadcast_rows)
    renamed = clean.withColumnsRenamed({"product_name": "product_name_trans",
                                        "category": "category_trans"})
    joined = renamed.join(dim, key_condition(keys, "_d_"), "left")
    return (joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))
            .drop(*["_d_" + k for k in keys]))


def preferred_name(df: DataFrame) -> DataFrame:
    """``product_name_standardized``: the master's name when present, else the cleaned name."""
    return df.withColumn("product_name_standardized",
                         F.coalesce(F.col("product_name_prod"), F.col("product_name_trans")))


def gross(price: str = "price", quantity: str = "quantity") -> Column:
    return F.col(price) * F.col(quantity)


def revenue_expr() -> Column:
    """price * quantity - discount, floored at 0; null when price, quantity or discount is null."""
    r = gross() - F.col("discount")
    return F.when(r < 0, F.lit(0.0)).otherwise(r)


def cost_ratio_expr(category: str, ratios: Mapping[str, float], default: float) -> Column:
    """Cost share by exact category label; any other label, or null, gives ``default``."""
    mapping = F.create_map(*[F.lit(x) for kv in ratios.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.col(category)), F.lit(default))


def business_measures(df: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, cost, profit, margin, calendar parts and discount rate of each line.

    Cost keys on the master category (``category_prod``) when the table has it, so orphan
    products cost the default ratio even when their own category is known.
    """
    category = "category_prod" if "category_prod" in df.columns else "category"
    day = F.to_date(F.col("transaction_date"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = df.withColumns({
        "revenue": revenue_expr(),
        "cost_ratio": cost_ratio_expr(category, config.cost_ratios, config.default_cost_ratio),
    })
    out = out.withColumn("total_cost", gross() * F.col("cost_ratio"))
    return out.withColumns({
        "profit": F.col("revenue") - F.col("total_cost"),
        "profit_margin_pct": F.when(F.col("revenue") > 0,
                                    safe_divide(F.col("revenue") - F.col("total_cost"), F.col("revenue"))
                                    * 100.0).otherwise(F.lit(0.0)),
        "transaction_year": F.year(day),
        "transaction_month": F.month(day),
        "transaction_week": F.weekofyear(day),
        "day_of_week": F.when(day.isNotNull(), F.element_at(names, F.dayofweek(day))),
        "discount_rate": F.when(gross() > 0, safe_divide(F.col("discount"), gross()))
                          .otherwise(F.lit(0.0)),
    })
