"""Fail-fast checks of the sales inputs, in the order the job applies them.

1. the product master has its required columns;
2. each feed, in order: no null transaction id, then its required columns;
3. the product master repeats no product id.

Column checks read only file footers. The row checks of all inputs run as one Spark job over
column-pruned scans; with ``null_counts`` the same job also counts the nulls of every stored
column (for the null-ratio gate), so the gate costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyspark.config import (DEFAULT_CONFIG, ERR_DUPLICATE_PRODUCTS, ERR_NULL_IDS, ERR_SCHEMA,
                               SalesConfig)
from tallyspark.operators.quality import repeated_keys
from tallyspark.sources.tables import SalesInputs, stored_columns


class SalesValidationError(ValueError):
    """A fatal problem with the inputs of a sales run."""


def validate_sales_inputs(spark: SparkSession, inputs: SalesInputs,
                          config: SalesConfig = DEFAULT_CONFIG, *, null_counts: bool = False) -> dict:
    """Raise ``SalesValidationError`` on the first fatal finding.

    Returns ``{"feeds": {name: {"rows": n, "nulls": {column: k}}}, "products": rows,
    "category_groups": bound}``; null counts of all columns only with ``null_counts``, else
    only of the id column. ``category_groups`` bounds the rows of the median table, which lets
    the plan broadcast it without computing it first.
    """
    if inputs.products_path:
        have = set(stored_columns(spark, inputs.products_path))
        if not set(config.product_columns) <= have:
            raise SalesValidationError(ERR_SCHEMA)
    stored, parts = [], []
    for i, feed in enumerate(inputs.feeds):
        path = inputs.feed_paths[i] if inputs.feed_paths else None
        have = set(stored_columns(spark, path)) if path else set(feed.columns)
        cols = [c for c in feed.columns if c in have] if null_counts else \
            [c for c in (config.id_column,) if c in have]
        stored.append((have, cols))
        nulls = F.create_map(*[x for c in cols for x in (F.lit(c), F.count_if(F.col(c).isNull()))]) \
            if cols else F.create_map().cast("map<string,bigint>")
        parts.append(feed.agg(F.lit(i).alias("part"), F.count(F.lit(1)).alias("rows"), nulls.alias("nulls"),
                              F.lit(0).cast("bigint").alias("groups")))
    dup = repeated_keys(inputs.products, "product_id").limit(1).agg(F.count(F.lit(1)).alias("d"))
    prod = inputs.products.agg(F.count(F.lit(1)).alias("rows"))
    parts.append(prod.select(F.lit(-1).alias("part"), "rows",
                             F.create_map().cast("map<string,bigint>").alias("nulls"),
                             F.lit(0).cast("bigint").alias("groups")))
    parts.append(dup.select(F.lit(-2).alias("part"), F.col("d").alias("rows"),
                            F.create_map().cast("map<string,bigint>").alias("nulls"),
                            F.lit(0).cast("bigint").alias("groups")))
    # Distinct raw categories over all feeds (null is one more group): bounds the median table.
    cats = [f.select("category") for f, (have, _) in zip(inputs.feeds, stored) if "category" in have]
    if cats:
        allcats = cats[0]
        for c in cats[1:]:
            allcats = allcats.unionByName(c)
        parts.append(allcats.distinct().agg(F.lit(-3).alias("part"), F.lit(0).cast("bigint").alias("rows"),
                                            F.create_map().cast("map<string,bigint>").alias("nulls"),
                                            F.count(F.lit(1)).cast("bigint").alias("groups")))
    job = parts[0]
    for p in parts[1:]:
        job = job.unionByName(p)
    results = {r["part"]: r for r in job.collect()}
    feeds = {}
    for i, (have, cols) in enumerate(stored):
        r = results[i]
        if config.id_column in have and r["nulls"].get(config.id_column, 0) > 0:
            raise SalesValidationError(ERR_NULL_IDS)
        if not set(config.transaction_columns) <= have:
            raise SalesValidationError(ERR_SCHEMA)
        feeds[inputs.feed_names[i]] = {"rows": r["rows"], "nulls": dict(r["nulls"])}
    if results[-2]["rows"] > 0:
        raise SalesValidationError(ERR_DUPLICATE_PRODUCTS)
    groups = results[-3]["groups"] if -3 in results else 0
    return {"feeds": feeds, "products": results[-1]["rows"], "category_groups": groups}
