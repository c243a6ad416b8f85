"""The curated sales plan: feeds and product master in, one row per surviving sale out.

    union -> mask -> lookup price -> median price -> quantity filter -> standardise
          -> keep-first per transaction id -> enrich with master -> measures

The whole plan is lazy; callers decide what to materialise. ``scope`` columns (for example
``file_name``) let one plan run many independent jobs side by side.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions.text import sql_name
from tallyspark.operators.cleaning import (dedup_keep_first, filter_positive, impute_group_median,
                                           impute_lookup, impute_overall_median, mask_pii,
                                           pack_masks, standardize, unpack_masks)
from tallyspark.operators.common import ensure_parallelism
from tallyspark.operators.enrich import business_measures, enrich_dimension, preferred_name
from tallyspark.schemas import CLEAN_COLUMNS, CURATED_SCHEMA
from tallyspark.sources.tables import union_sources


@dataclass(frozen=True)
class SalesPlan:
    """The named stages of one sales plan (all lazy DataFrames)."""

    union: DataFrame
    priced: DataFrame
    cleaned: DataFrame
    enriched: DataFrame
    curated: DataFrame
    scope: tuple = ()


def conform_curated(df: DataFrame, scope: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Select the curated columns in export order with their declared types, then ``carry`` as they are."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f.name) if have.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in CURATED_SCHEMA.fields]
    return df.select(*scope, *cols, *[F.col(sql_name(c)) for c in carry])


def build_sales_plan(feeds: Sequence[DataFrame], products: DataFrame, salt: str, *,
                     config: SalesConfig = DEFAULT_CONFIG, scope: Sequence[str] = (),
                     union: DataFrame | None = None, relative_error: float | None = None,
                     broadcast_rows: int | None = DEFAULT_CONFIG.broadcast_max_rows,
                     medians: DataFrame | None = None, keep_raw_category: bool = False,
                     products_rows: int | None = None, median_groups: int | None = None,
                     carry: Sequence[str] = (), price_every_sale: bool = False) -> SalesPlan:
    """Build every stage of the sales plan from the feeds (in feed order) and the master.

    ``union`` replaces the feeds when the combined rows are already at hand; ``medians``
    replaces the median step's own aggregation (for incremental runs whose medians cover more
    rows than the plan reads). ``carry`` names further feed columns that reach the curated table
    unchanged. With ``price_every_sale``, prices still missing after the category medians take the
    median of all known prices.
    """
    scope = tuple(scope)
    # Personal data is masked before the first shuffle, so no shuffle file or checkpoint holds it.
    if union is None:
        union = union_sources(list(feeds))
        masked = ensure_parallelism(mask_pii(union, salt, config.pii_columns))
    else:
        masked = mask_pii(union, salt, config.pii_columns)
    dim_rows = broadcast_rows
    if broadcast_rows is not None:
        # The master is checked once (or its known size is used) and then hinted for both joins.
        small = (products_rows if products_rows is not None
                 else products.limit(broadcast_rows + 1).count()) <= broadcast_rows
        products = F.broadcast(products) if small else products
        dim_rows = None
    priced = impute_lookup(masked, products, scope=scope, broadcast_rows=dim_rows)
    if medians is None and median_groups is not None and broadcast_rows is not None:
        # The number of median groups is bounded by the validation scan, so the small median
        # table is broadcast inside this plan instead of being computed ahead of it.
        if median_groups <= broadcast_rows:
            from tallyspark.operators.cleaning import group_medians
            medians = F.broadcast(group_medians(priced, scope=scope, relative_error=relative_error))
    looked_up = priced
    priced = impute_group_median(priced, scope=scope, relative_error=relative_error,
                                 broadcast_rows=None if medians is not None and median_groups is not None
                                 else broadcast_rows, medians=medians)
    if price_every_sale:
        priced = impute_overall_median(priced, looked_up)
    valid = filter_positive(priced)
    extra = ["price_source", *[F.col(sql_name(c)) for c in carry]]
    if keep_raw_category:
        valid = valid.withColumn("_raw_category", F.col("category"))
        extra.append("_raw_category")
    tidy = standardize(valid, salt, config)
    kept = unpack_masks(dedup_keep_first(pack_masks(tidy), keys=[*scope, config.id_column], order=config.order_columns))
    cleaned = kept.select(*scope, *CLEAN_COLUMNS, *extra)
    enriched = business_measures(preferred_name(
        enrich_dimension(cleaned, products, scope=scope, broadcast_rows=dim_rows)), config)
    curated = conform_curated(enriched, scope, carry)
    return SalesPlan(union=union, priced=priced, cleaned=cleaned, enriched=enriched,
                     curated=curated, scope=scope)
