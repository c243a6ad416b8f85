"""Validation and data-quality operators. Each returns a DataFrame of findings or measures;
the job decides which findings are fatal."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import money_sum, round2, safe_divide


def null_keys(df: DataFrame, key: str, group: Sequence[str]) -> DataFrame:
    """Per ``group`` value: rows whose ``key`` is null (``null_ids``) and all rows (``rows``);
    only groups with at least one null key."""
    agg = df.groupBy(*group).agg(F.count_if(F.col(key).isNull()).alias("null_ids"),
                                 F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("null_ids") > 0)


def repeated_keys(df: DataFrame, key: str, group: Sequence[str] = ()) -> DataFrame:
    """Non-null ``key`` values that occur more than once (per ``group``), with ``occurrences``."""
    return (df.where(F.col(key).isNotNull()).groupBy(*group, key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def column_profile(df: DataFrame, sheet: str, exclude: Sequence[str] = ("row_no",)) -> DataFrame:
    """Per column: null count, null percentage (half-even, 2 decimals) and type name, with the
    table's row and column counts. One aggregation pass over the table."""
    cols = [f for f in df.schema.fields if f.name not in exclude]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(cols)])
    out = agg.select(F.col("_rows"), F.inline(entries))
    return out.select(
        F.lit(sheet).alias("sheet"), "column_name", "data_type",
        F.col("null_count").cast("bigint").alias("null_count"),
        round2(safe_divide(F.col("null_count") * 100.0, F.col("_rows"))).alias("null_percentage"),
        F.col("_rows").cast("bigint").alias("total_rows"),
        F.lit(len(cols)).cast("int").alias("total_columns"),
    )


def duplicate_row_count(df: DataFrame, sheet: str, exclude: Sequence[str] = ("row_no",)) -> DataFrame:
    """Rows that repeat an earlier row in every column but ``exclude``; nulls compare equal."""
    cols = [c for c in df.columns if c not in exclude]
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(F.struct(*cols)).alias("_distinct"))
    return agg.select(F.lit(sheet).alias("sheet"), F.col("total_rows").cast("bigint"),
                      (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"))


def null_ratio_gate(union: DataFrame, threshold: float = DEFAULT_CONFIG.null_ratio_threshold,
                    exclude: Sequence[str] = ("_src", "row_no")) -> DataFrame:
    """Null cells over all data cells of the combined feed, and a warning flag above ``threshold``
    percent (strictly). Never fatal."""
    cols = [c for c in union.columns if c not in exclude]
    nulls = None
    for c in cols:
        term = F.count_if(F.col(c).isNull())
        nulls = term if nulls is None else nulls + term
    agg = union.agg(nulls.cast("bigint").alias("null_cells"),
                    (F.count(F.lit(1)) * len(cols)).cast("bigint").alias("total_cells"))
    pct = safe_divide(F.col("null_cells") * 100.0, F.col("total_cells"))
    return agg.select("null_cells", "total_cells", pct.alias("null_pct"),
                      F.coalesce(pct > threshold, F.lit(False)).alias("warning"))


def unmatched_keys(enriched: DataFrame) -> DataFrame:
    """Rows without a usable master name: orphans (no match) plus matches with a null name."""
    agg = enriched.agg(F.count_if(~F.col("_matched")).alias("orphan_rows"),
                       F.count_if(F.col("_matched") & F.col("product_name_prod").isNull())
                       .alias("nameless_rows"))
    return agg.select((F.col("orphan_rows") + F.col("nameless_rows")).cast("bigint").alias("unmatched_rows"),
                      F.col("orphan_rows").cast("bigint"), F.col("nameless_rows").cast("bigint"))


def orphan_products(enriched: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product ids (null included) of rows that found no master row, with rows and revenue."""
    return (enriched.where(~F.col("_matched")).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("rows"), money_sum("revenue", config.money_type).alias("revenue")))


def quality_funnel(priced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Row funnel of the cleaning, one row.

    ``priced`` is every union row after price imputation (with ``price_source``); ``enriched``
    the surviving rows. Laws: rows_out = rows_loaded - invalid_quantities - duplicates_removed,
    and still_missing = missing_prices - filled_by_lookup - filled_by_median.
    """
    src = F.col("price_source")
    before = priced.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(src.isNull() | (src != "given")).alias("missing_prices"),
        F.count_if(src == "lookup").alias("filled_by_lookup"),
        F.count_if(src == "median").alias("filled_by_median"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("invalid_quantities"),
    )
    after = enriched.agg(F.count(F.lit(1)).alias("rows_out"),
                         F.count_if(~F.col("_matched")).alias("orphan_rows"))
    # The two one-row aggregates are stacked and folded into one row.
    both = before.unionByName(after, allowMissingColumns=True)
    both = both.agg(*[F.max(c).alias(c) for c in both.columns])
    return both.select(
        F.col("rows_loaded").cast("bigint"), F.col("missing_prices").cast("bigint"),
        F.col("filled_by_lookup").cast("bigint"), F.col("filled_by_median").cast("bigint"),
        (F.col("missing_prices") - F.col("filled_by_lookup") - F.col("filled_by_median"))
        .cast("bigint").alias("still_missing"),
        F.col("invalid_quantities").cast("bigint"),
        (F.col("rows_loaded") - F.col("invalid_quantities") - F.col("rows_out"))
        .cast("bigint").alias("duplicates_removed"),
        F.col("rows_out").cast("bigint"), F.col("orphan_rows").cast("bigint"),
    )


def quality_warnings(null_gate: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The warnings one run raises, one row each: 'null_ratio' and 'unmatched_products'."""
    a = null_gate.where(F.col("warning")).select(F.lit("null_ratio").alias("warning"),
                                                 F.col("null_pct").cast("double").alias("value"))
    b = unmatched.where(F.col("unmatched_rows") > 0).select(
        F.lit("unmatched_products").alias("warning"), F.col("unmatched_rows").cast("double").alias("value"))
    return a.unionByName(b)
