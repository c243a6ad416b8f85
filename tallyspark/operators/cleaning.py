"""Cleaning operators: price imputation, quantity filter, deduplication, standardisation, masking.

Every operator takes and returns a DataFrame and may take ``scope`` columns: extra key columns
(such as ``file_name``) that keep independent runs apart, so one plan can clean many workbooks
at once while medians, keep-first and lookups never cross a run.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import canonical_label, normalized_name, parse_timestamp, salted_hash
from tallyspark.functions.hashing import NULL_MASK
from tallyspark.functions.text import sql_name, strip_sql, title_case_sql
from tallyspark.operators.common import (broadcast_if_bounded, key_condition,
                                         materialize_if_bounded, prefixed)
from tallyspark.operators.medians import exact_medians


def impute_lookup(df: DataFrame, products: DataFrame, *, scope: Sequence[str] = (),
                  key: str = "product_id", price: str = "price",
                  broadcast_rows: int | None = DEFAULT_CONFIG.broadcast_max_rows) -> DataFrame:
    """Fill a null ``price`` with the product master's price for the same ``key``.

    Existing prices, even zero or negative, are kept. A null or unknown key, or a master row
    without a price, leaves the price null. Adds ``price_source``: 'given', 'lookup' or null.
    The master must be unique per key (checked by the job), so rows are never multiplied.
    """
    keys = [*scope, key]
    dim = products.select(*keys, F.col(price).alias("_lookup_price")).where(F.col(key).isNotNull())
    dim = broadcast_if_bounded(prefixed(dim, keys, "_d_"), broadcast_rows)
    joined = df.join(dim, key_condition(keys, "_d_"), "left")
    given = F.col(price).isNotNull()
    return (joined
            .withColumn("price_source", F.when(given, F.lit("given"))
                        .when(F.col("_lookup_price").isNotNull(), F.lit("lookup")))
            .withColumn(price, F.coalesce(F.col(price), F.col("_lookup_price")))
            .drop("_lookup_price", *["_d_" + k for k in keys]))


def group_medians(df: DataFrame, *, group: str = "category", scope: Sequence[str] = (),
                  price: str = "price", relative_error: float | None = None) -> DataFrame:
    """Median of the known prices per (scope, group); a null group is a group of its own.

    Exact by default, also for groups with very many different prices. With ``relative_error`` an
    approximate quantile sketch is used, which takes one pass instead of two.
    """
    if relative_error is None:
        return exact_medians(df, [*scope, group], price)
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.where(F.col(price).isNotNull()).groupBy(*scope, group).agg(
        F.percentile_approx(F.col(price), F.lit(0.5), F.lit(accuracy)).alias("_median"))


def medians_from_counts(counts: DataFrame, *, group: str = "category", scope: Sequence[str] = (),
                        price: str = "price", count: str = "n") -> DataFrame:
    """Exact medians per (scope, group) from a table of (scope, group, price, count) rows."""
    med = F.percentile(F.col(price), F.lit(0.5), F.col(count))
    return counts.where(F.col(count) > 0).groupBy(*scope, group).agg(med.alias("_median"))


def impute_group_median(df: DataFrame, *, group: str = "category", scope: Sequence[str] = (),
                        price: str = "price", relative_error: float | None = None,
                        broadcast_rows: int | None = DEFAULT_CONFIG.broadcast_max_rows,
                        medians: DataFrame | None = None) -> DataFrame:
    """Fill prices still null with the median price of rows sharing the same raw ``group`` value.

    The group is the label exactly as stored ('ELEC' and 'Electronics' differ). Every row with a
    known price counts, including rows that later steps drop. A group without any known price
    leaves its rows null. Rows filled here get ``price_source`` 'median'. ``medians`` (scope,
    group, _median) may be supplied when they were computed over more rows than ``df`` holds.
    """
    keys = [*scope, group]
    if medians is None:
        medians = group_medians(df, group=group, scope=scope, price=price, relative_error=relative_error)
    medians = materialize_if_bounded(prefixed(medians, keys, "_m_"), broadcast_rows)
    joined = df.join(medians, key_condition(keys, "_m_", null_safe=[group]), "left")
    fill = F.col(price).isNull() & F.col("_median").isNotNull()
    out = joined.withColumns({
        "price_source": F.when(fill, F.lit("median")).otherwise(F.col("price_source"))
        if "price_source" in df.columns else F.when(fill, F.lit("median")),
        price: F.coalesce(F.col(price), F.col("_median")),
    })
    return out.drop("_median", *["_m_" + k for k in keys])


def impute_overall_median(df: DataFrame, known: DataFrame, price: str = "price") -> DataFrame:
    """Fill prices still null with the median price of all rows of ``known`` that have one.

    Filled rows get ``price_source`` 'overall'. Prices stay null only if no price is known at all.
    """
    overall = exact_medians(known, [], price).select("_median").scalar()
    fill = F.col(price).isNull() & overall.isNotNull()
    return df.withColumns({
        "price_source": F.when(fill, F.lit("overall")).otherwise(F.col("price_source")),
        price: F.coalesce(F.col(price), overall),
    })


def filter_positive(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows whose ``column`` is a positive number; null, zero and negative rows go."""
    return df.where(F.col(column) > 0)


def dedup_keep_first(df: DataFrame, keys: Sequence[str] = ("transaction_id",),
                     order: Sequence[str] = DEFAULT_CONFIG.order_columns) -> DataFrame:
    """Keep the first row per ``keys`` by the total order ``order``.

    Planned as one shuffle on the keys with a partial top-1 per key before it, so a key that
    repeats in many rows never sends more than one row per task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    carry: Sequence[str] = (), count_name: str = "copies") -> DataFrame:
    """One row per ``keys``: the ``order`` values (and ``carry`` columns) of its first row, plus
    ``count_name``, the number of rows in the group. NULL keys group together.

    A hash aggregate with map-side partial results, so very large groups are collapsed before
    the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in [*order, *carry]])).alias("_first")
    agg = df.groupBy(*keys).agg(first, F.count(F.lit(1)).alias(count_name))
    return agg.select(*keys, *[F.col("_first")[c].alias(c) for c in [*order, *carry]], count_name)


def dedup_exact(df: DataFrame, order: Sequence[str] = DEFAULT_CONFIG.order_columns,
                carry: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Sets of rows equal in every data column (all but ``order``): first row and copy count."""
    data_cols = [c for c in df.columns if c not in order]
    out = first_per_group(df, data_cols, order, carry=[c for c in carry if c not in data_cols])
    return out.select(*order, *carry, "copies")


def canonicalize_category(df: DataFrame, column: str = "category",
                          config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Strip, upper-case and map category aliases to canonical names; others stay upper-case."""
    return df.withColumn(column, canonical_label(column, config.category_aliases,
                                                 config.null_category_label))


def title_case_labels(df: DataFrame,
                      columns: Sequence[str] = ("payment_method", "payment_status", "city")) -> DataFrame:
    """Strip and title-case label columns (those present); nulls stay null."""
    return df.withColumns({c: F.expr(title_case_sql(strip_sql(sql_name(c)))) for c in columns if c in df.columns})


def parse_dates(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Parse the mixed-format date text into ``timestamp_ntz``; unparseable values become null."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parse_timestamp(column))


def normalize_names(df: DataFrame, column: str = "product_name",
                    config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Normalise product names: strip, lower, unify separators and spaces, title-case."""
    if column not in df.columns:
        return df.withColumn(column, F.lit(config.null_name_label))
    return df.withColumn(column, normalized_name(column, config.null_name_label))


def mask_pii(df: DataFrame, salt: str, columns: Sequence[str] = DEFAULT_CONFIG.pii_columns) -> DataFrame:
    """Replace each PII column by ``<col>_masked`` (salted SHA-256 prefix) and drop the original."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({f"{c}_masked": salted_hash(c, salt) for c in present}).drop(*present)


def pack_masks(df: DataFrame) -> DataFrame:
    """Turn masks into bytes, half as long as their hex digits, for the way through a shuffle."""
    masks = [c for c, kind in df.dtypes if c.endswith("_masked") and kind == "string"]
    return df.withColumns({c: F.when(F.col(c) != NULL_MASK, F.unhex(c)) for c in masks}) if masks else df


def unpack_masks(df: DataFrame) -> DataFrame:
    """Undo ``pack_masks``."""
    masks = [c for c, kind in df.dtypes if c.endswith("_masked") and kind == "binary"]
    return df.withColumns({c: F.coalesce(F.lower(F.hex(c)), F.lit(NULL_MASK)) for c in masks}) if masks else df


def standardize(df: DataFrame, salt: str, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row-local cleaning in one projection: category, labels, dates, product names and masks.

    Each step applies only to the columns present; the raw PII columns are dropped.
    """
    cols = set(df.columns)
    fixes = {}
    if "category" in cols:
        fixes["category"] = canonical_label("category", config.category_aliases, config.null_category_label)
    for c in ("payment_method", "payment_status", "city"):
        if c in cols:
            fixes[c] = F.expr(title_case_sql(strip_sql(sql_name(c))))
    if "transaction_date" in cols:
        fixes["transaction_date"] = parse_timestamp("transaction_date")
    fixes["product_name"] = (normalized_name("product_name", config.null_name_label) if "product_name" in cols
                             else F.lit(config.null_name_label))
    pii = [c for c in config.pii_columns if c in cols]
    fixes.update({f"{c}_masked": salted_hash(c, salt) for c in pii})
    return df.withColumns(fixes).drop(*pii)


def clean_transactions(union: DataFrame, products: DataFrame, salt: str, *,
                       config: SalesConfig = DEFAULT_CONFIG, scope: Sequence[str] = (),
                       relative_error: float | None = None,
                       broadcast_rows: int | None = DEFAULT_CONFIG.broadcast_max_rows) -> DataFrame:
    """The cleaning chain: lookup and median prices, quantity filter, keep-first, standardise.

    Medians are taken before the quantity filter and the dedup, so dropped rows still shape
    them. The row-local standardisation and masking run before the keep-first shuffle: the
    result is the same (keep-first looks only at the id and the order columns) and raw personal
    data never reaches shuffle files. Keeps ``price_source`` for audit counts.
    """
    priced = impute_lookup(union, products, scope=scope, broadcast_rows=broadcast_rows)
    priced = impute_group_median(priced, scope=scope, relative_error=relative_error,
                                 broadcast_rows=broadcast_rows)
    valid = filter_positive(priced)
    tidy = standardize(valid, salt, config)
    return dedup_keep_first(tidy, keys=[*scope, config.id_column], order=config.order_columns)
