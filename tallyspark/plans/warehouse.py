"""What a data warehouse has to load after its last load of the curated sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.operators.cleaning import filter_positive


def first_arrivals(union: DataFrame, arrived: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of ``union`` that are their transaction's first valid one among the ``arrived`` rows of it.

    The arrived rows are only asked for their places. The rows themselves are shuffled once, by transaction,
    and stay so for the deduplication: their places are compared as ranges, which adds no key to the join.
    """
    key, places = config.id_column, config.order_columns
    first = filter_positive(arrived).groupBy(F.col(key).alias("_id")).agg(F.min(F.struct(*places)).alias("_first"))
    same = [F.col(c).between(F.col("_first")[c], F.col("_first")[c]) for c in places]
    return union.join(first, reduce(Column.__and__, same, F.col(key) == F.col("_id"))).drop("_id", "_first")


def changed_sales(old: DataFrame, new: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with another value, both curated tables.

    Adds ``change`` ('insert' or 'update') and, for updates, ``changed_columns`` by name. Two nulls are
    equal. Both tables come out of their deduplication partitioned by transaction, so the join needs no
    shuffle of its own. Loading the rows by transaction id turns ``old`` into ``new``.
    """
    key = config.id_column
    columns = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    joined = new.join(before, F.col(key) == F.col("_key"), "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in sorted(columns)]))
    known = F.col("_key").isNotNull()
    rows = joined.select(*new.columns, F.when(known, "update").otherwise("insert").alias("change"), F.when(known, changed).alias("changed_columns"))
    return rows.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
