"""Reading the transaction feeds and the product master from Parquet tables.

Tables are read with declared column types, so a file that stores a column with another type
fails at read time instead of silently changing results. NaN is turned into NULL on ingest,
because the job treats NaN as a missing value while Spark orders NaN above every number.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import day_before_month
from tallyspark.functions.text import sql_name
from tallyspark.schemas import (CURATED_COLUMNS, FEED_SCHEMA, PRODUCT_SCHEMA, UNION_COLUMNS,
                                WORKBOOK_FILES_SCHEMA)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names a Parquet table really stores (read from the file footers only)."""
    return spark.read.parquet(path).columns


def nan_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace NaN by NULL in every floating-point column but those in ``keep``."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in keep
    }
    return df.withColumns(fixes) if fixes else df


def read_feed(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """One transaction feed with declared types; columns the file lacks come back as NULL."""
    return nan_to_null(spark.read.schema(schema).parquet(path))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The product master with declared types, NaN prices as NULL."""
    return nan_to_null(spark.read.schema(PRODUCT_SCHEMA).parquet(path))


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded workbooks: one row per file with its bytes."""
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(path)


def further_columns(columns: Sequence[str]) -> list[str]:
    """Columns that the job knows nothing about and passes through."""
    known = {*FEED_SCHEMA.names, *CURATED_COLUMNS, "price_source"}
    return [c for c in columns if c not in known]


def union_sources(feeds: Sequence[DataFrame], first_src: int = 1) -> DataFrame:
    """UNION ALL of the feeds by column name, each row tagged with its feed number ``_src``.

    Columns missing from a feed are NULL there. Feed order, then ``row_no``, is the order that
    decides which copy of a sale comes first; it is kept as the column pair (_src, row_no).
    """
    tagged = []
    for i, feed in enumerate(feeds):
        tagged.append(nan_to_null(feed, keep=further_columns(feed.columns)).withColumn("_src", F.lit(first_src + i).cast("int")))
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    types = {f.name: f.dataType for f in FEED_SCHEMA.fields}
    absent = {c: F.lit(None).cast(types[c]) for c in UNION_COLUMNS if c not in out.columns and c in types}
    out = out.withColumns(absent) if absent else out
    front = [c for c in UNION_COLUMNS if c in out.columns]
    return out.select(*front, *[F.col(sql_name(c)) for c in out.columns if c not in front])


@dataclass(frozen=True)
class SalesInputs:
    """The three inputs of one sales run and where they came from."""

    feeds: tuple
    products: DataFrame
    feed_names: tuple = ("retail_data1", "retail_data2")
    feed_paths: tuple = ()
    products_path: str | None = None


def load_sales_inputs(spark: SparkSession, base_dir: str,
                      feed_names: Sequence[str] = ("retail_data1", "retail_data2"),
                      products_name: str = "product_details") -> SalesInputs:
    """Read the feeds and the product master stored as ``<base_dir>/<name>.parquet``."""
    paths = tuple(table_path(base_dir, n) for n in feed_names)
    feeds = tuple(read_feed(spark, p) for p in paths)
    ppath = table_path(base_dir, products_name)
    return SalesInputs(feeds=feeds, products=read_products(spark, ppath),
                       feed_names=tuple(feed_names), feed_paths=paths, products_path=ppath)


@dataclass(frozen=True)
class Feed:
    """A transaction feed by table name. ``month_first``: its slashed dates read 1/31/2024."""

    name: str
    month_first: bool = False


def load_feeds(spark: SparkSession, base_dir: str, feeds: Sequence[Feed], products_name: str = "product_details") -> SalesInputs:
    """Read any number of feeds with all their columns, and the product master.

    Columns beyond the declared ones keep their stored types. Dates come back in the common layout.
    """
    inputs = load_sales_inputs(spark, base_dir, [f.name for f in feeds], products_name)
    read = []
    for feed, path in zip(feeds, inputs.feed_paths):
        stored = spark.read.parquet(path).schema
        schema = T.StructType([*FEED_SCHEMA.fields, *(stored[c] for c in further_columns(stored.names))])
        rows = spark.read.schema(schema).parquet(path)
        read.append(rows.withColumn("transaction_date", day_before_month("transaction_date")) if feed.month_first else rows)
    return replace(inputs, feeds=tuple(read))
