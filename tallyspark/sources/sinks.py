"""Sinks: the curated table as CSV, the KPI set as one nested JSON document, the audit record.

Every sink replaces what it wrote before (overwrite mode) and can read its output back, so
round trips can be checked by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.config import KPI_NAMES
from tallyspark.schemas import AUDIT_SCHEMA, CURATED_SCHEMA

# CSV dialect of the published cleaned file: header, '"' quotes doubled inside text, nulls as
# empty fields (empty text is written as ""), white space kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# KPIs whose values are counts (written as integers).
COUNT_KPIS = ("Total Transactions", "Total Quantity Sold", "Transactions by Category",
              "Transactions by City", "Best Selling Products by Quantity")
RANKING_KPIS = ("Top Products by Revenue", "Best Selling Products by Quantity", "Most Profitable Products")
TOTAL_KPIS = ("Total Revenue", "Total Transactions", "Total Quantity Sold", "Average Order Value",
              "Total Discount Given", "Total Profit")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV part files with a header row, replacing the folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with declared types.

    ``multiLine`` keeps quoted line breaks inside their field; each part file is then read by
    one task, and the writer produces one part file per task.
    """
    # An unquoted empty field is null and a quoted one ("") is empty text: the reader's null
    # marker is set to a character that never occurs in the data, so the two stay apart.
    return (spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST", multiLine="true")
            .option("nullValue", "\u0000").csv(path))


def kpi_document(kpis: DataFrame) -> DataFrame:
    """Fold the long KPI rows into one row with one column per KPI name.

    Totals are numbers; breakdowns are maps from label to number, in label order; rankings are
    maps from product name to number, in rank order. Counts are integers.
    """
    cols = []
    for name in KPI_NAMES:
        mine = F.col("kpi") == name
        vtype = "bigint" if name in COUNT_KPIS else "double"
        value = F.col("value").cast(vtype)
        if name in TOTAL_KPIS:
            cols.append(F.max(F.when(mine, value)).alias(name))
            continue
        order = F.col("rank") if name in RANKING_KPIS else F.lit(0)
        entries = F.array_sort(F.collect_list(F.when(mine, F.struct(order.alias("o"), F.col("label").alias("k"),
                                                                    value.alias("v")))))
        pairs = F.transform(entries, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
        cols.append(F.map_from_entries(pairs).alias(name))
    return kpis.agg(*cols)


def write_kpi_json(kpis: DataFrame, path: str) -> None:
    """Write the KPI set as one JSON document (one file in the ``path`` folder), replacing it."""
    kpi_document(kpis).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def kpi_document_schema() -> T.StructType:
    fields = []
    for name in KPI_NAMES:
        vtype = T.LongType() if name in COUNT_KPIS else T.DoubleType()
        fields.append(T.StructField(name, vtype if name in TOTAL_KPIS else T.MapType(T.StringType(), vtype)))
    return T.StructType(fields)


def read_kpi_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the KPI document back as long rows (kpi, label, value, rank)."""
    doc = spark.read.schema(kpi_document_schema()).json(path)
    parts = []
    for name in KPI_NAMES:
        if name in TOTAL_KPIS:
            parts.append(doc.select(F.lit(name).alias("kpi"), F.lit(None).cast("string").alias("label"),
                                    F.col(f"`{name}`").cast("double").alias("value"),
                                    F.lit(None).cast("int").alias("rank")))
            continue
        exploded = doc.select(F.posexplode(F.col(f"`{name}`")).alias("pos", "label", "value"))
        rank = (F.col("pos") + 1).cast("int") if name in RANKING_KPIS else F.lit(None).cast("int")
        parts.append(exploded.select(F.lit(name).alias("kpi"), "label", F.col("value").cast("double"),
                                     rank.alias("rank")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_audit_json(audit: DataFrame, path: str) -> None:
    """Write the one-row audit record as one JSON object, replacing the previous record.

    Null fields are left out, which gives the success shape (counts, no error) and the failure
    shape (error, no counts).
    """
    audit.coalesce(1).write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def read_audit_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit record back; absent keys come back as null."""
    return (spark.read.schema(AUDIT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path).select(*[f.name for f in AUDIT_SCHEMA.fields]))
