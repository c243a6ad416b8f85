"""How customers won in one month come back in later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig


def customer_cohorts(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active customers and revenue per cohort and months since the cohort's first month.

    A customer belongs to the month of their first dated sale. Sales without a customer or a date are
    left out, and so are months in which nobody of a cohort bought. Sales are added up per customer and
    month first, so that the cohort is found among a customer's few months and not among all sales.
    """
    dated = curated.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    month = F.trunc(F.to_date("transaction_date"), "month")
    monthly = dated.groupBy("customer_id", month.alias("month")).agg(F.sum(F.col("revenue").cast(config.money_type)).alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    table = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    # Everybody in a cohort bought in its first month.
    everybody = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return table.withColumn("cohort_customers", everybody).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue")
