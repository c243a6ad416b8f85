"""Analyses planned for the curated sales table: seasonality, anomalies, demand forecasts,
churn risk, product correlation with the overall trend, and product recommendations.

All of them aggregate first (per day, month, customer or product) and then work on the
aggregates, so no step holds more than one customer's or one product's summary rows, and no
step pairs products or customers with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import money_sum, safe_divide

PRODUCT = "product_name_standardized"


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate once, so the scalars and the result read it instead of each
    recomputing the curated plan."""
    from tallyspark.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _month_index(year: str = "transaction_year", month: str = "transaction_month"):
    return F.col(year) * 12 + F.col(month) - 1


def monthly_revenue(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue per calendar month (year, month) of the curated table; undated rows left out."""
    return (curated.where(F.col("transaction_year").isNotNull())
            .groupBy("transaction_year", "transaction_month")
            .agg(money_sum("revenue", config.money_type).alias("revenue")))


def seasonality(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seasonal revenue indices by month of year and by weekday.

    For each month of year: the mean over the years observed of that month's revenue, divided
    by the mean revenue of all observed months (1.0 is an average month). For each weekday: the
    mean revenue per observed date falling on that weekday over the mean revenue per date.
    """
    months = _materialize(monthly_revenue(curated, config))
    overall_month = months.select(F.avg("revenue")).scalar()
    by_month = (months.groupBy(F.col("transaction_month").alias("period"))
                .agg(F.count(F.lit(1)).alias("periods_observed"), F.avg("revenue").alias("mean_revenue"))
                .select(F.lit("month").alias("period_type"), "period", "periods_observed", "mean_revenue",
                        safe_divide(F.col("mean_revenue"), overall_month).alias("seasonal_index")))
    days = _materialize(curated.where(F.col("transaction_date").isNotNull())
                        .groupBy(F.to_date("transaction_date").alias("d"))
                        .agg(money_sum("revenue", config.money_type).alias("revenue")))
    overall_day = days.select(F.avg("revenue")).scalar()
    by_day = (days.groupBy(F.dayofweek("d").alias("period"))
              .agg(F.count(F.lit(1)).alias("periods_observed"), F.avg("revenue").alias("mean_revenue"))
              .select(F.lit("weekday").alias("period_type"), "period", "periods_observed", "mean_revenue",
                      safe_divide(F.col("mean_revenue"), overall_day).alias("seasonal_index")))
    return by_month.unionByName(by_day).select(
        "period_type", F.col("period").cast("int"), F.col("periods_observed").cast("bigint"),
        "mean_revenue", "seasonal_index")


def daily_anomalies(curated: DataFrame, threshold: float = 3.5,
                    config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days whose revenue or row count is anomalous, by the robust (median / MAD) z-score.

    z = 0.6745 * (x - median) / MAD over all observed days; a day is flagged when |z| of its
    revenue or of its transaction count exceeds ``threshold``. Every observed day is returned.
    """
    days = _materialize(curated.where(F.col("transaction_date").isNotNull())
                        .groupBy(F.to_date("transaction_date").alias("sale_date"))
                        .agg(money_sum("revenue", config.money_type).alias("revenue"),
                             F.count(F.lit(1)).alias("transactions")))
    med_rev = days.select(F.median("revenue")).scalar()
    med_txn = days.select(F.median("transactions")).scalar()
    mad_rev = days.select(F.median(F.abs(F.col("revenue") - med_rev))).scalar()
    mad_txn = days.select(F.median(F.abs(F.col("transactions") - med_txn))).scalar()
    z_rev = safe_divide(0.6745 * (F.col("revenue") - med_rev), mad_rev)
    z_txn = safe_divide(0.6745 * (F.col("transactions") - med_txn), mad_txn)
    out = days.select("sale_date", "revenue", F.col("transactions").cast("bigint"),
                      z_rev.alias("revenue_z"), z_txn.alias("transactions_z"))
    flag = (F.abs(F.col("revenue_z")) > threshold) | (F.abs(F.col("transactions_z")) > threshold)
    return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def demand_forecast(curated: DataFrame) -> DataFrame:
    """Units forecast per product for the month after the last month with sales.

    A straight line is fitted to the product's monthly units from its first sale to the table's last
    month, months without sales counting as zero, and carried on by one month. A product with a
    single month keeps its level. Negative forecasts become 0.
    """
    dated = curated.where(F.col("transaction_year").isNotNull() & F.col(PRODUCT).isNotNull())
    pm = _materialize(dated.groupBy(F.col(PRODUCT).alias("product_name"), _month_index().alias("m"))
                      .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    last = pm.select(F.max("m")).scalar()
    per = pm.groupBy("product_name").agg(
        F.min("m").alias("first"), F.sum("units").alias("units"), F.sum(F.col("m") * F.col("units")).alias("mu"),
        F.coalesce(F.sum(F.when(F.col("m") == last, F.col("units"))), F.lit(0)).alias("units_last_month"),
        F.count(F.lit(1)).alias("months_with_sales"))
    n = (last - F.col("first") + 1).cast("double")
    mean = F.col("units") / n
    middle = (n - 1) / 2
    # Sum of (x - middle) * units over sum of (x - middle)^2, for x from 0 to n - 1.
    slope = safe_divide(F.col("mu") - (F.col("first") + middle) * F.col("units"), n * (n * n - 1) / 12)
    forecast = F.greatest(mean + F.when(n > 1, slope).otherwise(0.0) * (n - middle), F.lit(0.0))
    nxt = last + 1
    next_month = F.make_date(F.floor(nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1))
    return per.select("product_name", next_month.alias("forecast_month"), F.col("units").cast("bigint"),
                      F.col("units_last_month").cast("bigint"), F.col("months_with_sales").cast("int"),
                      forecast.alias("forecast_units"))


def churn_risk(curated: DataFrame, min_gap_days: int = 30, factor: float = 2.0,
               config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churn risk per customer from the rhythm of their purchases.

    A customer is expected back within ``factor`` times their mean gap between purchase days
    (at least ``min_gap_days``). ``churn_score`` is the days since the last purchase, measured
    to the table's latest date, over that allowance; ``at_risk`` from 1. Customers without a dated purchase have no score.
    """
    day = F.to_date("transaction_date")
    # Guests (null customer id) form one group here, so the latest date covers every sale.
    per = _materialize(curated.groupBy("customer_id")
                       .agg(F.min(day).alias("first_purchase"), F.max(day).alias("last_purchase"),
                            F.count_distinct(day).alias("purchase_days"),
                            money_sum("revenue", config.money_type).alias("monetary")))
    latest = per.select(F.max("last_purchase")).scalar()
    per = per.where(F.col("customer_id").isNotNull())
    span = F.datediff("last_purchase", "first_purchase")
    gap = F.when(F.col("purchase_days") > 1, span / (F.col("purchase_days") - 1))
    allowance = F.greatest(F.coalesce(gap * factor, F.lit(float(min_gap_days))), F.lit(float(min_gap_days)))
    recency = F.datediff(latest, F.col("last_purchase"))
    score = recency / allowance
    return per.select("customer_id", "last_purchase", recency.cast("int").alias("recency_days"),
                      F.col("purchase_days").cast("bigint"), gap.alias("mean_gap_days"), "monetary",
                      score.alias("churn_score"), (score >= 1.0).alias("at_risk"))


def trend_correlation(curated: DataFrame) -> DataFrame:
    """Pearson correlation of each product's monthly units with those of all other products.

    Months come from the whole table (months without sales count as zero), so a product that follows
    the overall trend scores near 1. It is null where either series never changes.
    """
    dated = curated.where(F.col("transaction_year").isNotNull() & F.col(PRODUCT).isNotNull())
    idx = _month_index()
    per = _materialize(dated.groupBy(F.col(PRODUCT).alias("product_name"), idx.alias("m"))
                       .agg(F.sum("quantity").alias("u")))
    totals = _materialize(per.groupBy("m").agg(F.sum("u").alias("total_units")))
    n_months = totals.select(F.count(F.lit(1))).scalar()
    # Sums over all months, with zero months filled in: each product's row sums are combined
    # with the calendar totals (a bounded table, one row per month) by a broadcast join.
    joined = per.join(F.broadcast(totals), "m")
    t_stats = totals.select(F.sum("total_units").alias("st"), F.sum(F.col("total_units") ** 2).alias("stt"))
    st = t_stats.select("st").scalar()
    stt = t_stats.select("stt").scalar()
    agg = joined.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("months_with_sales"), F.sum("u").alias("su"),
        F.sum(F.col("u") ** 2).alias("suu"), F.sum(F.col("u") * F.col("total_units")).alias("sut"))
    n = n_months
    cov = F.col("sut") - F.col("su") * st / n
    var_u = F.col("suu") - F.col("su") ** 2 / n
    var_t = stt - st ** 2 / n
    # The others are the total less the product: subtract its own share from both moments.
    var_others = var_t - 2 * cov + var_u
    varies = (var_u > 1e-9) & (var_others > 1e-9)
    corr = F.when(varies, (cov - var_u) / F.sqrt(var_u * var_others))
    return agg.select("product_name", F.col("months_with_sales").cast("int"),
                      F.col("su").cast("bigint").alias("units"),
                      corr.alias("corr_with_others"))


def recommendations(curated: DataFrame, per_customer: int = 5,
                    config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Up to ``per_customer`` products per customer from their favourite master category.

    The favourite category is the one with the customer's highest revenue (ties by name). The
    candidates are all its products by units sold; those the customer already bought are skipped.
    A customer who bought n of them needs only the first n + ``per_customer`` ranks, so the work
    stays in proportion to the purchases.
    """
    rows = curated.where(F.col("customer_id").isNotNull() & F.col("category_prod").isNotNull()
                         & F.col(PRODUCT).isNotNull())
    by_cat = (rows.groupBy("customer_id", "category_prod")
              .agg(money_sum("revenue", config.money_type).alias("rev")))
    fav_w = Window.partitionBy("customer_id").orderBy(F.col("rev").desc(), F.col("category_prod"))
    fav = (by_cat.withColumn("r", F.row_number().over(fav_w)).where("r = 1")
           .select("customer_id", F.col("category_prod").alias("category")))
    popular = (rows.groupBy(F.col("category_prod").alias("category"), F.col(PRODUCT).alias("product_name"))
               .agg(F.sum("quantity").alias("units")))
    pop_w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("product_name"))
    top = popular.withColumn("popularity", F.row_number().over(pop_w))
    bought = rows.select("customer_id", F.col("category_prod").alias("category"),
                         F.col(PRODUCT).alias("product_name")).distinct()
    counts = bought.groupBy("customer_id", "category").agg(F.count(F.lit(1)).cast("int").alias("n"))
    ranks = fav.join(counts, ["customer_id", "category"]).select(
        "customer_id", "category", F.explode(F.sequence(F.lit(1), F.col("n") + per_customer)).alias("popularity"))
    cand = (ranks.join(top, ["category", "popularity"])
            .join(bought, ["customer_id", "category", "product_name"], "left_anti"))
    rank_w = Window.partitionBy("customer_id").orderBy("popularity")
    return (cand.withColumn("rank", F.row_number().over(rank_w)).where(F.col("rank") <= per_customer)
            .select("customer_id", F.col("rank").cast("int"), "product_name", "category",
                    F.col("units").cast("bigint").alias("category_units")))
