"""A model of product demand, learnt from the monthly sales history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import shared_dir

# Averages of the last months from which a forecast starts, and the factors it may be scaled by. Apart
# from products that hardly ever sell, factors stay near 1, so that a quiet past can't halve a forecast.
SPANS = (3, 6, 12)
FACTORS = (0.0, 0.8, 0.85, 0.9, 0.95, 1.0, 1.05, 1.1)


def monthly_history(curated: DataFrame) -> DataFrame:
    """Units of each product in every month from its first sale to the month after the latest sale.

    Columns: product_id, month (counted from year 0), latest (month of the latest sale), units, sold
    (whether the product had sales before) and past_3, past_6 and past_12, the units of so many months
    before. Months without sales count 0.
    """
    dated = curated.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    month = (12 * F.year("transaction_date") + F.month("transaction_date")).alias("month")
    shared_dir(curated.sparkSession)
    sums = dated.groupBy("product_id", month).agg(F.sum("quantity").alias("units")).checkpoint()
    latest = sums.select(F.max("month")).scalar()
    products = sums.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month"), F.min("month").alias("first"))
    products = products.withColumn("latest", latest)

    def units(at: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", at), F.lit(0).cast("long"))

    def past(at: Column, months: int) -> Column:
        return F.aggregate(F.sequence(at - months, at - 1), F.lit(0).cast("long"), lambda total, m: total + units(m)).alias(f"past_{months}")

    rows = F.transform(F.sequence("first", F.col("latest") + 1), lambda m: F.struct(m.alias("month"), units(m).alias("units"), *[past(m, n) for n in SPANS]))
    return products.select("product_id", "latest", "first", F.inline(rows)).withColumn("sold", F.col("month") > F.col("first")).drop("first")


def _volume() -> Column:
    """Products of like volume share a forecast rule; each class sells about twice as much as the one before."""
    return F.ceil(F.log2(1 + F.col("past_12"))).cast("int").alias("volume")


def train_demand_model(history: DataFrame) -> DataFrame:
    """The rule of each volume class: volume, span and factor.

    The rule is the one whose forecasts were off by the fewest units in total over all months before the
    latest. The plain three-month mean is among the candidates.
    """
    known = history.where(F.col("sold") & (F.col("month") < F.col("latest")))
    errors = [F.struct(F.sum(F.abs(F.col("units") - factor * F.col(f"past_{span}") / span)).alias("error"), F.lit(span).alias("span"), F.lit(factor).alias("factor"))
              for span in SPANS for factor in FACTORS]
    return known.groupBy(_volume()).agg(F.array_min(F.array(*errors)).alias("best")).select("volume", "best.span", "best.factor")


def forecast_demand(history: DataFrame, model: DataFrame) -> DataFrame:
    """actual_units and predicted_units of the latest month and next_units of the one after, per product.

    ``baseline_units`` is the mean of the three months before the latest. Products first sold in the
    latest month have no prediction for it.
    """
    rows = history.where(F.col("month") >= F.col("latest")).withColumn("volume", _volume())
    rows = rows.join(F.broadcast(model), "volume", "left")  # one row for each doubling of sales
    mean = F.coalesce(*[F.when(F.col("span") == n, F.col(f"past_{n}") / n) for n in SPANS], F.col("past_3") / 3)
    guess = mean * F.coalesce("factor", F.lit(1.0))
    now = F.col("month") == F.col("latest")
    return rows.groupBy("product_id").agg(
        F.max(F.when(now, F.col("units"))).alias("actual_units"),
        F.max(F.when(now & F.col("sold"), guess)).alias("predicted_units"),
        F.max(F.when(~now, guess)).alias("next_units"),
        F.max(F.when(now & F.col("sold"), F.col("past_3") / 3)).alias("baseline_units"))
