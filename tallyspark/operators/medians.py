"""Exact medians of groups of any size, without bringing a group's values together."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.common import key_condition, prefixed

# A sketch finds the values at these shares of a group, and errs by less than the distance to the middle.
_AROUND_MIDDLE = (0.49, 0.51)
_ACCURACY = 10_000


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median of the known values per ``keys`` (null is a group too), as ``_median``.

    A first pass sketches two values on either side of each group's middle. A second pass counts how many
    lie below and above them and counts only the values in between one by one. So the task that ends a
    group sees about a fiftieth of its distinct values. With an even number of values the median is the
    mean of the two in the middle. Groups without known values are left out.
    """
    known = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.lit(0).alias("_all"))
    keys = ["_all", *keys]
    limits = F.percentile_approx("_value", list(_AROUND_MIDDLE), _ACCURACY)
    sketch = known.groupBy(*keys).agg(limits.alias("_limits"), F.count(F.lit(1)).alias("_total"))
    near = known.join(prefixed(sketch, keys, "_s_"), key_condition(keys, "_s_", null_safe=keys[1:]))
    low, high = F.col("_limits")[0], F.col("_limits")[1]
    side = F.when(F.col("_value") < low, -1).when(F.col("_value") > high, 1).otherwise(0)
    counts = near.groupBy(*keys, "_total", side.alias("_side"), F.when(side == 0, F.col("_value")).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_side", "_value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_up_to", up_to)
    at = lambda rank: F.min(F.when(F.col("_up_to") > rank, F.col("_value")))
    lower, upper = at(F.floor((F.col("_total") - 1) / 2)), at(F.floor(F.col("_total") / 2))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("_median")).drop("_all")
