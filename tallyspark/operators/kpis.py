"""Business KPIs of the curated sales table: totals, breakdowns, rankings and dashboard tables.

Group-bys leave out rows whose group label is null; sums ignore nulls and are 0 when every
value is null; money is summed exactly (see ``money_sum``). The full KPI set is computed in a
single aggregation pass with grouping sets.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.functions import money_sum, round2, safe_divide

CATEGORY = "category_prod"
PRODUCT = "product_name_standardized"


def _msum(c: str, config: SalesConfig) -> Column:
    return money_sum(c, config.money_type)


def _qty_sum() -> Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint")


def totals(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """The six headline totals as one row.

    Average order value is the mean over distinct transactions of each one's summed revenue
    (null revenue counting as 0), which equals total revenue over distinct ids; null when empty.
    """
    rev_dec = F.coalesce(F.sum(F.col("revenue").cast(config.money_type)),
                         F.lit(0).cast(config.money_type))
    ids = F.count_distinct(F.col(config.id_column))
    agg = curated.agg(rev_dec.alias("_rev"), ids.alias("total_transactions"),
                      _qty_sum().alias("total_quantity"),
                      _msum("discount", config).alias("total_discount"),
                      _msum("profit", config).alias("total_profit"))
    return agg.select(
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("total_transactions"),
        F.col("total_quantity"),
        safe_divide(F.col("_rev"), F.col("total_transactions")).cast("double")
        .alias("average_order_value"),
        F.col("total_discount"),
        F.col("total_profit"),
    )


def breakdown(curated: DataFrame, by: str, label: str | None = None, *,
              measures: Sequence[str] = ("revenue",), config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null ``by`` value: sums of money ``measures``, ``quantity`` (units), ``transactions``
    (rows) and ``avg_price`` (mean of non-null prices, rounded half-even at 2 decimals)."""
    aggs = []
    for m in measures:
        if m == "transactions":
            aggs.append(F.count(F.lit(1)).alias("transactions"))
        elif m == "quantity":
            aggs.append(_qty_sum().alias("quantity"))
        elif m == "avg_price":
            aggs.append(round2(F.avg("price")).alias("avg_price"))
        else:
            aggs.append(_msum(m, config).alias(m))
    out = curated.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    return out.withColumnRenamed(by, label) if label and label != by else out


def top_k(grouped: DataFrame, label: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``label`` ascending, with 1-based ``rank``.

    Planned as a per-partition top-k merged into one small result; the rank window then runs on
    at most ``k`` rows.
    """
    order = [F.col(value).desc(), F.col(label).asc()]
    best = grouped.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(curated: DataFrame, measure: str, k: int = DEFAULT_CONFIG.top_products, *,
                 rounded: bool = True, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top ``k`` products (exact ``product_name_standardized``) by summed ``measure``.

    Money values are rounded half-even to 2 decimals after ranking.
    """
    grouped = breakdown(curated, PRODUCT, "product_name", measures=(measure,), config=config)
    best = top_k(grouped, "product_name", measure, k)
    value = round2(measure) if rounded and measure != "quantity" else F.col(measure)
    return best.select("rank", "product_name", value.alias(measure))


def top_groups(curated: DataFrame, by: str, label: str, k: int = DEFAULT_CONFIG.top_groups, *,
               config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top ``k`` group labels by summed revenue, as the run summary reports them."""
    grouped = breakdown(curated, by, label, measures=("revenue",), config=config)
    return top_k(grouped, label, "revenue", k).select("rank", label, "revenue")


def performance(curated: DataFrame, by: str, label: str, measures: Sequence[str], *,
                config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dashboard table: the ``measures`` per non-null ``by`` label."""
    return breakdown(curated, by, label, measures=measures, config=config)


def monthly_trends(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, profit and transactions per (year, month); rows without a parsed date are left out."""
    keys = ["transaction_year", "transaction_month"]
    return (curated.where(F.col("transaction_year").isNotNull() & F.col("transaction_month").isNotNull())
            .groupBy(*keys)
            .agg(_msum("revenue", config).alias("revenue"), _msum("profit", config).alias("profit"),
                 F.count(F.lit(1)).alias("transactions")))


_CUBE = {"year": "transaction_year", "month": "transaction_month", "category": CATEGORY,
         "city": "city", "payment_method": "payment_method"}


def _cube_levels() -> list[tuple[str, ...]]:
    """The columns that each level of the sales cube is split by, in the order of _CUBE."""
    labels = ("category", "city", "payment_method")
    return [(*period, *split) for period in ((), ("year",), ("year", "month"))
            for n in range(len(labels) + 1) for split in combinations(labels, n)]


def _first_sales(sales: DataFrame, levels: Sequence[tuple[str, ...]]) -> DataFrame:
    """Mark, for each level, one row of every customer in every group: columns _first0, _first1 and so on.

    Sorted by some columns, a customer's rows of one group stand together for every level that is split
    by the first few of these columns. So a few sort orders serve all levels, each within the customer's
    own rows. Rows without a customer are spread out and never marked.
    """
    spread = F.when(F.col("customer_id").isNull(), F.hash(*_CUBE))
    sales = sales.withColumn("_spread", spread)
    orders = [o for o in permutations(_CUBE) if o.index("year") < o.index("month")]
    open_levels = {frozenset(level): f"_first{i}" for i, level in enumerate(levels)}
    while open_levels:
        served = lambda order: [n for n in range(len(order) + 1) if frozenset(order[:n]) in open_levels]
        order = max(orders, key=lambda o: len(served(o)))
        customer = Window.partitionBy("customer_id", "_spread").orderBy(*order)
        before = F.col("_before")
        marks = {}
        for n in served(order):
            other = [~F.col(c).eqNullSafe(before[c]) for c in order[:n]]
            marks[open_levels.pop(frozenset(order[:n]))] = F.col("customer_id").isNotNull() & reduce(Column.__or__, other, before.isNull())
        sales = sales.withColumn("_before", F.lag(F.struct(*order)).over(customer)).withColumns(marks).drop("_before")
    return sales.drop("_spread")


def sales_cube(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every combination of period (month, year or all), category, city and payment method.

    ``level`` names the columns a row is split by; the others are totals and null. A null value is
    a group of its own. Sales are summed per customer and finest group first. Each level then counts a
    customer once per group, at one marked row, so that these counts add up like the sums do: only the
    finest groups are expanded into the 24 grouping sets, never sales or customers.
    """
    money = [F.sum(F.col(m).cast(config.money_type)).alias(m) for m in ("revenue", "profit")]
    per_customer = curated.groupBy(*(F.col(c).alias(name) for name, c in _CUBE.items()), "customer_id").agg(
        *money, F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("transactions"))
    levels = _cube_levels()
    firsts = [f"_first{i}" for i in range(len(levels))]
    finest = _first_sales(per_customer, levels).groupBy(*_CUBE).agg(
        *(F.sum(c).alias(c) for c in ("revenue", "profit", "quantity", "transactions")),
        *(F.count_if(F.col(c)).alias(c) for c in firsts))
    level = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in _CUBE))
    cube = finest.groupingSets([list(names) for names in levels], *_CUBE).agg(
        level.alias("level"), _msum("revenue", config).alias("revenue"), _msum("profit", config).alias("profit"),
        _qty_sum().alias("quantity"), F.sum("transactions").alias("transactions"), *(F.sum(c).alias(c) for c in firsts))
    customers = F.coalesce(*(F.when(F.col("level") == ",".join(names), F.col(c)) for names, c in zip(levels, firsts)))
    return cube.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *_CUBE,
                       "revenue", "profit", "quantity", "transactions", customers.alias("customers"))


# KPI name, grouping column, measure, rounding. Breakdowns keep every label.
_BREAKDOWNS = (
    ("Revenue by Category", CATEGORY, "revenue", False),
    ("Transactions by Category", CATEGORY, "rows", False),
    ("Avg Price by Category", CATEGORY, "avg_price", True),
    ("Revenue by City", "city", "revenue", False),
    ("Transactions by City", "city", "rows", False),
    ("Revenue by Payment Method", "payment_method", "revenue", False),
    ("Revenue by Payment Status", "payment_status", "revenue", False),
)
# KPI name, measure, rounding. Rankings keep the top products.
_RANKINGS = (
    ("Top Products by Revenue", "revenue", True),
    ("Best Selling Products by Quantity", "quantity", False),
    ("Most Profitable Products", "profit", True),
)
_TOTALS = (
    ("Total Revenue", "revenue"),
    ("Total Quantity Sold", "quantity"),
    ("Total Discount Given", "discount"),
    ("Total Profit", "profit"),
)


def kpi_summary(curated: DataFrame, config: SalesConfig = DEFAULT_CONFIG, *,
                materialize: bool = True, unique_ids: bool = False) -> DataFrame:
    """All sixteen KPIs as long rows ``(kpi, label, value, rank)``.

    One grouping-sets aggregation computes every breakdown, the product groups and the grand
    totals in a single pass over the curated table; distinct transaction ids come from a second
    aggregate. The grouped result (one row per group, not per sale) is checkpointed once, so
    the sixteen KPI branches read it instead of each recomputing the curated table. Counts are
    returned as doubles. With ``unique_ids`` (the input holds one row per transaction id, as
    the curated table does by construction) distinct ids are the non-null id count of the grand
    total, so no second pass is needed.
    """
    dims = [CATEGORY, "city", "payment_method", "payment_status", PRODUCT]
    sets = [[d] for d in dims] + [[]]
    g = curated.groupingSets(sets, *dims).agg(
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
        _msum("revenue", config).alias("revenue"),
        _msum("profit", config).alias("profit"),
        _msum("discount", config).alias("discount"),
        _qty_sum().alias("quantity"),
        F.count(F.lit(1)).alias("rows"),
        F.count(config.id_column).alias("ids"),
        F.coalesce(F.sum(F.col("revenue").cast(config.money_type)), F.lit(0).cast(config.money_type))
        .alias("revenue_exact"),
        round2(F.avg("price")).alias("avg_price"),
    )
    if materialize:
        from tallyspark.session import shared_dir
        shared_dir(curated.sparkSession)
        g = g.checkpoint(eager=True)

    def level(d: str | None) -> DataFrame:
        cond = None
        for other in dims:
            flag = F.col(f"_g_{other}") == (0 if other == d else 1)
            cond = flag if cond is None else cond & flag
        rows = g.where(cond)
        return rows.where(F.col(d).isNotNull()) if d else rows

    parts = []
    grand = level(None)
    for name, m in _TOTALS:
        parts.append(grand.select(F.lit(name).alias("kpi"), F.lit(None).cast("string").alias("label"),
                                  F.col(m).cast("double").alias("value"),
                                  F.lit(None).cast("int").alias("rank")))
    if unique_ids:
        t = grand.select(F.col("ids").alias("total_transactions"),
                         safe_divide(F.col("revenue_exact"), F.col("ids")).cast("double")
                         .alias("average_order_value"))
    else:
        t = totals(curated, config)
    parts.append(t.select(F.lit("Total Transactions").alias("kpi"), F.lit(None).cast("string").alias("label"),
                          F.col("total_transactions").cast("double").alias("value"),
                          F.lit(None).cast("int").alias("rank")))
    parts.append(t.select(F.lit("Average Order Value").alias("kpi"), F.lit(None).cast("string").alias("label"),
                          F.col("average_order_value").cast("double").alias("value"),
                          F.lit(None).cast("int").alias("rank")))
    products = level(PRODUCT)
    for name, m, rounded in _RANKINGS:
        best = top_k(products.select(F.col(PRODUCT).alias("label"), m), "label", m, config.top_products)
        value = round2(m) if rounded else F.col(m).cast("double")
        parts.append(best.select(F.lit(name).alias("kpi"), "label", value.alias("value"), "rank"))
    for name, d, m, _ in _BREAKDOWNS:
        parts.append(level(d).select(F.lit(name).alias("kpi"), F.col(d).alias("label"),
                                     F.col(m).cast("double").alias("value"),
                                     F.lit(None).cast("int").alias("rank")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
