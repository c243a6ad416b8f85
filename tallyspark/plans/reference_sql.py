"""Reference SQL (DuckDB dialect) for the report tables, used as an independent test of them.

Every statement reads the tables ``retail_data1``, ``retail_data2`` and ``product_details``
as views and restates one report's result in plain SQL, with the masking salt 'test-salt'.
``SALES_CTES`` restates the whole curated plan; each report constant appends its own query.
"""

from __future__ import annotations

# Characters Python's str.isspace() treats as white space, as an RE2 character class.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\pL+|\\PL+)', 1), "
            f"lambda t, i: CASE WHEN ((i % 2 = 1) = regexp_matches({x}, '^\\pL')) "
            f"THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '')")


def _category(x: str) -> str:
    u = f"upper({_strip(x)})"
    return (f"COALESCE(CASE {u} WHEN 'ELEC' THEN 'Electronics' WHEN 'ELECTRONICS' THEN 'Electronics' "
            f"WHEN 'FURN' THEN 'Furniture' WHEN 'FURNITURE' THEN 'Furniture' "
            f"WHEN 'CLOTH' THEN 'Clothing' WHEN 'CLOTHING' THEN 'Clothing' "
            f"WHEN 'HOME' THEN 'Home Appliances' WHEN 'HOME APPLIANCES' THEN 'Home Appliances' "
            f"ELSE {u} END, 'NAN')")


def _name(x: str) -> str:
    spaced = f"regexp_replace(translate(lower({_strip(x)}), '-_', '  '), '{_WS}+', ' ', 'g')"
    return f"COALESCE({_title(spaced)}, 'Nan')"


def _mask(x: str) -> str:
    return f"COALESCE(substring(sha256({x} || '_' || 'test-salt'), 1, 16), 'MASKED_NULL')"


def _date(x: str) -> str:
    p = f"string_split_regex({x}, '[-/ T:]')"
    ts = ("try(CASE WHEN {h} < 24 AND {mi} < 60 AND {s} < 60 THEN "
          "make_timestamp({y}, {m}, {d}, {h}, {mi}, {s}) END)")
    iso = ts.format(y=f"{p}[1]::BIGINT", m=f"{p}[2]::BIGINT", d=f"{p}[3]::BIGINT",
                    h=f"COALESCE({p}[4]::BIGINT, 0)", mi=f"COALESCE({p}[5]::BIGINT, 0)",
                    s=f"COALESCE({p}[6]::BIGINT, 0)")
    dmy = ts.format(y=f"{p}[3]::BIGINT", m=f"{p}[2]::BIGINT", d=f"{p}[1]::BIGINT", h="0", mi="0", s="0")
    mdy = ts.format(y=f"{p}[3]::BIGINT", m=f"{p}[1]::BIGINT", d=f"{p}[2]::BIGINT", h="0", mi="0", s="0")
    return (f"CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?$') THEN {iso} "
            f"WHEN regexp_matches({x}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN {dmy} "
            f"WHEN regexp_matches({x}, '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}$') THEN {mdy} END")


def _money(x: str) -> str:
    return f"CAST(COALESCE(SUM(CAST({x} AS DECIMAL(28,8))), 0) AS DOUBLE)"


def _round2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


_FEED_COLS = ("transaction_id, customer_id, customer_name, product_id, product_name, "
              "CASE WHEN isnan(price) THEN NULL ELSE price END AS price, quantity, transaction_date, "
              "city, category, payment_method, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, "
              "email, phone, payment_status")

_TWO_FEEDS = f"""
    SELECT {_FEED_COLS}, CAST(NULL AS VARCHAR) AS store_code, row_no, CAST(1 AS INTEGER) AS _src FROM retail_data1
    UNION ALL
    SELECT {_FEED_COLS}, store_code, row_no, CAST(2 AS INTEGER) AS _src FROM retail_data2
"""
# The web shop writes the month first; swapped, its dates read like those of the others.
_THREE_FEEDS = f"""
    SELECT *, CAST(NULL AS VARCHAR) AS device, CAST(NULL AS VARCHAR) AS coupon_code FROM ({_TWO_FEEDS})
    UNION ALL
    SELECT {_FEED_COLS.replace("transaction_date", "regexp_replace(transaction_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', '\\2/\\1/\\3')")},
           NULL, row_no, 3, device, coupon_code FROM retail_data3
"""


def _sales_ctes(feeds: str, more: str = "", last_price: str = "NULL") -> str:
    """The curated plan over the rows of ``feeds``; ``more`` names further columns, each after a comma."""
    return f"""
WITH union_rows AS (
    {feeds}
),
looked AS (
    SELECT u.*, COALESCE(u.price, p.price) AS price_lookup,
           CASE WHEN u.price IS NOT NULL THEN 'given' WHEN p.price IS NOT NULL THEN 'lookup' END AS source_lookup
    FROM union_rows u LEFT JOIN product_details p ON u.product_id = p.product_id
),
med_lists AS (
    SELECT category, list_sort(list(price_lookup)) AS l, count(*) AS n
    FROM looked WHERE price_lookup IS NOT NULL GROUP BY category
),
med AS (SELECT category, (l[(n + 1) // 2] + l[n // 2 + 1]) / 2.0 AS median FROM med_lists),
priced AS (
    SELECT k.* EXCLUDE (price, price_lookup, source_lookup),
           COALESCE(k.price_lookup, m.median, {last_price}) AS price,
           CASE WHEN k.price_lookup IS NULL AND m.median IS NOT NULL THEN 'median' ELSE k.source_lookup END AS price_source
    FROM looked k LEFT JOIN med m ON k.category IS NOT DISTINCT FROM m.category
),
kept AS (
    SELECT * FROM priced WHERE quantity > 0
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _src, row_no) = 1
),
cleaned AS (
    SELECT transaction_id, customer_id, product_id, {_name('product_name')} AS product_name, price, quantity,
           CAST({_date('transaction_date')} AS TIMESTAMP) AS transaction_date,
           {_title(_strip('city'))} AS city, {_category('category')} AS category,
           {_title(_strip('payment_method'))} AS payment_method, discount,
           {_title(_strip('payment_status'))} AS payment_status, store_code, row_no, _src,
           {_mask('customer_name')} AS customer_name_masked, {_mask('email')} AS email_masked,
           {_mask('phone')} AS phone_masked{more}
    FROM kept
),
enriched AS (
    SELECT c.transaction_id, c.customer_id, c.product_id, c.product_name AS product_name_trans, c.price,
           c.quantity, c.transaction_date, c.city, c.category AS category_trans, c.payment_method, c.discount,
           c.payment_status, c.store_code, c.row_no, c._src, c.customer_name_masked, c.email_masked,
           c.phone_masked, p.product_name AS product_name_prod, p.category AS category_prod,
           COALESCE(p.product_name, c.product_name) AS product_name_standardized,
           p.product_id IS NOT NULL AS _matched{more}
    FROM cleaned c LEFT JOIN product_details p ON c.product_id = p.product_id
),
measured AS (
    SELECT *, CASE WHEN price * quantity - discount < 0 THEN 0.0 ELSE price * quantity - discount END AS revenue,
           CASE category_prod WHEN 'Electronics' THEN 0.80::DOUBLE WHEN 'Furniture' THEN 0.60::DOUBLE
                WHEN 'Clothing' THEN 0.50::DOUBLE WHEN 'Home Appliances' THEN 0.70::DOUBLE ELSE 0.60::DOUBLE END AS cost_ratio
    FROM enriched
),
curated_full AS (
    SELECT *, price * quantity * cost_ratio AS total_cost,
           revenue - price * quantity * cost_ratio AS profit,
           CASE WHEN revenue > 0 THEN (revenue - price * quantity * cost_ratio) / revenue * 100 ELSE 0.0 END AS profit_margin_pct,
           CAST(year(transaction_date) AS INTEGER) AS transaction_year,
           CAST(month(transaction_date) AS INTEGER) AS transaction_month,
           CAST(weekofyear(transaction_date) AS INTEGER) AS transaction_week,
           dayname(transaction_date) AS day_of_week,
           CASE WHEN price * quantity > 0 THEN discount / (price * quantity) ELSE 0.0 END AS discount_rate
    FROM measured
),
curated_sales AS (
    SELECT transaction_id, customer_id, product_id, product_name_trans, price, quantity, transaction_date, city,
           category_trans, payment_method, discount, payment_status, store_code, row_no, _src,
           customer_name_masked, email_masked, phone_masked, product_name_prod, category_prod,
           product_name_standardized, revenue, cost_ratio, total_cost, profit, profit_margin_pct,
           transaction_year, transaction_month, transaction_week, day_of_week, discount_rate{more}
    FROM curated_full
)
"""


SALES_CTES = _sales_ctes(_TWO_FEEDS)


def _q(body: str) -> str:
    return SALES_CTES + body


UNION_SOURCES_SQL = _q("SELECT * FROM union_rows")
IMPUTE_LOOKUP_SQL = _q("SELECT _src, row_no, transaction_id, product_id, price AS price_in, price_lookup AS price FROM looked")
IMPUTE_GROUP_MEDIAN_SQL = _q("SELECT _src, row_no, transaction_id, category, price, price_source FROM priced")
FILTER_POSITIVE_SQL = _q("SELECT _src, row_no, transaction_id, quantity FROM union_rows WHERE quantity > 0")
DEDUP_EXACT_SQL = _q("""
SELECT arg_min(_src, (_src, row_no)) AS _src, arg_min(row_no, (_src, row_no)) AS row_no,
       transaction_id, count(*) AS copies
FROM union_rows
GROUP BY ALL_COLUMNS_BUT_LINEAGE
""".replace("ALL_COLUMNS_BUT_LINEAGE",
            "transaction_id, customer_id, customer_name, product_id, product_name, price, quantity, "
            "transaction_date, city, category, payment_method, discount, email, phone, payment_status, store_code"))
DEDUP_KEEP_FIRST_SQL = _q("""
SELECT transaction_id, arg_min(_src, (_src, row_no)) AS _src, arg_min(row_no, (_src, row_no)) AS row_no,
       count(*) AS rows_seen
FROM union_rows WHERE quantity > 0 GROUP BY transaction_id
""")
DEDUP_BUSINESS_KEY_SQL = _q(f"""
SELECT arg_min(_src, (_src, row_no)) AS _src, arg_min(row_no, (_src, row_no)) AS row_no,
       arg_min(transaction_id, (_src, row_no)) AS transaction_id, count(*) AS copies
FROM (SELECT *, CAST({_date('transaction_date')} AS TIMESTAMP) AS d FROM priced WHERE quantity > 0)
GROUP BY customer_id, product_id, d, quantity, price
""")
CANONICALIZE_CATEGORY_SQL = _q(f"""
SELECT category, {_category('category')} AS category_clean, count(*) AS rows FROM union_rows GROUP BY category
""")
TITLE_CASE_LABELS_SQL = _q(f"""
SELECT column_name, value, {_title(_strip('value'))} AS label, count(*) AS rows FROM (
    SELECT 'payment_method' AS column_name, payment_method AS value FROM union_rows
    UNION ALL SELECT 'payment_status', payment_status FROM union_rows
    UNION ALL SELECT 'city', city FROM union_rows)
GROUP BY column_name, value
""")
PARSE_DATES_SQL = _q(f"""
SELECT transaction_date, CAST({_date('transaction_date')} AS TIMESTAMP) AS parsed, count(*) AS rows
FROM union_rows GROUP BY transaction_date
""")
NORMALIZE_NAMES_SQL = _q(f"""
SELECT product_name, {_name('product_name')} AS product_name_clean, count(*) AS rows
FROM union_rows GROUP BY product_name
""")
MASK_PII_SQL = _q(f"""
SELECT column_name, value, {_mask('value')} AS masked, count(*) AS rows FROM (
    SELECT 'customer_name' AS column_name, customer_name AS value FROM union_rows
    UNION ALL SELECT 'email', email FROM union_rows
    UNION ALL SELECT 'phone', phone FROM union_rows)
GROUP BY column_name, value
""")
CLEAN_TRANSACTIONS_SQL = _q("SELECT * FROM cleaned")
ENRICH_DIMENSION_SQL = _q("""
SELECT transaction_id, product_id, product_name_trans, category_trans, product_name_prod, category_prod FROM enriched
""")
PREFERRED_NAME_SQL = _q("SELECT transaction_id, product_name_standardized FROM enriched")
UNMATCHED_KEYS_SQL = _q("""
SELECT count(*) FILTER (WHERE product_name_prod IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE NOT _matched) AS orphan_rows,
       count(*) FILTER (WHERE _matched AND product_name_prod IS NULL) AS nameless_rows
FROM enriched
""")
ORPHAN_PRODUCTS_SQL = _q(f"""
SELECT product_id, count(*) AS rows, {_money('revenue')} AS revenue FROM curated_full WHERE NOT _matched GROUP BY product_id
""")
REVENUE_SQL = _q("SELECT transaction_id, revenue FROM curated_sales")
COST_RATIO_SQL = _q("SELECT transaction_id, cost_ratio FROM curated_sales")
TOTAL_COST_SQL = _q("SELECT transaction_id, total_cost FROM curated_sales")
PROFIT_SQL = _q("SELECT transaction_id, profit FROM curated_sales")
PROFIT_MARGIN_SQL = _q("SELECT transaction_id, profit_margin_pct FROM curated_sales")
CALENDAR_FEATURES_SQL = _q("""
SELECT transaction_id, transaction_year, transaction_month, transaction_week, day_of_week FROM curated_sales
""")
DISCOUNT_RATE_SQL = _q("SELECT transaction_id, discount_rate FROM curated_sales")
CURATED_SALES_SQL = _q("SELECT * FROM curated_sales")
TOTAL_REVENUE_SQL = _q(f"SELECT {_money('revenue')} AS total_revenue FROM curated_sales")
TOTAL_TRANSACTIONS_SQL = _q("SELECT count(DISTINCT transaction_id) AS total_transactions FROM curated_sales")
TOTAL_QUANTITY_SQL = _q("SELECT CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity FROM curated_sales")
AVERAGE_ORDER_VALUE_SQL = _q("""
SELECT CAST(SUM(CAST(revenue AS DECIMAL(28,8))) / NULLIF(count(DISTINCT transaction_id), 0) AS DOUBLE)
       AS average_order_value FROM curated_sales
""")
TOTAL_DISCOUNT_SQL = _q(f"SELECT {_money('discount')} AS total_discount FROM curated_sales")
TOTAL_PROFIT_SQL = _q(f"SELECT {_money('profit')} AS total_profit FROM curated_sales")


def _by(col: str, label: str, value: str, name: str) -> str:
    return _q(f"SELECT {col} AS {label}, {value} AS {name} FROM curated_sales WHERE {col} IS NOT NULL GROUP BY {col}")


REVENUE_BY_CATEGORY_SQL = _by("category_prod", "category", _money("revenue"), "revenue")
TRANSACTIONS_BY_CATEGORY_SQL = _by("category_prod", "category", "count(*)", "transactions")
AVG_PRICE_BY_CATEGORY_SQL = _by("category_prod", "category", _round2("avg(price)"), "avg_price")
REVENUE_BY_CITY_SQL = _by("city", "city", _money("revenue"), "revenue")
TRANSACTIONS_BY_CITY_SQL = _by("city", "city", "count(*)", "transactions")
REVENUE_BY_PAYMENT_METHOD_SQL = _by("payment_method", "payment_method", _money("revenue"), "revenue")
REVENUE_BY_PAYMENT_STATUS_SQL = _by("payment_status", "payment_status", _money("revenue"), "revenue")


def _top(col: str, label: str, value: str, name: str, k: int, rounded: bool) -> str:
    shown = _round2("v") if rounded else "v"
    return _q(f"""
SELECT CAST(rank AS INTEGER) AS rank, {label}, {shown} AS {name} FROM (
    SELECT {col} AS {label}, {value} AS v, row_number() OVER (ORDER BY {value} DESC, {col} ASC) AS rank
    FROM curated_sales WHERE {col} IS NOT NULL GROUP BY {col})
WHERE rank <= {k}
""")


TOP_PRODUCTS_BY_REVENUE_SQL = _top("product_name_standardized", "product_name", _money("revenue"), "revenue", 10, True)
TOP_PRODUCTS_BY_QUANTITY_SQL = _top("product_name_standardized", "product_name",
                                    "CAST(COALESCE(SUM(quantity), 0) AS BIGINT)", "quantity", 10, False)
TOP_PRODUCTS_BY_PROFIT_SQL = _top("product_name_standardized", "product_name", _money("profit"), "profit", 10, True)
TOP_CATEGORIES_SQL = _top("category_prod", "category", _money("revenue"), "revenue", 3, False)
TOP_CITIES_SQL = _top("city", "city", _money("revenue"), "revenue", 3, False)

PRODUCT_PERFORMANCE_SQL = _q(f"""
SELECT product_name_standardized AS product_name, {_money('revenue')} AS revenue, {_money('profit')} AS profit,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity, count(*) AS transactions
FROM curated_sales WHERE product_name_standardized IS NOT NULL GROUP BY product_name_standardized
""")
CATEGORY_PERFORMANCE_SQL = _q(f"""
SELECT category_prod AS category, {_money('revenue')} AS revenue, {_money('profit')} AS profit,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
FROM curated_sales WHERE category_prod IS NOT NULL GROUP BY category_prod
""")
CITY_PERFORMANCE_SQL = _q(f"""
SELECT city, {_money('revenue')} AS revenue, {_money('profit')} AS profit, count(*) AS transactions
FROM curated_sales WHERE city IS NOT NULL GROUP BY city
""")
MONTHLY_TRENDS_SQL = _q(f"""
SELECT transaction_year, transaction_month, {_money('revenue')} AS revenue, {_money('profit')} AS profit,
       count(*) AS transactions
FROM curated_sales WHERE transaction_year IS NOT NULL AND transaction_month IS NOT NULL
GROUP BY transaction_year, transaction_month
""")
SALES_CUBE_SQL = _q(f"""
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(transaction_year) = 0 THEN 'year' END,
           CASE WHEN grouping(transaction_month) = 0 THEN 'month' END,
           CASE WHEN grouping(category_prod) = 0 THEN 'category' END,
           CASE WHEN grouping(city) = 0 THEN 'city' END,
           CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END), ''), 'all') AS level,
       transaction_year AS year, transaction_month AS month, category_prod AS category, city, payment_method,
       {_money('revenue')} AS revenue, {_money('profit')} AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers
FROM curated_sales
GROUP BY ROLLUP (transaction_year, transaction_month), CUBE (category_prod, city, payment_method)
""")
QUALITY_FUNNEL_SQL = _q("""
SELECT (SELECT count(*) FROM priced) AS rows_loaded,
       (SELECT count(*) FROM priced WHERE price_source IS DISTINCT FROM 'given') AS missing_prices,
       (SELECT count(*) FROM priced WHERE price_source = 'lookup') AS filled_by_lookup,
       (SELECT count(*) FROM priced WHERE price_source = 'median') AS filled_by_median,
       (SELECT count(*) FROM priced WHERE price_source IS NULL) AS still_missing,
       (SELECT count(*) FROM priced WHERE NOT COALESCE(quantity > 0, false)) AS invalid_quantities,
       (SELECT count(*) FROM priced WHERE quantity > 0) - (SELECT count(*) FROM curated_full) AS duplicates_removed,
       (SELECT count(*) FROM curated_full) AS rows_out,
       (SELECT count(*) FROM curated_full WHERE NOT _matched) AS orphan_rows
""")
NULL_RATIO_GATE_SQL = _q("""
SELECT null_cells, total_cells, null_cells * 100.0 / total_cells AS null_pct,
       null_cells * 100.0 / total_cells > 25 AS warning
FROM (SELECT CAST(SUM((transaction_id IS NULL)::INT + (customer_id IS NULL)::INT + (customer_name IS NULL)::INT
             + (product_id IS NULL)::INT + (product_name IS NULL)::INT + (price IS NULL)::INT
             + (quantity IS NULL)::INT + (transaction_date IS NULL)::INT + (city IS NULL)::INT
             + (category IS NULL)::INT + (payment_method IS NULL)::INT + (discount IS NULL)::INT
             + (email IS NULL)::INT + (phone IS NULL)::INT + (payment_status IS NULL)::INT
             + (store_code IS NULL)::INT) AS BIGINT) AS null_cells,
             CAST(count(*) * 16 AS BIGINT) AS total_cells FROM union_rows)
""")
CUSTOMER_RFM_SQL = _q(f"""
SELECT customer_id, max(CAST(transaction_date AS DATE)) AS last_purchase,
       CAST(date_diff('day', max(CAST(transaction_date AS DATE)),
            (SELECT max(CAST(transaction_date AS DATE)) FROM curated_sales)) AS INTEGER) AS recency_days,
       count(DISTINCT transaction_id) AS frequency, {_money('revenue')} AS monetary
FROM curated_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
""")
KEY_UNIQUE_SQL = """
SELECT 'product_details' AS source, product_id, count(*) AS occurrences
FROM product_details WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
"""
MULTI_FEED_SALES_SQL = _sales_ctes(
    _THREE_FEEDS, ", device, coupon_code", "(SELECT median(price_lookup) FROM looked)") + "SELECT * FROM curated_sales"


def _quality_of_feed(src: int, *columns: str) -> str:
    """Daily quality of one feed; ``columns`` are those it has besides the common ones."""
    names = ["transaction_id", "customer_id", "customer_name", "product_id", "product_name", "price", "quantity",
             "transaction_date", "city", "category", "payment_method", "discount", "email", "phone", "payment_status", *columns]
    nulls = ", ".join(f"count(*) FILTER ({c} IS NULL" + (f" OR isnan({c}))" if c in ("price", "discount") else ")") for c in names)
    return f"""
    SELECT CAST({src} AS INTEGER) AS _src, CAST(arrived_at AS DATE) AS arrival_date, count(*) AS row_count,
           count(*) FILTER (price IS NULL OR isnan(price)) AS missing_prices,
           count(*) FILTER (quantity IS NULL OR quantity <= 0) AS invalid_quantities,
           count(*) FILTER (parsed IS NULL) AS unparsed_dates, count(*) FILTER (place > 1) AS repeated_ids,
           100.0 * greatest({nulls}) / count(*) AS max_null_pct
    FROM (SELECT f.*, a.arrived_at, {_date('transaction_date')} AS parsed,
                 row_number() OVER (PARTITION BY transaction_id ORDER BY a.arrived_at NULLS LAST, f.row_no) AS place
          FROM retail_data{src} f LEFT JOIN retail_arrivals{src} a ON f.row_no = a.row_no)
    GROUP BY ALL"""


QUALITY_MONITORING_SQL = (f"SELECT *, max_null_pct > 25 AS alert FROM ({_quality_of_feed(1)} UNION ALL "
                          f"{_quality_of_feed(2, 'store_code')})")

CUSTOMER_COHORTS_SQL = _q("""
, dated AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS m, revenue,
           min(date_trunc('month', transaction_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM curated_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       """ + _money("revenue") + """ AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, m, cohort_customers
""")

_COMPARED = {
    "category": f"CASE WHEN category IS NOT NULL THEN {_category('category')} END", "city": _title(_strip("city")),
    "customer_id": "customer_id", "discount": "discount", "payment_method": _title(_strip("payment_method")),
    "payment_status": _title(_strip("payment_status")), "price": "price", "product_id": "product_id",
    "product_name": f"CASE WHEN product_name IS NOT NULL THEN {_name('product_name')} END", "quantity": "quantity",
    "store_code": "store_code", "transaction_date": _date("transaction_date"),
}
DUPLICATE_CONFLICTS_SQL = _q(f"""
, valid AS (
    SELECT * FROM union_rows WHERE quantity > 0 QUALIFY row_number() OVER (PARTITION BY _src, row_no) = 1
),
found AS (
    SELECT transaction_id, count(*) AS copies,
           list_filter([{", ".join(f"CASE WHEN count(DISTINCT {x}) > 1 THEN '{c}' END" for c, x in _COMPARED.items())}],
                       lambda c: c IS NOT NULL) AS conflicts,
           arg_min(quantity, (_src, row_no)) AS kept_quantity, CAST(sum(quantity) AS BIGINT) AS units
    FROM valid GROUP BY transaction_id
)
SELECT transaction_id, copies, conflicts, kept_quantity, units - kept_quantity AS dropped_quantity
FROM found WHERE len(conflicts) > 0
""")

_ARRIVED = _TWO_FEEDS.replace("UNION ALL", "WHERE row_no IN (SELECT row_no FROM retail_arrivals1 WHERE arrived_at < '2026-01-01') UNION ALL") + (
    "WHERE row_no IN (SELECT row_no FROM retail_arrivals2 WHERE arrived_at < '2026-01-01')")
_CHANGEABLE = ("_src", "category_prod", "category_trans", "city", "cost_ratio", "customer_id", "customer_name_masked", "day_of_week",
               "discount", "discount_rate", "email_masked", "payment_method", "payment_status", "phone_masked", "price", "product_id",
               "product_name_prod", "product_name_standardized", "product_name_trans", "profit", "profit_margin_pct", "quantity", "revenue",
               "row_no", "store_code", "total_cost", "transaction_date", "transaction_month", "transaction_week", "transaction_year")
WAREHOUSE_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT n.*, CASE WHEN o.transaction_id IS NULL THEN 'insert' ELSE 'update' END AS change,
           CASE WHEN o.transaction_id IS NOT NULL THEN list_filter(
               [{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _CHANGEABLE)}],
               lambda c: c IS NOT NULL) END AS changed_columns
    FROM ({SALES_CTES} SELECT * FROM curated_sales) n
    LEFT JOIN ({_sales_ctes(_ARRIVED)} SELECT * FROM curated_sales) o ON n.transaction_id = o.transaction_id
) WHERE change = 'insert' OR len(changed_columns) > 0
"""
