"""Configuration of the sales job: required columns, code lists, thresholds and formats.

All retail-specific constants live here so that operators stay column-parameterised.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Sheets (or tables) the job needs, by exact name.
REQUIRED_SHEETS = ("product_details", "retail_data1", "retail_data2")

# Columns every transaction feed must carry (product_name is optional).
REQUIRED_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "customer_name", "product_id",
    "price", "quantity", "transaction_date", "city", "category",
    "payment_method", "discount", "email", "phone", "payment_status",
)

# Columns the product master must carry.
REQUIRED_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")

# Personal data that is replaced by salted hashes.
PII_COLUMNS = ("customer_name", "email", "phone")

# Raw category spellings (after strip and upper-case) and their canonical category.
CATEGORY_ALIASES = MappingProxyType({
    "ELEC": "Electronics",
    "ELECTRONICS": "Electronics",
    "FURN": "Furniture",
    "FURNITURE": "Furniture",
    "CLOTH": "Clothing",
    "CLOTHING": "Clothing",
    "HOME": "Home Appliances",
    "HOME APPLIANCES": "Home Appliances",
})

# Share of the gross line value that is cost, by product-master category.
COST_RATIOS = MappingProxyType({
    "Electronics": 0.80,
    "Furniture": 0.60,
    "Clothing": 0.50,
    "Home Appliances": 0.70,
})

# Text cells a spreadsheet reader treats as missing by default (the pandas na_values list).
NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Published KPI names, in the order of the KPI document.
KPI_NAMES = (
    "Total Revenue", "Total Transactions", "Total Quantity Sold", "Average Order Value",
    "Total Discount Given", "Total Profit", "Top Products by Revenue",
    "Best Selling Products by Quantity", "Most Profitable Products", "Revenue by Category",
    "Transactions by Category", "Avg Price by Category", "Revenue by City",
    "Transactions by City", "Revenue by Payment Method", "Revenue by Payment Status",
)

# Error messages of a failed run.
ERR_MISSING_SHEETS = "Required sheets not found in Excel file"
ERR_SCHEMA = "Schema validation failed"
ERR_NULL_IDS = "Missing transaction IDs detected"
ERR_DUPLICATE_PRODUCTS = "Duplicate product_id values found in product dimension"


@dataclass(frozen=True)
class SalesConfig:
    """Parameters of one sales run. The defaults reproduce the published job."""

    required_sheets: tuple = REQUIRED_SHEETS
    transaction_columns: tuple = REQUIRED_TRANSACTION_COLUMNS
    product_columns: tuple = REQUIRED_PRODUCT_COLUMNS
    pii_columns: tuple = PII_COLUMNS
    category_aliases: Mapping[str, str] = field(default_factory=lambda: CATEGORY_ALIASES)
    cost_ratios: Mapping[str, float] = field(default_factory=lambda: COST_RATIOS)
    default_cost_ratio: float = 0.60
    null_ratio_threshold: float = 25.0
    null_markers: tuple = NULL_MARKERS
    # Label given to a missing category / product name by the text cleaning.
    null_category_label: str = "NAN"
    null_name_label: str = "Nan"
    top_products: int = 10
    top_groups: int = 3
    # Money is summed as this decimal type so that totals do not depend on partitioning.
    money_type: str = "decimal(28,8)"
    # Largest dimension (rows) that is broadcast to every task instead of shuffled.
    broadcast_max_rows: int = 2_000_000
    id_column: str = "transaction_id"
    order_columns: tuple = ("_src", "row_no")


DEFAULT_CONFIG = SalesConfig()
