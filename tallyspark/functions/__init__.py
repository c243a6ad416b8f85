"""Column expressions shared by the operators. All are built-in Spark SQL functions (JVM-side)."""

from tallyspark.functions.text import strip, title_case, canonical_label, normalized_name
from tallyspark.functions.numeric import round2, money_sum, safe_divide
from tallyspark.functions.dates import parse_timestamp
from tallyspark.functions.hashing import salted_hash

__all__ = [
    "strip", "title_case", "canonical_label", "normalized_name",
    "round2", "money_sum", "safe_divide", "parse_timestamp", "salted_hash",
]
