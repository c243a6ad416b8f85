"""tallyspark: a PySpark engine that turns raw retail sales feeds into a curated sales table and KPIs.

The library is a set of composable DataFrame operators (ingest, validation, cleaning, enrichment,
measures, aggregations, sinks) plus batch and streaming jobs that chain them. Every operator is a
plain function from DataFrames to a DataFrame; only jobs and sinks run Spark actions.
"""

from tallyspark.config import SalesConfig, DEFAULT_CONFIG

__all__ = ["SalesConfig", "DEFAULT_CONFIG"]
