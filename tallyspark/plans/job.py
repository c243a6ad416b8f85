"""The batch sales job: read, validate, clean, enrich, measure, export, audit.

``run_sales_job`` writes, under ``output_dir``:

- ``curated_sales/``: the curated table as Parquet, partitioned by nothing, replaced each run;
- ``retail_sales_cleaned/``: the same rows as CSV with a header;
- ``kpis_summary/``: the sixteen KPIs as one JSON document;
- ``audit_log/``: the audit record (also written, as FAILED with the error, when the run fails).

The curated table is computed once: it is written to a folder of the run, which all outputs read.
This also cuts the lineage, so a lost executor never recomputes the cleaning.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_CONFIG, SalesConfig
from tallyspark.operators.kpis import kpi_summary
from tallyspark.plans.curated import build_sales_plan
from tallyspark.plans.validation import validate_sales_inputs
from tallyspark.schemas import AUDIT_SCHEMA
from tallyspark.sources.sinks import write_audit_json, write_csv, write_kpi_json
from tallyspark.sources.tables import load_sales_inputs
from tallyspark.streaming.store import remove_folder

log = logging.getLogger("tallyspark.job")

def audit_frame(spark: SparkSession, status: str, *, loaded=None, cleaned=None, exported=None,
                error: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """The one-row audit record of a run."""
    at = at or dt.datetime.now()
    return spark.createDataFrame([(loaded, cleaned, exported, status, error, at)], AUDIT_SCHEMA)


def run_warnings(curated: DataFrame, stats: dict, union_columns, config: SalesConfig) -> list:
    """The run's warnings from the validation scan's null counts and the written table.

    The null ratio covers every data column of the combined feed (a column a feed lacks is
    null there); unmatched products are curated rows without a master name.
    """
    data_cols = [c for c in union_columns if c not in ("_src", "row_no")]
    rows = sum(s["rows"] for s in stats.values())
    nulls = sum(s["nulls"].get(c, s["rows"]) for s in stats.values() for c in data_cols)
    out = []
    if rows:
        pct = nulls * 100.0 / (rows * len(data_cols))
        if pct > config.null_ratio_threshold:
            out.append(("null_ratio", pct))
    unmatched = curated.where(F.col("product_name_prod").isNull()).count()
    if unmatched > 0:
        out.append(("unmatched_products", float(unmatched)))
    return out


def run_sales_job(spark: SparkSession, input_dir: str, output_dir: str, salt: str,
                  config: SalesConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole job on the Parquet inputs under ``input_dir``; return the audit row.

    The curated table is first written to a folder of this run, and the KPIs and warnings are taken
    from it. Only then do the outputs replace those of the last run. Any failure before leaves the
    last good outputs as they are, writes a FAILED audit record with the error and re-raises.
    """
    out = output_dir.rstrip("/")
    staged = f"{out}/_run-{uuid.uuid4().hex}"
    try:
        inputs = load_sales_inputs(spark, input_dir)
        checked = validate_sales_inputs(spark, inputs, config, null_counts=True)
        stats = checked["feeds"]
        plan = build_sales_plan(inputs.feeds, inputs.products, salt, config=config,
                                products_rows=checked["products"],
                                median_groups=checked["category_groups"])

        kept = Observation("kept")
        # The observation counts the rows while the table is being written.
        plan.curated.observe(kept, F.count(F.lit(1)).alias("rows")).write.parquet(staged, compression="zstd")
        curated = spark.read.parquet(staged)
        kpis = kpi_summary(curated, config, unique_ids=True)
        for warning, value in run_warnings(curated, stats, plan.union.columns, config):
            log.warning("data quality warning %s: %s", warning, value)

        curated.write.mode("overwrite").parquet(f"{out}/curated_sales", compression="zstd")
        write_csv(curated, f"{out}/retail_sales_cleaned")
        write_kpi_json(kpis, f"{out}/kpis_summary")
        rows_exported = kept.get["rows"]
        audit = audit_frame(spark, "SUCCESS", loaded=sum(s["rows"] for s in stats.values()),
                            cleaned=rows_exported, exported=rows_exported)
        write_audit_json(audit, f"{out}/audit_log")
        return audit
    except Exception as exc:
        audit = audit_frame(spark, "FAILED", error=str(exc))
        write_audit_json(audit, f"{out}/audit_log")
        log.error("sales job failed: %s", exc)
        raise
    finally:
        remove_folder(spark, staged)
