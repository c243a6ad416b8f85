"""The batch job, its outputs and audit, failure handling, and sink round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.config import KPI_NAMES
from tallyspark.plans.job import run_sales_job
from tallyspark.plans.reports import curated_sales_report, kpi_summary_report
from tallyspark.plans.validation import SalesValidationError
from tallyspark.sources.sinks import (read_audit_json, read_csv, read_kpi_json, write_csv, write_kpi_json)
from tallyspark.sources.tables import table_path
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _json_lines(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        return [json.loads(line) for line in fh if line.strip()]


def test_job_writes_outputs_and_audit(spark, small, tmp_dir):
    audit = run_sales_job(spark, small, tmp_dir, "test-salt").first()
    assert audit.pipeline_status == "SUCCESS" and audit.error is None
    assert audit.rows_cleaned == audit.rows_exported
    curated = spark.read.parquet(f"{tmp_dir}/curated_sales")
    assert curated.count() == audit.rows_exported
    doc = _json_lines(f"{tmp_dir}/audit_log")[0]
    assert set(doc) == {"rows_loaded", "rows_cleaned", "rows_exported", "run_timestamp", "pipeline_status"}
    kpi_doc = _json_lines(f"{tmp_dir}/kpis_summary")[0]
    assert list(kpi_doc) == list(KPI_NAMES)
    assert isinstance(kpi_doc["Total Transactions"], int)
    ranks = list(kpi_doc["Top Products by Revenue"].values())
    assert ranks == sorted(ranks, reverse=True) and len(ranks) <= 10
    # A rerun replaces the outputs.
    again = run_sales_job(spark, small, tmp_dir, "test-salt").first()
    assert again.rows_exported == audit.rows_exported
    assert spark.read.parquet(f"{tmp_dir}/curated_sales").count() == audit.rows_exported


def _copy_inputs(spark, src, dst, products=None, feed1=None):
    for name in ("retail_data1", "retail_data2", "product_details"):
        df = spark.read.parquet(table_path(src, name))
        if name == "product_details" and products is not None:
            df = products(df)
        if name == "retail_data1" and feed1 is not None:
            df = feed1(df)
        df.write.mode("overwrite").parquet(table_path(dst, name))


@pytest.mark.parametrize("case,message", [
    ("duplicate_product", "Duplicate product_id values found in product dimension"),
    ("missing_column", "Schema validation failed"),
    ("null_id", "Missing transaction IDs detected"),
])
def test_failed_run_writes_failed_audit_only(spark, small, tmp_dir, case, message):
    inputs, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    if case == "duplicate_product":
        _copy_inputs(spark, small, inputs, products=lambda d: d.unionByName(d.limit(1)))
    elif case == "missing_column":
        _copy_inputs(spark, small, inputs, feed1=lambda d: d.drop("email"))
    else:
        _copy_inputs(spark, small, inputs, feed1=lambda d: d.withColumn(
            "transaction_id", F.when(F.col("row_no") == 5, None).otherwise(F.col("transaction_id"))))
    with pytest.raises(SalesValidationError, match=message):
        run_sales_job(spark, inputs, out, "test-salt")
    audit = read_audit_json(spark, f"{out}/audit_log").first()
    assert audit.pipeline_status == "FAILED" and audit.error == message and audit.rows_loaded is None
    doc = _json_lines(f"{out}/audit_log")[0]
    assert set(doc) == {"pipeline_status", "error", "run_timestamp"}
    assert not os.path.exists(f"{out}/curated_sales")


def test_failed_rerun_leaves_the_last_good_outputs(spark, small, tmp_dir, monkeypatch):
    run_sales_job(spark, small, tmp_dir, "test-salt")
    files = lambda: {name: sorted(os.listdir(f"{tmp_dir}/{name}")) for name in os.listdir(tmp_dir) if name != "audit_log"}
    before = files()
    assert set(before) == {"curated_sales", "retail_sales_cleaned", "kpis_summary"}

    def broken(*args, **options):
        raise RuntimeError("lost while computing KPIs")

    monkeypatch.setattr("tallyspark.plans.job.kpi_summary", broken)
    with pytest.raises(RuntimeError):
        run_sales_job(spark, small, tmp_dir, "test-salt")
    assert files() == before
    assert read_audit_json(spark, f"{tmp_dir}/audit_log").first().pipeline_status == "FAILED"


def test_csv_round_trip_keeps_text_exactly(spark, tmp_dir):
    from tallyspark.schemas import CURATED_SCHEMA
    # Made-up text with commas, quotes, line breaks and outer spaces, for the test only.
    names = ['a, b', 'say "hi"', "two\nlines", "  padded  ", "", None]
    rows = [tuple([i] + [None] * (len(CURATED_SCHEMA.fields) - 1)) for i in range(len(names))]
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    df = df.withColumn("product_name_trans", F.element_at(F.array(*[F.lit(n) for n in names]),
                                                          (F.col("transaction_id") + 1).cast("int")))
    write_csv(df, f"{tmp_dir}/csv")
    assert_same_rows(read_csv(spark, f"{tmp_dir}/csv").collect(), df.collect())
    header = open([os.path.join(f"{tmp_dir}/csv", f) for f in sorted(os.listdir(f"{tmp_dir}/csv"))
                   if f.endswith(".csv")][0]).readline().strip()
    assert header.split(",") == [f.name for f in CURATED_SCHEMA.fields]


def test_curated_csv_and_kpi_json_round_trips(spark, small, tmp_dir):
    curated = curated_sales_report(spark, small)
    write_csv(curated, f"{tmp_dir}/csv")
    assert_same_rows(read_csv(spark, f"{tmp_dir}/csv").collect(), curated.collect())
    kpis = kpi_summary_report(spark, small)
    write_kpi_json(kpis, f"{tmp_dir}/kpis")
    assert_same_rows(read_kpi_json(spark, f"{tmp_dir}/kpis").collect(), kpis.collect())
