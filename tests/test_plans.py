"""Physical plan checks: no Python in the sales plan, no cartesian joins, partitioned windows,
keep-first with a partial top-1 before its shuffle, and column pruning at the scan."""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import reports as R


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_curated_plan_shape(spark, base):
    text = plan_text(R.curated_sales_report(spark, base))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text


def test_narrow_report_prunes_columns(spark, base):
    text = plan_text(R.revenue_by_city(spark, base))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "email" not in line and "customer_name" not in line and "phone" not in line


def test_kpi_summary_is_one_pass(spark, base):
    from tallyspark.operators.kpis import kpi_summary
    curated = R.curated_sales_report(spark, base)
    lazy = plan_text(kpi_summary(curated, materialize=False))
    assert "Expand" in lazy
    text = plan_text(kpi_summary(curated))
    assert "Expand" not in text and "ExistingRDD" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_parallelism_guard_spreads_only_small_inputs(spark):
    from tallyspark.operators.common import ensure_parallelism
    one = spark.range(100).coalesce(1)
    spread = ensure_parallelism(one, 6)
    assert spread.rdd.getNumPartitions() == 6 and spread.count() == 100
    many = spark.range(100).repartition(8)
    assert ensure_parallelism(many, 6) is many


def test_masks_are_shuffled_as_bytes_and_come_back(spark):
    from tallyspark.functions.hashing import NULL_MASK
    from tallyspark.operators.cleaning import mask_pii, pack_masks, unpack_masks
    people = spark.createDataFrame([("Made Up", None), (None, "made@up.example.com")], "customer_name string, email string")
    masked = mask_pii(people, "salt", ["customer_name", "email"])
    packed = pack_masks(masked)
    assert {kind for _, kind in packed.dtypes} == {"binary"}
    assert len(packed.first()["customer_name_masked"]) == 8
    assert unpack_masks(packed).collect() == masked.collect() and masked.first()["email_masked"] == NULL_MASK
