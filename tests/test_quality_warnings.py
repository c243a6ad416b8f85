"""Data-quality warnings: their rows, and that the reports log them."""

from __future__ import annotations

import os

from tallyspark.operators.quality import quality_warnings
from tallyspark.plans import reports


def _warnings(spark, pct, flag, unmatched):
    gate = spark.createDataFrame([(pct, flag)], "null_pct double, warning boolean")
    keys = spark.createDataFrame([(unmatched,)], "unmatched_rows long")
    return {tuple(r) for r in quality_warnings(gate, keys).collect()}


def test_one_row_per_warning(spark):
    assert _warnings(spark, 30.5, True, 7) == {("null_ratio", 30.5), ("unmatched_products", 7.0)}
    assert _warnings(spark, 25.0, False, 7) == {("unmatched_products", 7.0)}
    assert _warnings(spark, 25.0, False, 0) == set()


def test_reports_log_what_they_flag(spark, data_dir, caplog):
    folder = os.path.join(data_dir, "sf0.001")
    flagged = reports.null_ratio_gate_report(spark, folder).where("warning").count()
    assert len(caplog.records) == flagged
    caplog.clear()
    (counts,) = reports.unmatched_keys_report(spark, folder).collect()
    assert counts.unmatched_rows > 0 and [str(counts.unmatched_rows) in r.getMessage() for r in caplog.records] == [True]
    caplog.clear()
    rows = reports.quality_warnings_report(spark, folder).collect()
    assert rows and len(caplog.records) == len(rows)
