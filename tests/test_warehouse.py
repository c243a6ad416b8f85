"""Which sales a data warehouse has seen, on made-up rows."""

from __future__ import annotations

import re

from tallyspark.plans.warehouse import first_arrivals


def test_first_arrivals_are_shuffled_by_transaction_only(spark):
    rows = [(1, 1, 5, 0), (1, 1, 7, 2), (1, 2, 3, 1), (2, 1, 9, 1), (3, 2, 4, -1)]
    union = spark.createDataFrame(rows, "transaction_id long, _src int, row_no long, quantity long")
    found = first_arrivals(union.hint("merge"), union.where("row_no <> 7"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, 1), (2, 1, 9, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin(\(skew=true\))? \[transaction_id#\d+L\], \[_id#\d+L\]", plan)
