"""Exact medians against the standard library."""

from __future__ import annotations

import random
import statistics

from tallyspark.operators.medians import exact_medians


def test_medians_are_exact_for_groups_of_all_sizes(spark):
    rng = random.Random(1)
    groups = {}
    for number, size in enumerate([1, 2, 3, 4, 51, 100, 3000, 40_001]):
        groups[number or None] = [rng.choice([float(rng.randrange(5)), rng.uniform(-size, size)]) for _ in range(size)]
    rows = [(key, value) for key, values in groups.items() for value in values] + [(99, None), (1, None)]
    found = exact_medians(spark.createDataFrame(rows, "label int, price double"), ["label"], "price").collect()
    assert {r.label: r._median for r in found} == {key: statistics.median(values) for key, values in groups.items()}


def test_median_of_everything_and_of_nothing(spark):
    rows = spark.createDataFrame([(5.0,), (None,), (1.0,), (2.0,), (2.5,)], "price double")
    assert [tuple(r) for r in exact_medians(rows, [], "price").collect()] == [(2.25,)]
    assert exact_medians(rows.where("price IS NULL"), [], "price").collect() == []
