"""The demand model on made-up sales of a few products."""

from __future__ import annotations

import datetime as dt

from tallyspark.operators.demand import forecast_demand, monthly_history, train_demand_model


def forecast(spark, sales):
    rows = [(product, dt.datetime(2024 + m // 12, m % 12 + 1, 5) if m is not None else None, units) for product, m, units in sales]
    history = monthly_history(spark.createDataFrame(rows, "product_id long, transaction_date timestamp_ntz, quantity long"))
    return {r.product_id: r for r in forecast_demand(history, train_demand_model(history)).collect()}


def test_steady_products_are_met_and_new_ones_have_no_prediction(spark):
    sales = [(1, m, 10) for m in range(24)] + [(2, 3, 5), (3, 23, 7), (None, 23, 4), (1, None, 4)]
    found = forecast(spark, sales)
    assert {k: r.actual_units for k, r in found.items()} == {1: 10, 2: 0, 3: 7}
    assert (found[1].predicted_units, found[1].next_units) == (10.0, 10.0)
    assert found[2].predicted_units == 0 and found[3].predicted_units is None and found[3].next_units >= 0
    more = forecast(spark, [(p, m, 90 if m == 23 else units) for p, m, units in sales])
    assert {k: r.predicted_units for k, r in more.items()} == {k: r.predicted_units for k, r in found.items()}


def test_no_dated_sales(spark):
    assert forecast(spark, [(1, None, 4)]) == {}
