"""Demand forecasts and spend categories do at least as well as plain rules on data they did not see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from opsledger.operators import categories, forecast
from opsledger.plans import sales, spend

MONDAY = dt.date(2025, 3, 3)


def test_forecast_rows_and_means(spark):
    lines = spark.createDataFrame(
        [(1, sku, MONDAY + dt.timedelta(days=7 * w), None, q) for sku, w, q in
         [("A", w, 6) for w in range(30)] + [("NEW", 28, 4), ("NEW", 29, 8), (" ", 29, 5), ("A", 30, 99)]]
        + [(1, "GONE", MONDAY, dt.datetime(2025, 3, 4), 9)],
        "company_id long, sku string, order_date date, cancelled_at timestamp_ntz, quantity long")
    catalog = spark.createDataFrame([("NEW", 3)], "sku string, lead_time_weeks int")
    found = {}
    for r in forecast.demand_forecast(forecast.weekly_units(lines).persist(), catalog).collect():
        found.setdefault((r.kind, r.sku), []).append(((r.week - MONDAY).days // 7, r.predicted_units, r.actual_units))
    assert {k: sorted(v) for k, v in found.items()} == {
        ("forecast", "A"): [(w, 6.0, None) for w in range(30, 40)], ("forecast", "NEW"): [(w, 6.0, None) for w in range(30, 33)],
        ("backtest", "A"): [(w, 6.0, 6) for w in range(20, 30)]}


def test_forecast_beats_the_mean_of_four_weeks(spark, sf001):
    back = sales.demand_forecast(spark, sf001).where("kind = 'backtest'").persist()
    start = back.agg(F.min("week")).first()[0]
    before = forecast.weekly_units(sales.current_lines(spark, sf001)).where(
        (F.col("week") < F.lit(start)) & (F.col("week") >= F.date_sub(F.lit(start), 28)))
    plain = before.groupBy("company_id", "sku").agg((F.sum("units") / 4).alias("plain"))
    r = back.join(plain, ["company_id", "sku"], "left").agg(
        F.sum(F.abs(F.col("predicted_units") - F.col("actual_units"))).alias("ours"),
        F.sum(F.abs(F.coalesce("plain", F.lit(0)) - F.col("actual_units"))).alias("theirs"), F.min("predicted_units").alias("low")).first()
    assert r.ours <= r.theirs and r.low >= 0


@pytest.fixture
def txns(spark):
    def build(*rows):
        return spark.createDataFrame([(1, source, f"t{i}", MONDAY + dt.timedelta(days=day), text, category)
                                      for i, (source, day, text, category) in enumerate(rows)],
                                     "company_id long, source string, txn_id string, txn_date date, description string, category string")
    return build


def test_categories_fall_back_to_shorter_names(txns):
    t = txns(("card", 0, "Acme Cloud EU 1234", "Software"), ("card", 0, "Acme Cloud EU", "Software"), ("card", 0, "Acme Paper", "Office"),
             ("card", 0, "Bistro", "Meals"), ("card", 1, "Bistro", "Meals"), ("card", 2, "Bistro", "Meals"),
             ("card", 200, "acme  CLOUD eu", "Other"), ("bank", 0, "Acme Cloud US", "Unknown"), ("bank", 0, "acme shop", "x"),
             ("card", 0, None, "Uncategorized"), ("bank", 0, "Nobody", "x"))
    found = {r.txn_id: (r.given_category, r.predicted_category) for r in categories.categorize_spend(t).collect()}
    assert found == {"t6": ("Other", "Software"), "t7": (None, "Software"), "t8": (None, "Software"), "t9": (None, "Meals"),
                     "t10": (None, "Meals")}
    assert categories.categorize_spend(txns(("bank", 0, "x", "y"))).count() == 0
