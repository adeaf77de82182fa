"""Stock rules on small hand-made reports."""

import datetime as dt
from decimal import Decimal

import pytest

from opsledger.operators import close, inventory
from opsledger.sources.stock import report_file_log

MONDAY = dt.date(2025, 3, 3)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(
        [("A", "Chair", "standard", ["stock_new_core"], True, False, 2), ("B", "Desk", None, ["stock_open_box"], False, False, None),
         ("X", "Part", None, None, False, True, None)],
        "sku string, product_name string, model string, sku_groups array<string>, is_priority boolean, is_excluded boolean,"
        " lead_time_weeks int")


def snapshots(spark, stock):
    """Weekly reports of one company from lists of quantities per SKU; None leaves the SKU out."""
    rows = [(1, MONDAY + dt.timedelta(days=7 * i), row, sku, float(qty), None)
            for row, (sku, quantities) in enumerate(stock.items()) for i, qty in enumerate(quantities) if qty is not None]
    return spark.createDataFrame(rows, "company_id long, report_date date, row_no int, sku string, qty double, description string")


def by_report(df, *columns):
    return sorted(((r.report_date - MONDAY).days // 7 + 1, *(r[c] for c in columns)) for r in df.collect())


def test_stock_drops_compare_with_the_first_report_until_the_sixth(spark, catalog):
    s = snapshots(spark, {"A": [100, 59, 60, 10, 10, 10, 10], "X": [100, 1, 1, 1, 1, 1, 1], "N": [None, 100, 50, 50, 50, 50, 50]})
    found = by_report(inventory.stock_drop_alerts(s, catalog), "sku", "old_stock", "stock")
    assert found == [(2, "A", 100, 59), (4, "A", 100, 10), (5, "A", 100, 10), (6, "A", 59, 10), (6, "N", 100, 50),
                     (7, "A", 60, 10)]


def test_health_rules(spark, catalog):
    s = snapshots(spark, {"A": [100, 90, 70], "B": [10, 10, 0]})
    found = {((r.report_date - MONDAY).days // 7 + 1, r.sku): r for r in inventory.inventory_health(s, catalog).collect()}
    assert set(found) == {(n, sku) for n in (2, 3) for sku in "ABX"}
    a = found[3, "A"]
    assert (a.burn, round(a.runway_weeks, 3), a.reorder_flag, a.velocity_pct) == (15.0, 4.667, "SOON", 50)
    assert a.stockout_date == a.report_date + dt.timedelta(days=33)
    assert (found[3, "B"].reorder_flag, found[3, "B"].stockout_date, found[3, "X"].stock) == ("OK", None, 0.0)


def test_health_with_a_large_catalog(spark, catalog):
    extra = spark.range(12_000).selectExpr("concat('S', id) AS sku", "'x' AS product_name", "CAST(NULL AS string) AS model",
                                           "CAST(NULL AS array<string>) AS sku_groups", "false AS is_priority",
                                           "false AS is_excluded", "CAST(NULL AS int) AS lead_time_weeks")
    s = snapshots(spark, {"A": [100, 90], "B": [10, 10]})
    assert inventory.inventory_health(s, catalog.unionByName(extra)).count() == 12_003


def test_warranty_stock_counts_but_has_no_value(spark):
    combined = spark.createDataFrame(
        [(1, MONDAY, "new", "standard", 2, 1), (1, MONDAY, "warranty", "standard", 0, 5), (1, MONDAY, "new", "odd", 1, 0)],
        "company_id long, report_date date, condition string, model string, warehouse long, office long")
    values = spark.createDataFrame([("standard", "new", Decimal(10), Decimal(30)), ("standard", "warranty", Decimal(7), Decimal(7))],
                                   "model string, condition string, unit_cost decimal(18,2), unit_retail decimal(18,2)")
    found = {(r.location, r.model, r.measure): (r.units, r.cost_value) for r in
             close.inventory_valuation(combined, values).collect()}
    assert found["all", "standard", "sellable"] == (3, 30) and found["all", "standard", "census"] == (8, 30)
    assert found["office", "standard", "warranty"] == (5, 0)
    assert found["all", "all", "sellable"] == (4, None) and found["all", "odd", "new"] == (1, None)


def test_file_log_names_the_first_reason(spark):
    day = "Items Shipped Today-2025-03-03.csv"
    status = "Items Status-2025-03-03_0900.csv"
    rows = [(1, "shipped", day, "s", 9, ["Item #", "Shipped QTY"]), (2, "shipped", day, "s", 8, ["Item #", "Shipped QTY"]),
            (3, "shipped", day, "s", 7, ["Item #", "Units"]), (4, "shipped", day, "s", 6, None),
            (5, "shipped", day, "s", 5, ["Item #", "Shipped QTY"]), (6, "status", status, "Items Status", 5, ["SKU", "Qty"]),
            (7, "status", status, "Items Status", 6, ["SKU", "Qty"]), (8, "status", status, "Invoice", 7, ["SKU", "Qty"]),
            (9, "status", status, "Items Status", 8, ["SKU", "Qty"]), (10, "returns", day, "s", 1, ["Item #"])]
    files = spark.createDataFrame([(i, 1, feed, name, subject, "x", dt.datetime(2025, 3, 4, hour), header)
                                   for i, feed, name, subject, hour, header in rows],
                                  "file_id long, company_id long, feed string, file_name string, subject string, sender string,"
                                  " arrived_at timestamp_ntz, header array<string>")
    cells = [(i, 1, ["A", "1"]) for i in (1, 2, 3, 6, 7, 8)] + [(9, 1, [" ", "1"])]
    found = {r.file_id: r.outcome for r in report_file_log(
        files, spark.createDataFrame(cells, "file_id long, row_no int, cells array<string>")).collect()}
    assert found == {1: "superseded", 2: "used", 3: "missing_columns", 4: "unreadable", 5: "empty", 6: "superseded", 7: "used",
                     8: "ignored", 9: "empty", 10: "ignored"}


def test_backlog_runs_over_weeks(spark):
    lines = spark.createDataFrame(
        [(1, "A", MONDAY, None, 5), (1, "A", MONDAY, dt.datetime(2025, 3, 4), 9), (1, " ", MONDAY, None, 1),
         (1, "A", MONDAY + dt.timedelta(days=8), None, 1)],
        "company_id long, sku string, order_date date, cancelled_at timestamp_ntz, quantity long")
    flows = spark.createDataFrame([(1, "shipped", MONDAY + dt.timedelta(days=d), "A", float(q)) for d, q in ((1, 2), (14, 3))]
                                  + [(1, "received", MONDAY, "A", 50.0)],
                                  "company_id long, feed string, report_date date, sku string, qty double")
    manifest = flows.selectExpr("company_id", "feed", "report_date", "true AS accepted")
    found = [((r.week - MONDAY).days, r.ordered, r.shipped, r.backlog, r.shipped_days)
             for r in close.unshipped_orders(lines, flows, manifest).orderBy("week").collect()]
    assert found == [(0, 5, 2.0, 3.0, 1), (7, 1, 0.0, 4.0, 0), (14, 0, 3.0, 1.0, 1)]


def test_burn_trends_and_monthly_changes(spark, catalog):
    rows = [("A", n, burn) for n, burn in ((2, 10.0), (3, 10.0), (4, 10.0), (5, 20.0))] + [("B", 2, 10.0), ("B", 4, 5.0)]
    health = spark.createDataFrame([(1, MONDAY + dt.timedelta(days=7 * (n - 1)), n, sku, burn) for sku, n, burn in rows],
                                   "company_id long, report_date date, seq int, sku string, burn double")
    assert by_report(inventory.burn_trends(health), "sku", "prior_mean", "change_pct", "trend") == [
        (4, "B", 10.0, -50.0, "decelerating"), (5, "A", 10.0, 100.0, "accelerating")]
    s = snapshots(spark, {"A": [100, 95, 95, 95, 90, 80, 90, 80], "B": [50, 45, 45, 45, 40, 40, 40, 40], "X": [9, 8, 7, 6, 5, 1, 1, 1]})
    found = inventory.monthly_burn_changes(s, catalog).collect()  # five reports in March, three in April
    assert [(r.month, r["rank"], r.sku, r.prev_burn, r.monthly_burn, r.direction) for r in found] == [
        (dt.date(2025, 4, 1), 1, "A", 10.0, 20.0, "up")]


def march(day):
    return dt.date(2025, 3, day)


TOTALS = "company_id long, report_date date, model string, shipped long, received long"
COVERED = "company_id long, report_date date, shipped_cov boolean, received_cov boolean"
UNITS = "company_id long, report_date date, condition string, model string, units long"


def test_walk_back_needs_plausible_and_complete_flows(spark):
    # Companies: 1 complete, 2 counted on the first day, 3 lacks a day, 4 would fall below 0, 5 has only an old report.
    dates = {1: march(3), 2: march(1), 3: march(3), 4: march(3), 5: dt.date(2025, 2, 20)}
    picks = spark.createDataFrame([(c, dt.date(2025, 2, 28), d, c == 5) for c, d in dates.items()],
                                  "company_id long, month_end date, snapshot_date date, stale boolean")
    units = spark.createDataFrame([(c, d, "new", "m", 100) for c, d in dates.items()], UNITS)
    totals = spark.createDataFrame([(c, march(1), "m", 5, 0) for c in dates] + [(c, march(2), "m", 3, 1) for c in (1, 2, 5)]
                                   + [(4, march(2), "m", 0, 150)], TOTALS)
    covered = spark.createDataFrame([(c, march(1), True, True) for c in dates]
                                    + [(c, march(2), True, c != 3) for c in dates], COVERED)
    found = {r.company_id: (r.status, r.units) for r in close.walk_back_to_close(picks, units, totals, covered).collect()}
    assert found == {1: ("adjusted", 107), 2: ("exact", 100), 3: ("incomplete", 100), 4: ("implausible", 100), 5: ("stale", 100)}


def test_ledger_compares_reports_with_the_flows_between(spark):
    units = spark.createDataFrame([(1, march(d), "new", "m", n) for d, n in ((3, 100), (5, 95), (8, 95))]
                                  + [(1, march(5), "open_box", "m", 9)], UNITS)
    totals = spark.createDataFrame([(1, march(3), "m", 4, 0), (1, march(4), "m", 0, 1), (1, march(8), "m", 50, 0)], TOTALS)
    covered = spark.createDataFrame([(1, march(d), True, True) for d in (3, 4, 5, 6)], COVERED)
    found = close.stock_ledger_check(units, totals, covered).orderBy("report_date").collect()
    assert [(r.prev_date.day, r.report_date.day, r.expected, r.reported, r.gap, r.covered) for r in found] == [
        (3, 5, 97, 95, -2, True), (5, 8, 95, 95, 0, False)]


def test_flow_totals_and_weeks_of_cover(spark):
    flows = spark.createDataFrame([(1, "shipped", march(3), "A", 2.6), (1, "shipped", march(3), "A", 1.1), (1, "shipped", march(3), "Z", 9.0)],
                                  "company_id long, feed string, report_date date, sku string, qty double")
    manifest = spark.createDataFrame([(1, march(3), True), (1, march(4), True), (1, march(5), False)],
                                     "company_id long, report_date date, accepted boolean")
    models = spark.createDataFrame([("A", "m")], "sku string, model string")
    found = close.flow_totals(flows, manifest, models).orderBy("report_date").collect()
    assert [(r.report_date.day, r.shipped, r.received) for r in found] == [(3, 3, 0), (4, 0, 0)]
    value = spark.createDataFrame([(1, march(31), "all", "all", "sellable", 430)],
                                  "company_id long, report_date date, location string, model string, measure string, units long")
    totals = spark.createDataFrame([(1, march(1), "m", 60, 1), (1, march(30), "m", 40, 2), (1, march(31), "m", 7, 7),
                                    (1, dt.date(2025, 2, 28), "m", 7, 7)], TOTALS)
    row = close.weeks_of_cover(value, totals).first()
    assert (row.shipped_30d, row.received_30d, round(row.cover_weeks, 2)) == (100, 3, 18.49)


def test_open_orders_per_model(spark, catalog):
    rows = spark.createDataFrame([(1, MONDAY, "A", 4.0), (1, MONDAY, "A", None), (1, MONDAY, "B", 7.0)],
                                 "company_id long, report_date date, sku string, open_po double")
    reports = spark.createDataFrame([(1, MONDAY), (2, MONDAY)], "company_id long, report_date date")
    assert sorted((r.company_id, r.model, r.open_po) for r in close.open_purchase_orders(rows, reports, catalog).collect()) == [
        (1, "standard", 4.0), (2, "standard", 0.0)]
