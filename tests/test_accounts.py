"""Profit and loss and the readiness of reports on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from opsledger.operators import accounts
from opsledger.plans import spend
from opsledger.sources.spend import spend_landings
from opsledger.sources.tables import SCHEMAS

MONDAY = dt.date(2025, 3, 3)
RUN = dt.datetime(2025, 3, 10, 10)
LATE = RUN + dt.timedelta(seconds=1)


def test_profit_and_loss(spark):
    march, cancelled = dt.date(2025, 3, 9), dt.datetime(2025, 3, 9)
    lines = spark.createDataFrame(
        [(1, "#1", march, None, "A", Decimal(100), 2, Decimal(5), Decimal(10)), (1, "#1", march, None, "B", Decimal(30), 1, None, Decimal(10)),
         (1, "#2", march, None, None, Decimal(7), 1, Decimal(1), None), (1, "#3", march, cancelled, "A", Decimal(100), 9, Decimal(9), Decimal(9))],
        "company_id long, order_name string, order_date date, cancelled_at timestamp_ntz, sku string, price decimal(18,2), quantity long,"
        " discount_amount decimal(18,2), shipping decimal(18,2)")
    catalog = spark.createDataFrame([("A", None, "standard", ["stock_new_core"], None, None, None), ("B", None, "junior", ["stock_open_box"], None, None, None)],
                                    SCHEMAS["product_catalog"])
    values = spark.createDataFrame([("standard", "new", Decimal("40.5"), None)], SCHEMAS["unit_values"])
    charges = spark.createDataFrame([(1, march, "aws eu", Decimal(20), "Other"), (1, march, "desk", Decimal(300), "Other"),
                                     (1, dt.date(2025, 4, 1), "aws", Decimal(3), "Other")],
                                    "company_id long, txn_date date, description string, amount decimal(18,2), category string")
    rules = spark.createDataFrame([(1, "AWS", "Cloud", 1)], SCHEMAS["vendor_rules"])
    found = {(r.month.month, r.item, r.category): r.amount for r in
             accounts.monthly_profit_and_loss(lines, catalog, values, charges, rules).collect()}
    assert found == {
        (3, "revenue", ""): 237, (3, "uncosted_revenue", ""): 37, (3, "production_cost", ""): 81, (3, "discounts", ""): 6,
        (3, "shipping", ""): 10, (3, "gross_profit", ""): 160, (3, "result", ""): -160, (3, "spend", "Cloud"): 20, (3, "spend", "Other"): 300,
        (4, "revenue", ""): 0, (4, "uncosted_revenue", ""): 0, (4, "production_cost", ""): 0, (4, "discounts", ""): 0,
        (4, "shipping", ""): 0, (4, "gross_profit", ""): 0, (4, "result", ""): -3, (4, "spend", "Cloud"): 3}


def test_readiness(spark):
    def day(n):
        return MONDAY + dt.timedelta(days=n)

    orders = spark.createDataFrame([(1, day(0), RUN), (1, day(6), LATE), (1, day(14), RUN)], "company_id long, day date, landed_at timestamp_ntz")
    charges = spark.createDataFrame([(1, "card", day(6), RUN)], "company_id long, source string, txn_date date, landed_at timestamp_ntz")
    flows = spark.createDataFrame([(1, "shipped", day(n), RUN if n else LATE) for n in range(3)],
                                  "company_id long, feed string, report_date date, arrived_at timestamp_ntz")
    # The report of the next Monday shows this week's last day, that of this Monday the week before.
    stock = spark.createDataFrame([(1, day(7), RUN), (1, day(1), LATE), (1, day(0), RUN - dt.timedelta(days=7))],
                                  "company_id long, report_date date, arrived_at timestamp_ntz")
    found = {((r.week - MONDAY).days // 7, r.feed): (r["items"], r.on_time, r.on_time_pct) for r in
             accounts.report_readiness(orders, charges, flows, stock).collect()}
    assert len(found) == 4 * 6
    assert [found[0, feed] for feed in accounts.FEEDS] == [
        (2, 1, 50.0), (1, 1, 100.0), (0, 0, None), (7, 2, 2 / 7 * 100), (7, 0, 0.0), (1, 1, 100.0)]
    assert found[-1, "status"] == (1, 1, 100.0) and found[1, "orders"] == (0, 0, None) and found[1, "status"] == (1, 0, 0.0)


def test_landings_are_the_first_of_several(spark):
    """The newest load or page says what an item is, the first when it was known."""
    early, late = dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 20)
    loads = [(1, 1, "#1", dt.datetime(2025, 3, d), None, "A", None, Decimal(1), 1, None, None, None, at) for d, at in [(3, early), (5, late)]]
    found = accounts.order_landings(spark.createDataFrame(loads, SCHEMAS["order_lines"])).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2025, 3, 5), early)]
    pages = [(n, 1, at, None, [("a", "2025-03-03", None, "desk", (cents, "USD"), None)]) for n, at, cents in [(1, early, 100), (2, late, 200)]]
    found = spend_landings(spark.createDataFrame(pages, SCHEMAS["card_pages"]), None).collect()
    assert [(r.amount, r.landed_at) for r in found] == [(2, early)]
