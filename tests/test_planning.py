"""Orders to place, losses through stockouts and drivers of revenue on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest

from opsledger.operators import sales

MONDAY = dt.date(2025, 3, 3)
LINES = ("company_id long, order_date date, sku string, price decimal(18,2), quantity long, cancelled_at timestamp_ntz")


def day(n):
    return MONDAY + dt.timedelta(days=n)


def reports(spark, rows):
    return spark.createDataFrame([(1, day(d), n, sku, float(qty), po) for n, (d, sku, qty, po) in enumerate(rows)],
                                 "company_id long, report_date date, row_no int, sku string, qty double, open_po double")


def test_revenue_drivers(spark):
    rows = [(0, "A", 10, 4), (7, "A", 12, 5), (0, "gone", 5, 1), (8, "new", 7, 2), (9, None, 1, 1), (9, "", 1, 1), (0, "free", 5, 0),
            (7, "free", 5, 2), (21, "A", 9, 9)]  # a week without orders comes before the last
    lines = spark.createDataFrame([(1, day(d), sku, Decimal(p), q, None) for d, sku, p, q in rows], LINES)
    found = {r.sku: tuple(r)[3:5] + tuple(map(float, r[7:])) for r in sales.revenue_drivers(lines).collect() if r.week == day(7)}
    assert found == {"A": (5, 4, 20.0, 10.0, 10.0), "gone": (0, 1, -5.0, -5.0, 0.0), "new": (2, 0, 14.0, 14.0, 0.0),
                     None: (2, 0, 2.0, 2.0, 0.0), "free": (2, 0, 10.0, 10.0, 0.0)}
    assert {r.week for r in sales.revenue_drivers(lines).collect()} == {day(7)}
