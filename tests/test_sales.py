import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsledger.operators import sales as ops
from opsledger.plans import oracle
from opsledger.plans import sales
from opsledger.sources.orders import land_order_lines, write_order_lines
from tests.oracle import assert_matches

LINE_DDL = (
    "line_id BIGINT, company_id BIGINT, order_name STRING, created_at TIMESTAMP_NTZ, "
    "cancelled_at TIMESTAMP_NTZ, lineitem_sku STRING, lineitem_name STRING, lineitem_price DECIMAL(18,2), "
    "lineitem_quantity BIGINT, discount_amount DECIMAL(18,2), taxes DECIMAL(18,2), shipping DECIMAL(18,2), "
    "loaded_at TIMESTAMP_NTZ"
)
CATALOG_DDL = ("sku STRING, product_name STRING, model STRING, sku_groups ARRAY<STRING>, "
               "is_priority BOOLEAN, is_excluded BOOLEAN, lead_time_weeks INT")


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def catalog(spark):
    rows = [
        ("1", "Core", "standard", ["core_revenue", "core_units", "all_products"], True, False, None),
        ("7", "Segment", "junior", ["core_revenue", "core_units", "all_products", "segment"], False, False, None),
        ("acc", "Accessory", None, ["all_products"], False, False, None),
    ]
    return spark.createDataFrame(rows, CATALOG_DDL)


def test_order_first_totals(spark, catalog):
    # Order 1: core 700 x 1 with discount 20, accessory 50 x 2 with discount 0; tax 60, shipping 10 on both.
    # Order 2 (cancelled): segment 800 x 1, discount 30, tax 70, shipping 0.
    t = _ts("2026-06-02 10:00:00")
    rows = [
        (1, 1, "#1", t, None, "1", "x", Decimal("700"), 1, Decimal("20"), Decimal("60"), Decimal("10"), t),
        (2, 1, "#1", t, None, "acc", "x", Decimal("50"), 2, Decimal("0"), Decimal("60"), Decimal("10"), t),
        (3, 1, "#2", t, t, " 7.0", "x", Decimal("800"), 1, Decimal("30"), Decimal("70"), Decimal("0"), t),
        # an exact copy and an older load of line 3 that must not count
        (3, 1, "#2", t, t, " 7.0", "x", Decimal("800"), 1, Decimal("30"), Decimal("70"), Decimal("0"), t),
        (3, 1, "#2", t, None, "7", "x", Decimal("800"), 1, Decimal("30"), Decimal("70"), Decimal("0"),
         _ts("2026-06-02 09:00:00")),
    ]
    lines = land_order_lines(spark.createDataFrame(rows, LINE_DDL))
    assert lines.count() == 3
    orders = ops.order_rollup_with_day(lines, catalog)
    w = ops.weekly_sales_summary(orders).collect()
    assert len(w) == 1
    r = w[0]
    assert r.week == dt.date(2026, 6, 1)
    assert r.gross_core == Decimal("1640.00")
    assert r.gross_all == Decimal("1740.00")
    assert r.net_core == Decimal("680.00")
    assert r.discounts == Decimal("50.00")
    assert r.order_count == 2 and r.gross_units == 2 and r.cancelled_units == 1
    assert r.segment_revenue == Decimal("800.00")
    seg = ops.segment_revenue_loaded(orders).collect()[0]
    assert seg.segment_revenue_loaded == Decimal("870.00") and seg.segment_orders == 1


def test_all_null_taxes_give_null_gross(spark, catalog):
    t = _ts("2026-06-02 10:00:00")
    rows = [(1, 1, "#1", t, None, "1", "x", Decimal("10"), 1, Decimal("0"), None, Decimal("1"), t)]
    lines = land_order_lines(spark.createDataFrame(rows, LINE_DDL))
    r = ops.weekly_sales_summary(ops.order_rollup_with_day(lines, catalog)).collect()[0]
    assert r.gross_core is None and r.gross_all is None and r.order_count == 1


def test_sku_cleaning(spark):
    t = _ts("2026-06-02 10:00:00")
    skus = ["110.0", "61.1.0", "  A7 ", None, "34-", "007.0"]
    rows = [(i, 1, "#1", t, None, s, "x", Decimal("1"), 1, Decimal("0"), None, Decimal("0"), t)
            for i, s in enumerate(skus)]
    got = dict(land_order_lines(spark.createDataFrame(rows, LINE_DDL)).select("line_id", "sku").collect())
    assert [got[i] for i in range(len(skus))] == ["110", "61.1.0", "A7", None, "34-", "007"]


def test_scorecard_previous_week_only(spark):
    weekly = spark.createDataFrame(
        [(1, dt.date(2026, 6, 1), Decimal("200"), Decimal("200"), Decimal("100"), Decimal("10"), Decimal("50"),
          5, 10, 1, 4),
         (1, dt.date(2026, 6, 8), Decimal("300"), Decimal("300"), Decimal("150"), Decimal("30"), Decimal("60"),
          5, 20, 2, 6),
         (1, dt.date(2026, 6, 22), Decimal("100"), Decimal("100"), Decimal("50"), Decimal("0"), Decimal("0"),
          0, 0, 0, 1)],
        "company_id BIGINT, week DATE, gross_core DECIMAL(38,2), gross_all DECIMAL(38,2), net_core DECIMAL(38,2), "
        "discounts DECIMAL(38,2), segment_revenue DECIMAL(38,2), segment_units BIGINT, gross_units BIGINT, "
        "cancelled_units BIGINT, order_count BIGINT")
    card = {(r.week, r.metric): r for r in ops.weekly_sales_scorecard(weekly).collect()}
    assert len(card) == 48
    r = card[(dt.date(2026, 6, 8), "gross_core")]
    assert r.previous == 200.0 and r.change == 50.0
    r = card[(dt.date(2026, 6, 8), "discount_rate")]
    assert r.change == pytest.approx(round(10.0 - 5.0, 2))
    r = card[(dt.date(2026, 6, 22), "gross_core")]
    assert r.previous is None and r.change is None
    r = card[(dt.date(2026, 6, 22), "revenue_per_unit")]
    assert r.current is None


def test_land_matches_sql(spark, sf001):
    assert_matches(sales.land_order_lines(spark, sf001), sf001, oracle.sql("land_order_lines"), ["line_id"])


def test_daily_reconciles_with_weekly(spark, sf001):
    daily = sales.daily_sales(spark, sf001).groupBy("company_id", "week").agg(F.sum("gross_core").alias("d"))
    weekly = sales.weekly_sales_summary(spark, sf001)
    bad = weekly.join(daily, ["company_id", "week"]).where("gross_core IS NOT NULL AND gross_core != d")
    assert bad.count() == 0


def test_lines_in_range_are_those_of_the_whole_table(spark, odd_dir, tmp_path):
    every = sales.land_order_lines(spark, odd_dir)
    path = str(tmp_path / "landed")
    write_order_lines(every, path)
    start, end = dt.date(2025, 3, 10), dt.date(2025, 4, 6)
    want = sorted(map(str, every.where(every.order_date.between(start, end)).collect()))
    stored = sales.order_lines_in_range(spark, odd_dir, start, end, landed=path)
    assert want and sorted(map(str, sales.order_lines_in_range(spark, odd_dir, start, end).collect())) == want
    assert sorted(map(str, stored.collect())) == want
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
