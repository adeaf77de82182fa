"""Streams: the same result for any cut between batches, for resent files and after a restart."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from opsledger.session import shared_dir
from opsledger.sources import orders as order_src
from opsledger.sources.tables import SCHEMAS, Tables
from opsledger.streaming import  orders, spend


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/stream-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land(df, folder):
    """The next file to arrive."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_order_lines_resume_from_the_checkpoint(spark, odd_dir, folder):
    raw = Tables(spark, odd_dir).order_lines
    assert orders.current_order_lines(spark, f"{folder}/loads").count() == 0
    seen = None
    for part in ("line_id % 3 = 0", "line_id % 3 = 1", "line_id % 3 > 0"):  # the last one repeats rows
        _land(raw.where(part), f"{folder}/landing")
        seen = raw.where(part) if seen is None else seen.unionByName(raw.where(part))
        orders.start_order_lines(spark, f"{folder}/landing", f"{folder}/loads", f"{folder}/checkpoint").awaitTermination()
        assert _rows(orders.current_order_lines(spark, f"{folder}/loads")) == _rows(order_src.land_order_lines(seen))


def test_late_spend_is_counted_apart_and_a_newer_copy_replaces(spark, folder):
    t = dt.datetime

    def item(i, day, cents):  # made-up card charges
        return (i, day, None, "SHOP", (cents, "USD"), ("Retail",))

    pages = [
        (1, 9, t(2025, 3, 1), None, [item("a", "2025-03-01", 1000), item("b", "2025-03-01", 500)]),
        (2, 9, t(2025, 3, 2), None, [item("c", "2025-01-10", 700), item("b", "2025-01-09", 900)]),  # over 30 days behind
        (3, 9, t(2025, 3, 3), None, [item("b", "2025-03-01", 800), item("d", "2025-01-31", 300)]),
        (4, 9, t(2025, 3, 4), None, [item("a", "2025-03-01", -1000), item("e", "2025-03-02", 50)]),  # a became a refund
    ]
    card = spark.createDataFrame(pages, SCHEMAS["card_pages"])
    spark.createDataFrame([], SCHEMAS["bank_pages"]).write.parquet(f"{folder}/bank")
    for part in ("page_id < 3", "page_id >= 3"):
        _land(card.where(part), f"{folder}/card")
        spend.start_weekly_spend(spark, f"{folder}/card", f"{folder}/bank", f"{folder}/items",
                                 f"{folder}/checkpoint").awaitTermination()
    items = spend.spend_items(spark, f"{folder}/items")
    assert _rows(spend.weekly_totals(items)) == [
        (9, dt.date(2025, 1, 27), Decimal("3.00"), 1, Decimal("3.00")),
        (9, dt.date(2025, 2, 24), Decimal("8.50"), 2, Decimal("8.00"))]
    assert _rows(spend.late_dropped(items)) == [(9, "card", 2)]
