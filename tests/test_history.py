import datetime as dt
import os

from opsledger.plans.history import  spend_section
from opsledger.sources.tables import SCHEMAS

WEEKS = [dt.date(2025, 1, 6), dt.date(2025, 1, 13)]


def rows(spark, *values):
    return spark.createDataFrame(values, "company_id long, section string, week date, metric string, item string, value double")


def test_spend_results_come_from_one_pass_over_the_pages(spark, tmp_path):
    def item(i, day, cents, vendor):  # made-up card charges
        return (i, day, None, vendor, (cents, "USD"), None)

    fetched = dt.datetime(2025, 1, 14)
    card = [(1, 1, fetched, None, [item("a", "2025-01-06", 1000, "X"), item("a", "2025-01-06", 1000, "X"),
                                   item(None, "2025-01-07", 250, None), item("b", None, 100, "X")]),
            (2, None, fetched, None, [item("a", "2025-01-06", 500, "X")]), (3, 1, fetched, None, [])]
    bank = [(4, 1, "main", dt.datetime(2025, 1, 8), 125.0, [("t", "2025-01-14T09:00", None, "Y", None, -7.5, None)])]
    for name, pages in (("card_pages", card), ("bank_pages", bank)):
        spark.createDataFrame(pages, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = spend_section(spark, str(tmp_path))
    assert not [file for file in found.inputFiles() if "card_pages" in file]
    first, second = WEEKS
    assert {(r.company_id, r.week, r.metric, r.item): r.value for r in found.collect()} == {
        (1, first, "total_spend", ""): 12.5, (1, first, "prev_week_spend", ""): 0.0, (1, first, "txn_count", ""): 2.0,
        (1, second, "total_spend", ""): 7.5, (1, second, "prev_week_spend", ""): 12.5, (1, second, "txn_count", ""): 1.0,
        (1, first, "cash_balance", ""): 125.0, (1, first, "weekly_burn", ""): 12.5, (1, first, "weeks_remaining", ""): 10.0,
        (1, second, "cash_balance", ""): 125.0, (1, second, "weekly_burn", ""): 10.0, (1, second, "weeks_remaining", ""): 12.5,
        (1, first, "by_source", "card"): 12.5, (1, second, "by_source", "bank"): 7.5, (None, first, "by_source", "card"): 5.0,
        (1, first, "top_vendors", "X"): 10.0, (1, second, "top_vendors", "Y"): 7.5, (None, first, "top_vendors", "X"): 5.0,
        # Weeks without a company have no totals of their own.
        (None, first, "total_spend", ""): 0.0, (None, first, "prev_week_spend", ""): 0.0, (None, first, "txn_count", ""): 0.0}
