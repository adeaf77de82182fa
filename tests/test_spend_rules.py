"""Spend rules on small hand-made transactions."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from opsledger.operators import spend
from opsledger.sources.spend import land_spend_transactions, transaction_rejects
from opsledger.sources.tables import SCHEMAS

MONDAY = dt.date(2025, 3, 3)


@pytest.fixture
def txns(spark):
    """Builds one company's transactions from (day, description, amount[, source[, category]])."""

    def build(*rows):
        full = [(1, r[3] if len(r) > 3 else "card", f"t{i}", MONDAY + dt.timedelta(days=r[0]), r[1], Decimal(str(r[2])),
                 r[4] if len(r) > 4 else "Other") for i, r in enumerate(rows)]
        return spark.createDataFrame(full, "company_id long, source string, txn_id string, txn_date date, description string,"
                                           " amount decimal(18,2), category string")

    return build


def test_vendor_keys(txns):
    texts = ["AWS *A1B2C3", "Google Ads 884412", "  stripe   payments inc extra", "Shop #12345", "Shop 12", None, " café noir "]
    found = [r.vendor_key for r in spend.vendor_keys(txns(*[(0, t, 1) for t in texts])).orderBy("txn_id").collect()]
    assert found == ["AWS", "GOOGLE ADS", "STRIPE PAYMENTS INC", "SHOP", "SHOP 12", "", "CAFÉ NOIR"]


def test_categories_take_the_first_rule(spark, txns):
    rules = spark.createDataFrame([(1, "AWS", "Cloud", 2), (2, "AWS EU", "Europe", 1), (3, "EU", "Later", 1)],
                                  "rule_id long, pattern string, category string, priority int")
    found = [(r["rank"], r.category, r.total, r.txn_count, r.share) for r in spend.spend_by_category(
        txns((0, "aws eu", 60), (1, "aws us", 20), (2, "desk", 20)), rules).orderBy("rank").collect()]
    assert found == [(0, "TOTAL", 100, 3, 100.0), (1, "Europe", 60, 1, 60.0), (2, "Cloud", 20, 1, 20.0), (3, "Other", 20, 1, 20.0)]


def test_subscriptions_need_steady_amounts(txns):
    found = spend.recurring_subscriptions(txns(
        (0, "netflix.com", 10), (30, "Netflix.com *X1", 11), (60, "NETFLIX.COM", 12), (0, "gym", 10), (7, "gym", 14),
        (0, "once", 5), (0, "news", 4), (50, "news", 4), (0, None, 3), (7, None, 3))).orderBy("rank").collect()
    assert [(r.vendor, r.occurrences, r.median_amount, r.mean_gap_days, r.cadence, r.total) for r in found] == [
        ("Netflix.Com", 3, 11.0, 30.0, "monthly", 33), ("News", 2, 4.0, 50.0, "irregular", 8)]


def test_duplicates_and_large_charges(txns):
    t = txns((0, "desk", 1000), (2, "DESK", 1000, "bank"), (7, "desk", 1000), (1, "chair", "1000.01"))
    found = spend.duplicate_charges(t).collect()
    assert [(r.week, r.vendor_key, r.occurrences, r.sources) for r in found] == [(MONDAY, "DESK", 2, ["bank", "card"])]
    assert [r.description for r in spend.large_transactions(t).collect()] == ["chair"]


def test_top_vendors_and_those_that_return(txns):
    weeks = [(7 * w, name, amount) for w in range(4) for name, amount in (("a", 9), ("b", 9), ("c", 1)) if (w, name) != (1, "b")]
    top = spend.top_vendors(txns(*weeks, (0, None, 99)), k=2)
    assert [(r["rank"], r.description) for r in top.where(top.week == MONDAY).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    again = spend.recurring_top_vendors(top).orderBy("week", "rank").collect()
    assert [((r.week - MONDAY).days // 7, r["rank"], r.description, r.appearances) for r in again] == [
        (2, 1, "a", 2), (3, 1, "a", 3), (3, 2, "b", 2)]


def test_weekly_and_monthly_trends(txns):
    t = txns((0, "x", 100), (7, "x", 50), (21, "x", 80), (28, "x", 200))
    weekly = spend.weekly_spend_summary(t)
    found = {(r.week - MONDAY).days // 7: (r.prior_mean, r.vs_mean_pct, r.direction) for r in spend.spend_trends(weekly).collect()}
    assert found[1] == (100.0, -50.0, None) and found[3] == (50.0, pytest.approx(60.0), "decreasing")
    assert found[4][2] == "decreasing" and 0 not in found
    month_ago = spend.spend_same_week_last_month(weekly).collect()
    assert [(r.total_spend, r.baseline, r.change_pct) for r in month_ago] == [(200, 100, 100.0)]
    monthly = spend.monthly_spend_trends(txns((0, "x", 10), (30, "x", 20), (90, "x", 30))).orderBy("month").collect()
    assert [(r.prior_mean, r.vs_mean_pct, r.increasing, r.last_total) for r in monthly] == [
        (None, None, None, None), (10.0, 100.0, None, 10), (15.0, 100.0, True, 20)]


def test_cash_runway_uses_the_latest_known_balance(spark, txns):
    weekly = spend.weekly_spend_summary(txns((0, "x", 100), (7, "x", 300)))
    pages = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 3, 5), 1000.0), (2, 1, dt.datetime(2025, 3, 9), None), (3, 1, dt.datetime(2025, 3, 12), 900.0),
         (4, 1, dt.datetime(2025, 3, 17), 5.0)], "page_id long, company_id long, fetched_at timestamp_ntz, current_balance double")
    found = spend.cash_runway(weekly, pages).orderBy("week").collect()
    assert [(r.cash_balance, r.weekly_burn, r.weeks_remaining) for r in found] == [(1000.0, 100.0, 10.0), (900.0, 200.0, 4.5)]
    assert found[1].runout_date == MONDAY + dt.timedelta(days=14 + 32)


def test_top_transactions_per_week(txns):
    t = txns((1, "late", 1000), (0, "early", 1000), (2, "small", "999.99"), (3, "least", 1), (7, "next", 5))
    found = spend.top_transactions(t, k=3).orderBy("week", "rank").collect()
    assert [(r["rank"], r.description, r.is_large, r.in_log) for r in found] == [
        (1, "early", True, True), (2, "late", True, True), (3, "small", False, True), (1, "next", False, True)]


def test_rejects_are_counted_on_the_latest_copy(spark):
    # Pages made up for this test.
    def card(key, day, cents):
        return (key, day, None, "SHOP", None if cents is None else (cents, "USD"), None)

    def bank(key, day, amount):
        return (key, day, None, "WIRE", None, amount, None)

    good = "2025-03-03"
    cards = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 3, 4), None, [card("a", "bad", 100), card("b", good, None), card("c", "bad", -100), card("d", "2025-02-30", 5)]),
         (2, 1, dt.datetime(2025, 3, 5), None, [card("a", good, 100)])], SCHEMAS["card_pages"])
    banks = spark.createDataFrame(
        [(1, 1, "main", dt.datetime(2025, 3, 4), 1.0, [bank("x", good, None), bank("y", None, -5.0), bank("z", None, 5.0),
                                                       bank("w", "2025-03-03T10:00:00Z", -2.5)])], SCHEMAS["bank_pages"])
    assert {(r.source, r.reason): r.rejected for r in transaction_rejects(cards, banks).collect()} == {
        ("card", "missing_amount"): 1, ("card", "bad_date"): 1, ("bank", "missing_amount"): 1, ("bank", "bad_date"): 1}
    assert sorted((r.txn_id, r.amount, r.category) for r in land_spend_transactions(cards, banks).collect()) == [
        ("a", Decimal("1.00"), "Uncategorized"), ("w", Decimal("2.50"), "Unknown")]


def test_spikes_are_judged_by_earlier_days(txns):
    rows = [(0, "Desk", "33.33"), (1, "DESK ", "33.33"), (2, "desk", "99.99"), (2, "desk", "100"), (2, "desk", "100", "bank"),
            (0, "", 1), (1, "", 1), (2, "", 99), (0, "new", 1), (1, "new", 99)]
    found = spend.spend_spikes(txns(*rows)).collect()
    assert {(r.txn_id, r.source, r.usual_amount, r.earlier_charges, r.week) for r in found} == {
        ("t3", "card", 33.33, 2, MONDAY), ("t4", "bank", 33.33, 2, MONDAY)}
    assert found[0].ratio == pytest.approx(100 / 33.33)


def test_spikes_equal_a_median_per_charge(txns):
    some = random.Random(3)
    rows = [(some.randrange(40), some.choice(["a", "b"]), some.choice([1, 2, 3, 5, 8, 20, 60])) for _ in range(300)]
    expected = {}
    for n, (day, vendor, amount) in enumerate(rows):
        before = [a for d, v, a in rows if v == vendor and d < day]
        if len(before) >= 2 and amount > 3 * statistics.median(before):
            expected[f"t{n}"] = (statistics.median(before), len(before))
    assert expected
    assert {r.txn_id: (r.usual_amount, r.earlier_charges) for r in spend.spend_spikes(txns(*rows)).collect()} == expected
