"""Spend jobs: each reads card and bank pages from a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.operators import categories
from opsledger.operators import spend as ops
from opsledger.session import landed_by_date, prepare_session, run_dir, stored
from opsledger.sources import spend as src
from opsledger.sources.published import publish
from opsledger.sources.tables import Tables


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    t = Tables(spark, data_dir)
    return src.land_spend_transactions(t.card_pages, t.bank_pages)


def land_spend_transactions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land all transactions by date and the counts of rejected rows under ``path`` (a new folder by default).

    A rerun replaces the dates that it covers and the counts.  Returns the landed transactions.
    """
    path = path or run_dir(spark, "spend")
    publish(spark, {"rejects": transaction_rejects(spark, data_dir)}, f"{path}/rejects")
    return landed_by_date(transactions(spark, data_dir), f"{path}/transactions", "txn_date")


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    t = Tables(spark, data_dir)
    return src.transaction_rejects(t.card_pages, t.bank_pages)


def vendor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vendor_keys(transactions(spark, data_dir))


def weekly_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_spend_summary(transactions(spark, data_dir))


def spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.spend_by_source(transactions(spark, data_dir))


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.spend_by_category(transactions(spark, data_dir), Tables(spark, data_dir).vendor_rules)


def categorize_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely categories for charges without one, learned from categorised card charges."""
    return categories.categorize_spend(stored(transactions(spark, data_dir), "transactions"))


def recurring_subscriptions(spark: SparkSession, data_dir: str, min_hits: int = 2) -> DataFrame:
    return ops.recurring_subscriptions(transactions(spark, data_dir), min_hits=min_hits)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_charges(transactions(spark, data_dir))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges far above what the company usually pays that vendor."""
    return ops.spend_spikes(stored(transactions(spark, data_dir), "spend"))


def large_transactions(spark: SparkSession, data_dir: str, threshold=1000) -> DataFrame:
    return ops.large_transactions(transactions(spark, data_dir), threshold)


def top_vendors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_vendors(transactions(spark, data_dir), k)


def top_transactions(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return ops.top_transactions(transactions(spark, data_dir), k)


def recurring_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recurring_top_vendors(top_vendors(spark, data_dir))


def spend_same_week_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.spend_same_week_last_month(weekly_spend_summary(spark, data_dir))


def spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.spend_trends(weekly_spend_summary(spark, data_dir))


def monthly_spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_spend_trends(transactions(spark, data_dir))


def cash_runway(spark: SparkSession, data_dir: str, weekly: DataFrame | None = None) -> DataFrame:
    """Weeks of cash left; ``weekly`` is the weekly spend summary, if the caller has it already."""
    weekly = weekly if weekly is not None else weekly_spend_summary(spark, data_dir)
    return ops.cash_runway(weekly, Tables(spark, data_dir).bank_pages)


def pack_period_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = transactions(spark, data_dir)
    weekly = ops.weekly_spend_summary(txns)
    return ops.pack_period_snapshot(weekly, ops.top_vendors(txns), ops.spend_by_source(txns),
                                    ops.cash_runway(weekly, Tables(spark, data_dir).bank_pages))
