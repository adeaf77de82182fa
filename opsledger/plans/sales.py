"""Sales jobs: each reads the landed tables from a data folder and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators import forecast
from opsledger.operators import sales as ops
from opsledger.session import prepare_session, run_dir, stored
from opsledger.sources import orders as src
from opsledger.sources.tables import Tables


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return src.land_order_lines(Tables(spark, data_dir).order_lines)


def _catalog(spark, data_dir):
    return Tables(spark, data_dir).product_catalog


def default_run_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The day after the newest order date: a run that reports the latest complete data."""
    prepare_session(spark)
    latest = src.newest_order_date(Tables(spark, data_dir).order_lines)
    return (latest or dt.date.today()) + dt.timedelta(days=1)


def land_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines: newest load per line_id, typed, SKU cleaned."""
    return current_lines(spark, data_dir)


def order_lines_in_range(spark: SparkSession, data_dir: str, start=None, end=None, landed: str | None = None) -> DataFrame:
    """Current lines created in [start, end]; by default the two report weeks before the run date.

    ``landed`` names a table stored by ``write_order_lines``; only its dates in the range are read then.
    """
    if start is None or end is None:
        run = default_run_date(spark, data_dir)
        monday = run - dt.timedelta(days=run.weekday())
        start = start or monday - dt.timedelta(days=14)
        end = end or monday - dt.timedelta(days=1)
    if landed:
        return src.order_lines_in_range(spark.read.parquet(landed), start, end).select(*src.ORDER_LINE_COLUMNS)
    return src.land_order_lines_in_range(Tables(spark, data_dir).order_lines, start, end)


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_rollup(current_lines(spark, data_dir), _catalog(spark, data_dir))


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's change in revenue per SKU, split into units and prices."""
    return ops.revenue_drivers(current_lines(spark, data_dir))


def _orders(spark, data_dir):
    return ops.order_rollup_with_day(current_lines(spark, data_dir), _catalog(spark, data_dir))


def weekly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_sales_summary(_orders(spark, data_dir))


def weekly_sales_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_sales_scorecard(weekly_sales_summary(spark, data_dir))


def segment_revenue_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.segment_revenue_loaded(_orders(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_sales(_orders(spark, data_dir))


def best_and_worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_and_worst_day(daily_sales(spark, data_dir))


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_trends(weekly_sales_summary(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's sales as first reported on the Monday after, beside what all loads say now."""
    prepare_session(spark)
    t = Tables(spark, data_dir)
    return ops.sales_restatements(t.order_lines, t.product_catalog)


def monthly_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, production cost and margin of what was sold each month."""
    t = Tables(spark, data_dir)
    return ops.monthly_gross_margin(current_lines(spark, data_dir), t.product_catalog, t.unit_values)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than chance."""
    return ops.bought_together(current_lines(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected weekly units per SKU until new stock can arrive, and how the method did in the last ten weeks."""
    units = stored(forecast.weekly_units(current_lines(spark, data_dir)), "weekly-units")
    return forecast.demand_forecast(units, _catalog(spark, data_dir))


def report_periods(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lines = current_lines(spark, data_dir)
    return ops.report_periods(lines, as_of or default_run_date(spark, data_dir))


def format_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly scorecard as export display text."""
    return ops.format_scorecard(weekly_sales_scorecard(spark, data_dir))


def write_weekly_sales_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save one weekly sales snapshot per week; a rerun replaces the companies and weeks it covers."""
    from opsledger.sources.history import write_period_snapshot
    write_period_snapshot(weekly_sales_summary(spark, data_dir), path, "week")


WEEKLY_SALES_SCHEMA = (
    "company_id BIGINT, week DATE, gross_core DECIMAL(38,2), gross_all DECIMAL(38,2), net_core DECIMAL(38,2), "
    "discounts DECIMAL(38,2), segment_revenue DECIMAL(38,2), segment_units BIGINT, gross_units BIGINT, "
    "cancelled_units BIGINT, order_count BIGINT, saved_at TIMESTAMP_NTZ"
)


def load_weekly_sales_history(spark: SparkSession, path: str, exclude_week=None, max_periods: int = 12) -> DataFrame:
    """Saved weekly sales snapshots: per company the newest ``max_periods`` weeks, rank 1 the oldest."""
    from opsledger.sources.history import load_history, read_period_snapshots
    snaps = read_period_snapshots(spark, path, WEEKLY_SALES_SCHEMA, "week")
    h = load_history(snaps, "week", max_periods=max_periods, exclude=exclude_week)
    return h.select("company_id", "week", "rank", *ops.WEEKLY_SALES_COLUMNS[2:])


def upsert_order_lines(spark: SparkSession, data_dir: str, dates_per_job: int | None = None) -> DataFrame:
    """Merge all order-line loads batch by batch into a fresh table, then read the table back."""
    prepare_session(spark)
    base = run_dir(spark, "order_lines_merge")
    src.upsert_order_lines(Tables(spark, data_dir).order_lines, f"{base}/table", f"{base}/state",
                           dates_per_job=dates_per_job)
    return src.read_merged_order_lines(spark, f"{base}/table", f"{base}/state")
