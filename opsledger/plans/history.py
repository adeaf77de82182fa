"""The weekly history that later reports compare with: sales, spend and stock results per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.columns import week_start
from opsledger.operators import inventory, sales, spend
from opsledger.plans import sales as sales_jobs
from opsledger.plans import spend as spend_jobs
from opsledger.plans.stock import StockInputs
from opsledger.session import run_dir, stored
from opsledger.sources.history import read_period_snapshots, write_period_snapshot

SCHEMA = ("company_id BIGINT, section STRING, week DATE, metric STRING, item STRING, value DOUBLE, "
          "saved_at TIMESTAMP_NTZ")
KEYS = ("company_id", "section")


def _measures(df: DataFrame, metrics: dict[str, str], item: str | None = None) -> DataFrame:
    """One row per metric (name to column) with a value."""
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value"))
                      for name, column in metrics.items()])
    rows = df.select("company_id", "week", (F.col(item) if item else F.lit("")).alias("item"), F.inline(pairs))
    return rows.where("value is not null").select("company_id", "week", "metric", "item", "value")


def sales_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measures(sales_jobs.weekly_sales_summary(spark, data_dir), {c: c for c in sales.WEEKLY_SALES_COLUMNS[2:]})


def spend_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per week, source and vendor, and the cash left.

    All read one stored copy of the transactions, so the pages' items are shuffled only once.
    """
    txns = stored(spend_jobs.transactions(spark, data_dir), "transactions")
    weekly = stored(spend.weekly_spend_summary(txns), "weekly-spend")
    totals = _measures(weekly, {c: c for c in ("total_spend", "prev_week_spend", "txn_count")})
    runway = _measures(spend_jobs.cash_runway(spark, data_dir, weekly),
                       {c: c for c in ("cash_balance", "weekly_burn", "weeks_remaining")})
    sources = spend.spend_by_source(txns)
    by_source = _measures(sources, {"by_source": "total"}, "source")
    vendors = _measures(spend.top_vendors(txns).where("saved"), {"top_vendors": "total"}, "description")
    return totals.unionByName(runway).unionByName(by_source).unionByName(vendors)


def stock_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and burn per SKU from the latest report of each week; a report covers the week before its own."""
    inputs = StockInputs(spark, data_dir)
    items = inventory.active_items(inputs.health_seq(), inputs.catalog)
    items = items.withColumn("week", F.date_sub(week_start("report_date"), 7))
    latest = items.groupBy("company_id", "week").agg(F.max("report_date").alias("report_date"))
    kept = items.join(latest, ["company_id", "week", "report_date"], "left_semi")
    return _measures(kept.withColumn("burn_rate", F.bround("burn", 1)), {"stock": "stock", "burn_rate": "burn_rate"}, "sku")


SECTIONS = {"sales": sales_section, "spend": spend_section, "inventory": stock_section}


def save_sections(spark: SparkSession, data_dir: str, path: str, dry_run: bool = False) -> None:
    """Store all sections under ``path``; a company's section and week replace only themselves.

    A section without data leaves the others and its own earlier weeks stored, and a dry run stores nothing.
    """
    if dry_run:
        return
    for section, rows in SECTIONS.items():
        write_period_snapshot(rows(spark, data_dir).withColumn("section", F.lit(section)), path, "week")


def read_sections(spark: SparkSession, path: str) -> DataFrame:
    return (read_period_snapshots(spark, path, SCHEMA, "week", by=KEYS)
            .select("company_id", "section", "week", "metric", "item", "value"))


def save_weekly_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save every week's results to the history at ``path`` (a new one by default) and return what it holds."""
    path = path or run_dir(spark, "weekly-history")
    save_sections(spark, data_dir, path)
    return read_sections(spark, path)
