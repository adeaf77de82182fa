"""Every query that has reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from opsledger.plans import oracle
from opsledger.plans import sales, spend, stock
from tests.oracle import assert_matches

# Query name -> (job, key columns identifying one output row).
JOBS = {
    "land_order_lines": (sales.land_order_lines, ["line_id"]),
    "weekly_sales_summary": (sales.weekly_sales_summary, ["company_id", "week"]),
    "order_rollup": (sales.order_rollup, ["company_id", "order_name"]),
    "monthly_gross_margin": (sales.monthly_gross_margin, ["company_id", "month", "condition", "model"]),
    "bought_together": (sales.bought_together, ["company_id", "sku_a", "sku_b"]),
    "daily_sales": (sales.daily_sales, ["company_id", "day"]),
    "segment_revenue_loaded": (sales.segment_revenue_loaded, ["company_id", "week"]),
    "land_stock_snapshots": (stock.land_stock_snapshots, ["file_id", "row_no"]),
    "warehouse_breakdown": (stock.warehouse_breakdown, ["company_id", "report_date", "condition", "model"]),
    "land_office_sheets": (stock.land_office_sheets, ["sheet_id", "category"]),
    "sheet_repair_queue": (stock.sheet_repair_queue, ["sheet_id", "issue"]),
    "month_close_trigger": (stock.month_close_trigger, ["company_id", "month"]),
    "pick_close_snapshot": (stock.pick_close_snapshot, ["company_id", "month_end"]),
    "land_stock_flows": (stock.land_stock_flows, ["file_id", "row_no"]),
    "flow_coverage": (stock.flow_coverage, ["company_id", "month"]),
    "inventory_health": (stock.inventory_health, ["company_id", "report_date", "sku"]),
    "weekly_spend_summary": (spend.weekly_spend_summary, ["company_id", "week"]),
}


@pytest.mark.parametrize("name", sorted(oracle.names()))
def test_matches_sql(spark, sf001, name):
    job, keys = JOBS[name]
    assert_matches(job(spark, sf001), sf001, oracle.sql(name), keys, tol=1e-9)


@pytest.mark.parametrize("name", sorted(oracle.names()))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, keys = JOBS[name]
    assert_matches(job(spark, odd_dir), odd_dir, oracle.sql(name), keys, tol=1e-9)
