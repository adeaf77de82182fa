"""Report narration: one prompt per company, period and section; a narrator fills the prose."""

import datetime as dt
from decimal import Decimal

from opsledger.operators import narration


def _tables(spark):
    d = dt.date(2025, 3, 3)
    m = Decimal("1234.5")
    sales = spark.createDataFrame([(1, d, m, m, m, Decimal(0), m, 2, 10, 1, 4)],
                                  "company_id BIGINT, week DATE, gross_core DECIMAL(38,2), gross_all DECIMAL(38,2), "
                                  "net_core DECIMAL(38,2), discounts DECIMAL(38,2), segment_revenue DECIMAL(38,2), "
                                  "segment_units BIGINT, gross_units BIGINT, cancelled_units BIGINT, order_count BIGINT")
    spend = spark.createDataFrame([(1, d, m, 3, m, None, None, None)],
                                  "company_id BIGINT, week DATE, total_spend DECIMAL(38,2), txn_count BIGINT, "
                                  "largest DECIMAL(18,2), prev_week_spend DECIMAL(38,2), change DECIMAL(38,2), "
                                  "pct_change DOUBLE")
    stock = spark.createDataFrame([(1, d, 0, None)], "company_id BIGINT, report_date DATE, critical_count BIGINT, "
                                                     "names STRING")
    close = spark.createDataFrame(
        [(1, dt.date(2025, 2, 28), None, None, None, "none", None, None, None, None, None, None, None, None)],
        "company_id BIGINT, month_end DATE, snapshot_date DATE, stale BOOLEAN, stale_days INT, status STRING, "
        "new_units BIGINT, open_box_units BIGINT, warranty_units BIGINT, sellable_units BIGINT, census_units BIGINT, "
        "cost_value DECIMAL(38,2), retail_value DECIMAL(38,2), office_ok BOOLEAN")
    return sales, spend, stock, close


def test_template_prose_states_the_figures(spark):
    prompts = narration.with_prompts(narration.section_facts(*_tables(spark)))
    rows = {r["section"]: r for r in narration.narrate(prompts).collect()}
    # A month with no snapshot has nothing to narrate.
    assert set(rows) == {"sales", "spend", "stock"}
    assert "$1,234.50" in rows["sales"]["prose"] and "4 orders" in rows["sales"]["prose"]
    assert rows["spend"]["prose"].endswith("largest charge $1,234.50.")
    assert rows["stock"]["narrated_by"] == "template"
    assert rows["stock"]["prompt"].endswith(rows["stock"]["facts"])


def test_narrator_runs_on_every_prompt(spark):
    prompts = narration.with_prompts(narration.section_facts(*_tables(spark)))
    out = narration.narrate(prompts, lambda ps: [f"{len(p)} chars" for p in ps], name="counter").collect()
    assert {r["narrated_by"] for r in out} == {"counter"}
    assert all(r["prose"] == f"{len(r['prompt'])} chars" for r in out)
