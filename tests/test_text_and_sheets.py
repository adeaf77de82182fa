"""Text cleaning, severity and office-sheet rules on small hand-made rows."""

import datetime as dt
from opsledger.operators import inventory, sales, sheets


def test_scorecard_text_becomes_numbers(spark):
    rows = spark.createDataFrame([("r", 1, "Total Orders", "x"), ("r", 2, "", "")],
                                 "report_id string, row_no int, metric string, current_text string")
    assert sales.parse_scorecard_metrics(rows).count() == 0
    named = {"Orders": "order_count", "Gross": "gross_core"}
    rows = spark.createDataFrame([("r", 1, "Orders", "12"), ("r", 2, "Orders", " 1,234 "), ("r", 3, "Gross", "$5,000.50"),
                                  ("r", 4, "Other", "7")], rows.schema)
    found = {tuple(r)[1]: tuple(r)[2] for r in sales.parse_scorecard_metrics(rows, named).collect()}
    assert {k: float(v) for k, v in found.items()} == {"order_count": 1234.0, "gross_core": 5000.5}


def test_sheet_sections_and_grades(spark):
    cells = [["x", "1"], [" ACCESSORIES "], ["Cushion", "1,200"], ["", "9"], ["Cushion", "(5)"], ["Test units", "3"], ["Leg", "4"],
             ["accessories"], ["Leg", "-"], [None] * 10 + ["Creak Grade A ", "3"], [None] * 10 + ["creak grade B", "2"]]
    grid = spark.createDataFrame([(1, 1, dt.datetime(2025, 3, 3), i, row) for i, row in enumerate(cells)],
                                 "sheet_id long, company_id long, read_at timestamp_ntz, row_no int, cells array<string>")
    assert {r.label for r in sheets.sheet_section_rows(grid).collect()} == {"Cushion", "Leg"}
    assert {r.grade: r["count"] for r in sheets.sheet_grade_counts(grid).collect()} == {"A": 3, "creak grade B": 2}


def test_stock_rankings(spark):
    day = dt.date(2025, 3, 3)
    rows = [("A", 10.0, 9.0, 1.1, "OVERDUE", 50), ("B", 500.0, 0.0, None, "OK", None), ("C", 900.0, 1.0, 900.0, "OK", -80),
            ("D", 30.0, 5.0, 6.0, "SOON", 10), ("E", 100.0, 0.0, None, "OK", None), ("F", 20.0, 9.0, 2.2, "THIS WEEK", None)]
    health = spark.createDataFrame(
        [(1, day, 3, sku, f"n{sku}", stock, burn, weeks, flag, velocity, 1.0, day) for sku, stock, burn, weeks, flag, velocity in rows],
        "company_id long, report_date date, seq int, sku string, product_name string, stock double, burn double,"
        " runway_weeks double, reorder_flag string, velocity_pct long, prior_burn double, stockout_date date")

    def ranked(df, *columns):
        return [tuple(r[c] for c in columns) for r in df.orderBy("rank").collect()]

    assert ranked(inventory.reorder_queue(health), "sku", "action") == [("A", "now"), ("F", "now"), ("D", "watch")]
    assert ranked(inventory.reorder_queue(health.where("sku in ('C', 'D')")), "sku", "action") == [("D", "next")]
    assert ranked(inventory.dead_stock(health), "sku") == [("C",), ("B",)]
    assert ranked(inventory.velocity_movers(health), "sku") == [("C",), ("A",), ("D",)]
    urgent = inventory.critical_reorders(health).first()
    assert (urgent.critical_count, urgent.names) == (2, "nA, nF")
    assert inventory.critical_reorders(health.where("sku = 'B'")).first().names == "all inventory healthy"
