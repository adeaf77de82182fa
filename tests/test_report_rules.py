"""Rules of the reports on small hand-made rows."""

import datetime as dt
from decimal import Decimal
from opsledger.operators import close, inventory, sales, sheets, spend
from opsledger.sources import stock as stock_src
from opsledger.sources.tables import SCHEMAS

MONDAY = dt.date(2025, 3, 3)


def week(n):
    return MONDAY + dt.timedelta(days=7 * n)


def test_vendor_rules_equal_a_search_of_every_rule(spark):
    letters = "ABC D"
    patterns = ["", "A", "NO SUCH SHOP", "É"] + [letters[i % 5] + letters[i // 5 % 5] + letters[i // 25 % 5] + letters[i % 3] * (i % 4)
                                               for i in range(3000)]
    rules = [(i, pattern, f"c{i}", i * 7 % 1009 if pattern else 5000) for i, pattern in enumerate(patterns)]
    keys = ["", "A", "ABC", "DDD AAA B", "CAFÉ D", "XYZ", "BBCCDDA ABCD C"]
    charges = spark.createDataFrame([(k, "own") for k in keys], "vendor_key string, category string")
    table = spark.createDataFrame(rules, SCHEMAS["vendor_rules"])
    found = spend.categorize(charges, table)
    expected = {k: min((p, i, c) for i, pattern, c, p in rules if pattern in k)[2] for k in keys}
    assert {r.vendor_key: r.category for r in found.collect()} == expected
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    assert {r.category for r in spend.categorize(charges, table.where("pattern = 'NO SUCH SHOP'")).collect()} == {"own"}


def test_one_attachment_of_each_mail(spark):
    def file(i, sender, name, minute, subject="Items Status"):
        return (i, 1, "status", name, subject, sender, dt.datetime(2025, 3, 3, 8, minute), None)

    files = spark.createDataFrame([
        file(1, "a@x", "logo.png", 0), file(3, "a@x", "B.CSV", 0), file(2, "a@x", "a.csv", 0),
        file(4, "b@x", "c.csv", 0), file(5, "a@x", "d.csv", 1), file(6, "a@x", "e.pdf", 2), file(7, "a@x", "f.csv", 3, "Hello")],
        SCHEMAS["inventory_files"])
    found = {(r.file_id, r.attachments) for r in stock_src.report_attachments(files).collect()}
    assert found == {(2, 3), (4, 1), (5, 1)}
    assert {r.file_id for r in stock_src.report_attachments(files, sender="B@X").collect()} == {4}
    assert {r.file_id for r in stock_src.report_attachments(files, extensions=(".png", ".pdf")).collect()} == {1, 6}


def test_locations_add_up_and_a_missing_sheet_counts_as_zero(spark):
    stock = spark.createDataFrame([(c, week(0), k, "standard", n) for c, k, n in [(1, "new", 5), (1, "open_box", 2), (2, "new", 7)]],
                                  "company_id long, report_date date, condition string, model string, units long")
    cells = [["New Units", "4", "3", "1"], ["Warranty", "6", "6", "0"], ["Open Box", "1", "1", "0"]]
    grid = spark.createDataFrame([(9, 1, dt.datetime(2025, 3, 3, 23), i, row) for i, row in enumerate(cells)]
                                 + [(10, 2, dt.datetime(2025, 3, 4, 1), 0, cells[0])], SCHEMAS["office_cells"])
    found = close.combine_locations(stock, sheets.sheets(grid), sheets.land_office_sheets(grid)).where("total > 0 or not office_ok").collect()
    assert {(r.company_id, r.condition, r.model, r.warehouse, r.office, r.total, r.office_ok) for r in found if r.total} == {
        (1, "new", "standard", 5, 3, 8, True), (1, "new", "junior", 0, 1, 1, True), (1, "open_box", "standard", 2, 1, 3, True),
        (1, "warranty", "standard", 0, 6, 6, True), (2, "new", "standard", 7, 0, 7, False)}


def test_accessories_beside_their_stock(spark):
    stock = spark.createDataFrame([(1, "a", 5.0), (1, "b", 2.0)], "company_id long, sku string, qty double")
    sections = spark.createDataFrame([(1, 9, " Cable ", 3), (1, 9, "Mystery", 4), (1, 8, "Old", 1)],
                                     "company_id long, sheet_id long, label string, count long")
    latest = spark.createDataFrame([(1, 9)], "company_id long, sheet_id long")
    amap = spark.createDataFrame([("Cable", "a", False), ("cable", "b", False), ("Case", "b", True), ("Film", "z", True)], SCHEMAS["accessory_map"])
    found = {(r.label, r.office, r.warehouse, r.mapped) for r in sheets.align_accessories(stock, sections, latest, amap).collect()}
    assert found == {(" Cable ", 3, 7.0, True), ("Mystery", 4, 0.0, False), ("Case", None, 2.0, True), ("Film", None, 0.0, True)}


def test_sales_trends_look_at_four_reported_weeks(spark):
    rows = [(1, week(i), Decimal(g), u, Decimal(s)) for i, g, u, s in
            [(0, 100, 5, 10), (1, 200, 4, 10), (3, 300, 9, 40), (4, 400, 6, 20), (5, 500, 6, 40)]]  # a week is missing
    weekly = spark.createDataFrame(rows, "company_id long, week date, gross_core decimal(18,2), gross_units long, segment_revenue decimal(18,2)")
    found = [tuple(r)[2:] for r in sales.sales_trends(weekly).orderBy("week").collect()]
    assert found == [(None, None, None, None), (100.0, None, None, None), (100.0, None, None, 300.0), (100.0, None, "increasing", 0.0),
                     (100.0, 400.0, "increasing", 100.0)]


def test_best_and_worst_day(spark):
    days = [(0, 10), (1, 40), (2, 40), (5, 10), (6, 20)]
    daily = spark.createDataFrame([(1, MONDAY + dt.timedelta(days=i), MONDAY, Decimal(g)) for i, g in days],
                                  "company_id long, day date, week date, gross_core decimal(18,2)")
    found = sales.best_and_worst_day(daily).first()
    assert (found.best_day.day, found.worst_day.day) == (4, 3)  # ties go to the earlier day
    assert [round(x, 3) for x in found[-2:]] in ([0.25, 0.333], [25.0, 33.333])


def test_report_periods(spark):
    days = [dt.date(2025, 3, 3), dt.date(2025, 3, 2), dt.date(2025, 2, 24), dt.date(2025, 2, 23), dt.date(2025, 2, 17), dt.date(2025, 2, 16)]
    lines = spark.createDataFrame([(d,) for d in days + days], "order_date date")
    found = {r.order_date: r for r in sales.report_periods(lines, dt.date(2025, 3, 5)).collect()}
    assert [found[d].period for d in days] == ["other", "current", "current", "previous", "previous", "other"]
    assert (found[days[1]].week, found[days[1]].month_key, found[days[1]].prev_month_end) == (days[2], "2025-03", dt.date(2025, 2, 28))


def test_shown_items_and_priority_items(spark):
    catalog = spark.createDataFrame([("P", True, None), ("M", False, "standard"), ("N", False, None)], "sku string, is_priority boolean, model string")
    rows = [("P", 0.0, 0.0, True), ("M", 1.0, 0.0, False), ("N", 19.9, 0.05, False), ("Q", 20.0, 0.0, False), ("R", 1.0, 0.06, False)]
    health = spark.createDataFrame([(1, MONDAY, sku, sku, stock, burn, priority, "OK", None, None) for sku, stock, burn, priority in rows],
                                   "company_id long, report_date date, sku string, product_name string, stock double, burn double,"
                                   " is_priority boolean, reorder_flag string, stockout_date date, velocity_pct long")
    assert [(r.rank, r.sku) for r in inventory.active_items(health, catalog).orderBy("rank").collect()] == [(1, "R"), (2, "M"), (3, "P"), (4, "Q")]
    assert [r.sku for r in inventory.priority_items(health).collect()] == ["P"]


def test_spend_by_source_and_the_packed_week(spark):
    txns = spark.createDataFrame([(1, f"t{i}", MONDAY, d, Decimal(a), "c", s) for i, (d, a, s) in
                                  enumerate([("SHOP", "1.10", "card"), ("SHOP", "2.20", "card"), ("RENT", "5.00", "bank")])],
                                 "company_id long, txn_id string, txn_date date, description string, amount decimal(18,2), category string, source string")
    by_source = spend.spend_by_source(txns)
    assert {(r.source, r.total, r.txn_count) for r in by_source.collect()} == {("card", Decimal("3.30"), 2), ("bank", Decimal("5.00"), 1)}
    runway = spark.createDataFrame([], "company_id long, week date, cash_balance double, weekly_burn double, weeks_remaining double, runout_date date")
    packed = spend.pack_period_snapshot(spend.weekly_spend_summary(txns), spend.top_vendors(txns), by_source, runway)
    assert {(r.description, r.total) for r in spend.unpack_vendor_map(packed).collect()} == {("SHOP", 3.3), ("RENT", 5.0)}
    assert {(r.source, r.total) for r in spend.unpack_source_map(packed).collect()} == {("card", 3.3), ("bank", 5.0)}
    assert packed.first().runway is None


def test_scorecard_text(spark):
    rows = [("gross_core", 1234.5, None, -3.25), ("discount_rate", 5.0, 4.0, 1.0), ("order_count", 1200.0, 3.0, 0.0)]
    card = spark.createDataFrame([(1, MONDAY, "s", i, *r) for i, r in enumerate(rows)],
                                 "company_id long, week date, section string, position int, metric string, current double, previous double, change double")
    found = {r.metric: (r.current_text, r.previous_text, r.change_text) for r in sales.format_scorecard(card).collect()}
    assert found["gross_core"][0] == "$1,234.50" and found["order_count"][0] == "1,200"
    back = sales.parse_scorecard_metrics(sales.format_scorecard(card).selectExpr("1L AS report_id", "position AS row_no", "metric", "current_text"))
    assert {r.key: r.value for r in back.collect()} == {"gross_core": 1234.5, "order_count": 1200.0}
