"""Warehouse counts, daily flows, month-end close and valuation.

Range conditions ("flows between the month-end and the snapshot", "the
trailing 30 days", "days between two snapshots") are turned into equi-joins
by expanding each interval into its days with ``sequence``; intervals are
bounded (ten days after a month-end, thirty trailing days, the gap between
two reports), so the expansion is linear in the number of reports and the
joins shuffle on (company_id, day) instead of forming a theta join.
As-of lookups ("the snapshot after a month-end", "the latest sheet") union
the two sides per company and read the neighbour with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.columns import week_start
from opsledger.operators.sheets import office_pairs, office_units, sheet_asof

# Catalog groups that classify warehouse stock, and the condition each stands for.
STOCK_GROUPS = {"stock_new_core": "new", "stock_new_segment": "new", "stock_open_box": "open_box"}
NEW_GROUPS = ["stock_new_core", "stock_new_segment"]
CLOSE_TOLERANCE_DAYS = 10
TRIGGER_LAST_DAY = 7
COVER_DAYS = 30
WEEKS_PER_MONTH = 4.3
# Measures of a valuation and the stock conditions each one adds up.
MEASURES = {"new": ["new"], "open_box": ["open_box"], "warranty": ["warranty"],
            "sellable": ["new", "open_box"], "census": ["new", "open_box", "warranty"]}
VALUED_CONDITIONS = ["new", "open_box"]
CONDITIONS = ["new", "open_box", "warranty"]


def stock_classes(catalog: DataFrame) -> DataFrame:
    """(sku, condition, model) for catalog SKUs in a stock group."""
    groups = F.coalesce(F.col("sku_groups"), F.array().cast("array<string>"))
    entries = F.array(*[F.when(F.array_contains(groups, g), F.struct(F.lit(c).alias("condition"),
                                                                     F.col("model").alias("model")))
                        for g, c in STOCK_GROUPS.items()])
    return (catalog.select("sku", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
            .select("sku", "e.condition", "e.model").distinct())


def new_unit_models(catalog: DataFrame) -> DataFrame:
    """(sku, model) of the new-unit SKUs counted in daily flows."""
    groups = F.coalesce(F.col("sku_groups"), F.array().cast("array<string>"))
    cond = F.exists(groups, lambda g: g.isin(*NEW_GROUPS))
    return catalog.where(cond).select("sku", "model").distinct()


def warehouse_breakdown(report_rows: DataFrame, reports: DataFrame, classes: DataFrame) -> DataFrame:
    """Units per company, report date, condition and model (sum of qty truncated; 0 when absent).

    ``report_rows`` are the snapshot lines of the last-arriving file of each
    report and ``reports`` the (company_id, report_date) list.  Every report
    gets a row for each (condition, model) of the catalog.
    """
    sums = (report_rows.join(classes, "sku")
            .groupBy("company_id", "report_date", "condition", "model").agg(F.sum("qty").alias("q")))
    grid = reports.select("company_id", "report_date").crossJoin(classes.select("condition", "model").distinct())
    return (grid.join(sums, ["company_id", "report_date", "condition", "model"], "left")
            .select("company_id", "report_date", "condition", "model",
                    F.coalesce(F.col("q").cast("bigint"), F.lit(0).cast("bigint")).alias("units")))


def open_purchase_orders(report_rows: DataFrame, reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Open-PO units per company, report date and catalog model; missing or unparseable counts 0."""
    sku_model = catalog.where(F.col("model").isNotNull()).select("sku", "model")
    sums = (report_rows.join(sku_model, "sku")
            .groupBy("company_id", "report_date", "model")
            .agg(F.sum(F.coalesce("open_po", F.lit(0.0))).alias("open_po")))
    grid = reports.select("company_id", "report_date").crossJoin(sku_model.select("model").distinct())
    return (grid.join(sums, ["company_id", "report_date", "model"], "left")
            .select("company_id", "report_date", "model", F.coalesce("open_po", F.lit(0.0)).alias("open_po")))


def flow_totals(flows: DataFrame, manifest: DataFrame, new_models: DataFrame) -> DataFrame:
    """Shipped and received new units per company, day and model from the accepted files.

    Each accepted file's sum is truncated toward zero; a feed with no
    accepted file that day contributes 0.
    """
    per_file = (flows.join(new_models, "sku")
                .groupBy("company_id", "report_date", "model", "feed").agg(F.sum("qty").alias("q"))
                .withColumn("q", F.col("q").cast("bigint")))
    days = manifest.where("accepted").select("company_id", "report_date").distinct()
    grid = days.crossJoin(new_models.select("model").distinct())
    piv = (per_file.groupBy("company_id", "report_date", "model")
           .agg(F.sum(F.when(F.col("feed") == "shipped", F.col("q"))).alias("shipped"),
                F.sum(F.when(F.col("feed") == "received", F.col("q"))).alias("received")))
    zero = F.lit(0).cast("bigint")
    return (grid.join(piv, ["company_id", "report_date", "model"], "left")
            .select("company_id", "report_date", "model", F.coalesce("shipped", zero).cast("bigint").alias("shipped"),
                    F.coalesce("received", zero).cast("bigint").alias("received")))


def covered_days(manifest: DataFrame) -> DataFrame:
    """(company_id, report_date, shipped_cov, received_cov): a feed covers a day with a parsed, non-empty file."""
    ok = manifest.where(F.col("parsed") & F.col("has_rows"))
    return (ok.groupBy("company_id", "report_date")
            .agg(F.max(F.col("feed") == "shipped").alias("shipped_cov"),
                 F.max(F.col("feed") == "received").alias("received_cov")))


def flow_coverage(manifest: DataFrame) -> DataFrame:
    """Covered days per feed and month, from each company's first to last flow file month."""
    bounds = manifest.groupBy("company_id").agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    months = bounds.select("company_id", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                                              F.expr("INTERVAL 1 MONTH"))).alias("month"))
    cov = covered_days(manifest).withColumn("month", F.trunc("report_date", "month"))
    counts = (cov.groupBy("company_id", "month")
              .agg(F.count_if("shipped_cov").alias("shipped_days"), F.count_if("received_cov").alias("received_days")))
    j = months.join(counts, ["company_id", "month"], "left")
    days = F.dayofmonth(F.last_day("month"))
    sd = F.coalesce("shipped_days", F.lit(0)).cast("bigint")
    rd = F.coalesce("received_days", F.lit(0)).cast("bigint")
    return j.select("company_id", "month", days.alias("days"), sd.alias("shipped_days"), rd.alias("received_days"),
                    ((sd == days) & (rd == days)).alias("complete"), ((sd > 0) | (rd > 0)).alias("available"))


def pick_close_snapshot(reports: DataFrame, tolerance: int = CLOSE_TOLERANCE_DAYS) -> DataFrame:
    """Per company and month-end E: earliest report in [E+1, E+1+tolerance], else the latest before, stale.

    Month-ends run from the end of the first report's month to the end of
    the month before the last report's month.
    """
    bounds = reports.groupBy("company_id").agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    first, last = F.trunc("lo", "month"), F.add_months(F.trunc("hi", "month"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    ends = bounds.select("company_id", F.explode(months).alias("m"))
    targets = ends.select("company_id", F.last_day("m").alias("month_end"), F.date_add(F.last_day("m"), 1).alias("_d"),
                          F.lit(0).alias("_kind"))
    dates = reports.select("company_id", F.lit(None).cast("date").alias("month_end"), F.col("report_date").alias("_d"),
                           F.lit(1).alias("_kind"))
    w = Window.partitionBy("company_id").orderBy("_d", "_kind")
    rep = F.when(F.col("_kind") == 1, F.col("_d"))
    u = (targets.unionByName(dates)
         .withColumn("_next", F.min(rep).over(w.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("_prev", F.max(rep).over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .where(F.col("_kind") == 0))
    in_window = F.col("_next").isNotNull() & (F.col("_next") <= F.date_add("_d", tolerance))
    snap = F.when(in_window, F.col("_next")).otherwise(F.col("_prev"))
    stale = F.when(in_window, F.lit(False)).when(F.col("_prev").isNotNull(), F.lit(True))
    return u.select("company_id", "month_end", snap.alias("snapshot_date"), stale.alias("stale"),
                    F.when(stale, F.datediff("_d", snap)).when(~stale, F.lit(0)).cast("int").alias("stale_days"))


def month_close_trigger(reports: DataFrame, last_day: int = TRIGGER_LAST_DAY) -> DataFrame:
    """Per company and month after its first report's month: the earliest report on days 1..7."""
    first = reports.groupBy("company_id").agg(F.trunc(F.min("report_date"), "month").alias("first_month"))
    m = (reports.groupBy("company_id", F.trunc("report_date", "month").alias("month"))
         .agg(F.min(F.when(F.dayofmonth("report_date") <= last_day, F.col("report_date"))).alias("trigger_date")))
    return (m.join(first, "company_id").where(F.col("month") > F.col("first_month"))
            .select("company_id", "month", F.add_months("month", -1).alias("closes_month"), "trigger_date",
                    F.col("trigger_date").isNotNull().alias("fires")))


def close_runs(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Every close that is due by a report or was asked for.

    ``reports`` are the readable status files.  A month's first-arriving report of its
    first days closes the month before, unless it is the company's first month.  Dry runs don't count.
    """
    first = reports.groupBy("company_id").agg(F.trunc(F.min("report_date"), "month").alias("first_month"))
    due = (reports.where(F.dayofmonth("report_date") <= TRIGGER_LAST_DAY)
           .groupBy("company_id", F.trunc("report_date", "month").alias("month"))
           .agg(F.min(F.struct("arrived_at", "file_id")).alias("t"))
           .join(first, "company_id").where("month > first_month")
           .select("company_id", F.date_sub("month", 1).alias("month_end"), F.lit("automatic").alias("origin"),
                   F.col("t.arrived_at").alias("run_at"), F.col("t.file_id").alias("trigger_file_id")))
    forced = requests.where("dry_run is not true").select(
        "company_id", F.date_sub(F.trunc("requested_at", "month"), 1).alias("month_end"), F.lit("forced").alias("origin"),
        F.col("requested_at").alias("run_at"), "request_id", "reason")
    return due.unionByName(forced, allowMissingColumns=True)


def picks_at_run(runs: DataFrame, reports: DataFrame, tolerance: int = CLOSE_TOLERANCE_DAYS) -> DataFrame:
    """The snapshot of each run's month-end among the reports that had arrived by then; none, no row.

    Reports count once per company and date, from their first arrival, so looking
    back for a stale snapshot compares a run with at most one row per day.
    """
    known = reports.groupBy("company_id", "report_date").agg(F.min("arrived_at").alias("known_at"))
    in_time = F.col("known_at") <= F.col("run_at")
    days = F.sequence(F.date_add("month_end", 1), F.date_add("month_end", 1 + tolerance))
    fresh = (runs.select("run", "company_id", "run_at", F.explode(days).alias("report_date"))
             .join(known, ["company_id", "report_date"]).where(in_time)
             .groupBy("run").agg(F.min("report_date").alias("snapshot_date")))
    old = (runs.join(fresh, "run", "left_anti").join(known, "company_id")
           .where(in_time & (F.col("report_date") <= F.col("month_end")))
           .groupBy("run").agg(F.max("report_date").alias("snapshot_date")))
    stale = F.col("snapshot_date") <= F.col("month_end")
    age = F.when(stale, F.datediff(F.date_add("month_end", 1), "snapshot_date")).otherwise(0)
    return runs.join(fresh.unionByName(old), "run").select(
        "run", "company_id", "month_end", "run_at", "snapshot_date", stale.alias("stale"), age.cast("int").alias("stale_days"))


def _interval_flows(intervals: DataFrame, keys: list[str], start: Column, end: Column,
                    totals: DataFrame, covered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flows per interval and model, and per interval the days both feeds cover.

    Each interval [start, end] is expanded into its days and equi-joined to
    the daily tables on (company_id, day).
    """
    days = intervals.select(*keys, F.explode(F.sequence(start, end)).alias("_day"))
    daily = totals.withColumnRenamed("report_date", "_day")
    flows = (days.join(daily, ["company_id", "_day"])
             .groupBy(*keys, "model").agg(F.sum("shipped").alias("shipped"), F.sum("received").alias("received")))
    cov = (days.join(covered.withColumnRenamed("report_date", "_day"), ["company_id", "_day"], "left")
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"),
                               F.count_if(F.coalesce(F.col("shipped_cov") & F.col("received_cov"), F.lit(False)))
                               .alias("full_days")))
    return flows, cov


def walk_back_to_close(picks: DataFrame, breakdown: DataFrame, totals: DataFrame, covered: DataFrame) -> DataFrame:
    """Month-end new units per model: the snapshot walked back over [E+1, snapshot-1] when plausible."""
    keys = ["company_id", "month_end"]
    p = picks.where(F.col("snapshot_date").isNotNull())
    snap = (breakdown.where(F.col("condition") == "new")
            .select("company_id", F.col("report_date").alias("snapshot_date"), "model",
                    F.col("units").alias("snapshot_units")))
    rows = p.join(snap, ["company_id", "snapshot_date"])
    start, end = F.date_add("month_end", 1), F.date_sub("snapshot_date", 1)
    walk = p.where(~F.col("stale") & (end >= start))
    flows, cov = _interval_flows(walk, keys, start, end, totals, covered)
    j = rows.join(flows, keys + ["model"], "left").join(cov, keys, "left")
    close = F.col("snapshot_units") + F.coalesce("shipped", F.lit(0)) - F.coalesce("received", F.lit(0))
    j = j.withColumn("close", close)
    per = Window.partitionBy(*keys)
    negative = F.max((F.col("close") < 0).cast("int")).over(per) > 0
    total_close, total_snap = F.sum("close").over(per), F.sum("snapshot_units").over(per)
    implausible = negative | (F.abs(total_close - total_snap) > total_snap)
    complete = F.coalesce(F.col("full_days") == F.col("n_days"), F.lit(False))
    status = (F.when(F.col("stale"), "stale").when(F.col("snapshot_date") == start, "exact")
              .when(implausible, "implausible").when(~complete, "incomplete").otherwise("adjusted"))
    j = j.withColumn("status", status)
    units = F.when(F.col("status") == "adjusted", F.col("close")).otherwise(F.col("snapshot_units"))
    return j.select("company_id", "month_end", "model", F.col("snapshot_units").cast("bigint"),
                    units.cast("bigint").alias("units"), "status")


def stock_ledger_check(breakdown: DataFrame, totals: DataFrame, covered: DataFrame) -> DataFrame:
    """Consecutive reports p < d: expected new units at d = units at p - shipped + received over [p, d-1]."""
    new = breakdown.where(F.col("condition") == "new").select("company_id", "report_date", "model", "units")
    dates = new.select("company_id", "report_date").distinct()
    dates = dates.withColumn("prev_date", F.lag("report_date").over(
        Window.partitionBy("company_id").orderBy("report_date"))).where(F.col("prev_date").isNotNull())
    keys = ["company_id", "report_date"]
    flows, cov = _interval_flows(dates, keys, F.col("prev_date"), F.date_sub("report_date", 1), totals, covered)
    cur = new.join(dates, keys)
    prev = new.select("company_id", F.col("report_date").alias("prev_date"), "model", F.col("units").alias("prev_units"))
    j = cur.join(prev, ["company_id", "prev_date", "model"], "left").join(flows, keys + ["model"], "left") \
        .join(cov, keys, "left")
    expected = (F.coalesce("prev_units", F.lit(0)) - F.coalesce("shipped", F.lit(0))
                + F.coalesce("received", F.lit(0))).cast("bigint")
    return j.select("company_id", "prev_date", "report_date", "model", expected.alias("expected"),
                    F.col("units").alias("reported"), (F.col("units") - expected).alias("gap"),
                    F.coalesce(F.col("full_days") == F.col("n_days"), F.lit(False)).alias("covered"))


def office_at(targets: DataFrame, sheet_list: DataFrame, categories: DataFrame, date_col: str) -> DataFrame:
    """Office units (condition, model) of the latest sheet read by the end of each target date.

    Every target gets the six fixed office rows; without a sheet they are 0
    and ``office_ok`` is false.
    """
    asof = sheet_asof(targets, sheet_list, date_col)
    grid = asof.select("company_id", date_col, "sheet_id", F.inline(office_pairs()))
    units = office_units(categories)
    return (grid.join(units, ["sheet_id", "condition", "model"], "left")
            .select("company_id", date_col, "condition", "model",
                    F.coalesce("units", F.lit(0).cast("bigint")).alias("office"),
                    F.col("sheet_id").isNotNull().alias("office_ok")))


def combine_locations(breakdown: DataFrame, sheet_list: DataFrame, categories: DataFrame) -> DataFrame:
    """Warehouse and office units per company, report date, condition and model."""
    targets = breakdown.select("company_id", "report_date").distinct()
    office = office_at(targets, sheet_list, categories, "report_date")
    ok = office.groupBy("company_id", "report_date").agg(F.max("office_ok").alias("office_ok"))
    wh = breakdown.select("company_id", "report_date", "condition", "model", F.col("units").alias("warehouse"))
    keys = ["company_id", "report_date", "condition", "model"]
    j = wh.join(office.drop("office_ok"), keys, "full").join(ok, ["company_id", "report_date"], "left")
    zero = F.lit(0).cast("bigint")
    w, o = F.coalesce("warehouse", zero), F.coalesce("office", zero)
    return j.select(*keys, w.alias("warehouse"), o.alias("office"), (w + o).alias("total"),
                    F.coalesce("office_ok", F.lit(False)).alias("office_ok"))


def valuation(units_long: DataFrame, keys: list[str], unit_values: DataFrame) -> DataFrame:
    """Measures by location and model from (keys, location, condition, model, units) rows.

    Each input row is copied to its measures, to its location and 'all', and
    to its model and 'all' (at most 3 x 2 x 2 copies), then one aggregation
    forms every total.  Only new and open-box units carry value, so warranty
    units are worth 0; a missing unit value makes the value null.
    """
    uv = unit_values.select("model", "condition", "unit_cost", "unit_retail")
    r = units_long.join(uv, ["model", "condition"], "left")
    measures = F.filter(F.array(*[F.when(F.array_contains(F.array(*[F.lit(c) for c in conds]), F.col("condition")),
                                         F.lit(m)) for m, conds in MEASURES.items()]), lambda x: x.isNotNull())
    r = (r.withColumn("measure", F.explode(measures))
         .withColumn("location", F.explode(F.array(F.col("location"), F.lit("all"))))
         .withColumn("model", F.explode(F.array(F.col("model"), F.lit("all")))))
    valued = F.col("condition").isin(*VALUED_CONDITIONS)

    def value(price: str) -> Column:
        amount = F.sum(F.when(valued, F.col("units") * F.col(price)).otherwise(0))
        missing = F.count_if(valued & F.col(price).isNull()) > 0
        return F.when(missing, F.lit(None)).otherwise(amount).cast("decimal(38,2)")

    return (r.groupBy(*keys, "location", "model", "measure")
            .agg(F.sum("units").cast("bigint").alias("units"), value("unit_cost").alias("cost_value"),
                 value("unit_retail").alias("retail_value")))


def inventory_valuation(combined: DataFrame, unit_values: DataFrame) -> DataFrame:
    keys = ["company_id", "report_date"]
    long = combined.select(*keys, "condition", "model", F.inline(F.array(
        F.struct(F.lit("warehouse").alias("location"), F.col("warehouse").alias("units")),
        F.struct(F.lit("office").alias("location"), F.col("office").alias("units")))))
    return valuation(long, keys, unit_values).select(*keys, "location", "model", "measure", "units", "cost_value",
                                                     "retail_value")


def weeks_of_cover(val: DataFrame, totals: DataFrame, days: int = COVER_DAYS) -> DataFrame:
    """Sellable units over the trailing 30-day shipping rate (per 4.3 weeks)."""
    sell = val.where((F.col("location") == "all") & (F.col("model") == "all") & (F.col("measure") == "sellable"))
    sell = sell.select("company_id", "report_date", F.col("units").alias("sellable"))
    daily = totals.groupBy("company_id", "report_date").agg(F.sum("shipped").alias("s"), F.sum("received").alias("r"))
    window = sell.select("company_id", F.col("report_date").alias("for_date"),
                         F.explode(F.sequence(F.date_sub("report_date", days), F.date_sub("report_date", 1)))
                         .alias("report_date"))
    sums = (window.join(daily, ["company_id", "report_date"])
            .groupBy("company_id", "for_date").agg(F.sum("s").alias("shipped_30d"), F.sum("r").alias("received_30d")))
    j = sell.join(sums.withColumnRenamed("for_date", "report_date"), ["company_id", "report_date"], "left")
    shipped = F.coalesce("shipped_30d", F.lit(0)).cast("bigint")
    return j.select("company_id", "report_date", "sellable", shipped.alias("shipped_30d"),
                    F.coalesce("received_30d", F.lit(0)).cast("bigint").alias("received_30d"),
                    F.when(shipped > 0, F.col("sellable") / (shipped / WEEKS_PER_MONTH)).alias("cover_weeks"))


def inventory_value_history(val: DataFrame) -> DataFrame:
    """Sellable and census units and sellable value per report, with the change against the previous report."""
    tot = val.where((F.col("location") == "all") & (F.col("model") == "all"))
    r = (tot.groupBy("company_id", "report_date")
         .agg(F.max(F.when(F.col("measure") == "sellable", F.col("units"))).alias("sellable_units"),
              F.max(F.when(F.col("measure") == "census", F.col("units"))).alias("census_units"),
              F.max(F.when(F.col("measure") == "sellable", F.col("cost_value"))).alias("cost_value"),
              F.max(F.when(F.col("measure") == "sellable", F.col("retail_value"))).alias("retail_value")))
    prev = F.lag("cost_value").over(Window.partitionBy("company_id").orderBy("report_date"))
    change = F.when(prev.isNotNull() & (prev != 0),
                    (F.col("cost_value") - prev).cast("double") / prev.cast("double") * 100.0)
    return r.select("company_id", "report_date", "sellable_units", "census_units", "cost_value", "retail_value",
                    change.alias("value_change_pct"))


CLOSE_COLUMNS = ["company_id", "month_end", "snapshot_date", "stale", "stale_days", "status", "new_units",
                 "open_box_units", "warranty_units", "sellable_units", "census_units", "cost_value", "retail_value",
                 "office_ok"]


def month_end_close(picks: DataFrame, walked: DataFrame, breakdown: DataFrame, sheet_list: DataFrame,
                    categories: DataFrame, unit_values: DataFrame) -> DataFrame:
    """Month-end units and value: walked-back new units, open-box at the snapshot, office by then."""
    keys = ["company_id", "month_end"]
    p = picks.where(F.col("snapshot_date").isNotNull())
    new = walked.select(*keys, F.lit("warehouse").alias("location"), F.lit("new").alias("condition"), "model", "units")
    ob = (breakdown.where(F.col("condition") == "open_box")
          .select("company_id", F.col("report_date").alias("snapshot_date"), "condition", "model", "units")
          .join(p.select(*keys, "snapshot_date"), ["company_id", "snapshot_date"])
          .select(*keys, F.lit("warehouse").alias("location"), "condition", "model", "units"))
    snaps = p.select("company_id", "snapshot_date").distinct()
    office = office_at(snaps, sheet_list, categories, "snapshot_date")
    office = office.join(p.select(*keys, "snapshot_date"), ["company_id", "snapshot_date"])
    ok = office.groupBy(*keys).agg(F.max("office_ok").alias("office_ok"))
    off = office.select(*keys, F.lit("office").alias("location"), "condition", "model", F.col("office").alias("units"))
    val = valuation(new.unionByName(ob).unionByName(off), keys, unit_values)
    tot = val.where((F.col("location") == "all") & (F.col("model") == "all"))

    def m(name: str, c: str = "units") -> Column:
        return F.max(F.when(F.col("measure") == name, F.col(c)))

    wide = (tot.groupBy(*keys)
            .agg(m("new").alias("new_units"), m("open_box").alias("open_box_units"),
                 m("warranty").alias("warranty_units"), m("sellable").alias("sellable_units"),
                 m("census").alias("census_units"), m("sellable", "cost_value").alias("cost_value"),
                 m("sellable", "retail_value").alias("retail_value")))
    status = walked.groupBy(*keys).agg(F.first("status").alias("status"))
    j = picks.join(wide, keys, "left").join(status, keys, "left").join(ok, keys, "left")
    has = F.col("snapshot_date").isNotNull()
    zero = F.lit(0).cast("bigint")
    return j.select(
        *keys, "snapshot_date", "stale", "stale_days",
        F.when(has, F.coalesce("status", F.lit("exact"))).otherwise(F.lit("none")).alias("status"),
        *[F.when(has, F.coalesce(c, zero)).alias(c) for c in
          ["new_units", "open_box_units", "warranty_units", "sellable_units", "census_units"]],
        F.when(has, F.col("cost_value")).alias("cost_value"), F.when(has, F.col("retail_value")).alias("retail_value"),
        F.when(has, F.coalesce("office_ok", F.lit(False))).alias("office_ok"))


def unshipped_orders(lines: DataFrame, flows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Units ordered and shipped per company, SKU and week, with the running backlog.

    ``shipped_days`` tells for how many days of the week a shipped file was accepted.
    """
    keys = ["company_id", "sku", "week"]
    named = "sku is not null and trim(sku) != ''"
    ordered = (lines.where("cancelled_at is null").where(named)
               .groupBy("company_id", "sku", week_start("order_date").alias("week")).agg(F.sum("quantity").alias("ordered")))
    shipped = (flows.where("feed = 'shipped'").where(named)
               .groupBy("company_id", "sku", week_start("report_date").alias("week")).agg(F.sum("qty").alias("shipped")))
    days = (manifest.where("accepted and feed = 'shipped'")
            .groupBy("company_id", week_start("report_date").alias("week"))
            .agg(F.count_distinct("report_date").cast("int").alias("shipped_days")))
    j = (ordered.join(shipped, keys, "full").join(days, ["company_id", "week"], "left")
         .select(*keys, F.coalesce("ordered", F.lit(0)).cast("bigint").alias("ordered"),
                 F.coalesce("shipped", F.lit(0.0)).alias("shipped"), F.coalesce("shipped_days", F.lit(0)).alias("shipped_days")))
    so_far = Window.partitionBy("company_id", "sku").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(*keys, "ordered", "shipped", F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("backlog"),
                    "shipped_days")
