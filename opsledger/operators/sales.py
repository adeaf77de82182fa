"""Sales operators over current order lines.

Order-level charges (taxes, shipping) are repeated on every line of an
order, so every weekly and daily total is computed order-first: lines are
rolled up per order (max of the repeated charges), then orders per period.
Both steps are hash aggregations with map-side partial aggregation; the
catalog is a small dimension that Spark broadcasts on its measured size.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.columns import month_start, pct_change, safe_ratio, week_start
from opsledger.sources.orders import land_order_lines

MONEY = "decimal(38,2)"

# Catalog group names used by the sales metrics.
CORE_REVENUE, CORE_UNITS, ALL_PRODUCTS, SEGMENT = "core_revenue", "core_units", "all_products", "segment"


def sku_group_flags(catalog: DataFrame) -> DataFrame:
    """One row per SKU with one boolean per sales group, so joins cannot fan out."""
    groups = F.coalesce(F.col("sku_groups"), F.array().cast("array<string>"))
    return catalog.select(
        "sku",
        F.array_contains(groups, CORE_REVENUE).alias("in_core_revenue"),
        F.array_contains(groups, CORE_UNITS).alias("in_core_units"),
        F.array_contains(groups, ALL_PRODUCTS).alias("in_all_products"),
        F.array_contains(groups, SEGMENT).alias("in_segment"),
    )


def order_rollup_with_day(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per company and order: group values and units, cancellations, discounts, tax, shipping.

    Lines with a null or unknown SKU are in no group; they still add to
    cancelled units and discounts.  Keeps order_date for daily breakdowns.
    """
    flags = sku_group_flags(catalog)
    j = lines.join(flags, "sku", "left")
    value = F.col("price") * F.col("quantity")
    zero_money = F.lit(0).cast(MONEY)

    def val_if(flag):
        return F.sum(F.when(F.col(flag), value).otherwise(zero_money)).cast(MONEY)

    def qty_if(cond):
        return F.sum(F.when(cond, F.col("quantity")).otherwise(F.lit(0))).cast("bigint")

    cancelled = F.col("cancelled_at").isNotNull()
    return (j.groupBy("company_id", "order_name")
            .agg(F.min("order_date").alias("order_date"),
                 val_if("in_core_revenue").alias("core_value"),
                 val_if("in_all_products").alias("all_value"),
                 val_if("in_segment").alias("segment_value"),
                 F.sum(F.when(F.col("in_core_revenue") & ~cancelled, value).otherwise(zero_money))
                 .cast(MONEY).alias("core_net_value"),
                 qty_if(F.col("in_segment")).alias("segment_units"),
                 qty_if(F.col("in_core_units")).alias("gross_units"),
                 qty_if(cancelled).alias("cancelled_units"),
                 F.sum("discount_amount").cast(MONEY).alias("discounts"),
                 F.max("taxes").alias("taxes"),
                 F.max("shipping").alias("shipping"))
            .withColumn("week", week_start("order_date")))


ORDER_ROLLUP_COLUMNS = [
    "company_id", "order_name", "week", "core_value", "all_value", "segment_value", "core_net_value",
    "segment_units", "gross_units", "cancelled_units", "discounts", "taxes", "shipping",
]


def order_rollup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per company and order (see ``order_rollup_with_day``)."""
    return order_rollup_with_day(lines, catalog).select(*ORDER_ROLLUP_COLUMNS)


def _period_totals(orders: DataFrame, keys: list[str]) -> DataFrame:
    charges = F.sum("taxes") + F.sum("shipping")
    no_cancel_discount = F.sum(F.when(F.col("cancelled_units") == 0, F.col("discounts"))
                               .otherwise(F.lit(0).cast(MONEY)))
    return (orders.groupBy(*keys)
            .agg((F.sum("core_value") + charges).cast(MONEY).alias("gross_core"),
                 (F.sum("all_value") + charges).cast(MONEY).alias("gross_all"),
                 (F.sum("core_net_value") - no_cancel_discount).cast(MONEY).alias("net_core"),
                 F.sum("discounts").cast(MONEY).alias("discounts"),
                 F.sum("segment_value").cast(MONEY).alias("segment_revenue"),
                 F.sum("segment_units").cast("bigint").alias("segment_units"),
                 F.sum("gross_units").cast("bigint").alias("gross_units"),
                 F.sum("cancelled_units").cast("bigint").alias("cancelled_units"),
                 F.count(F.lit(1)).cast("bigint").alias("order_count")))


WEEKLY_SALES_COLUMNS = [
    "company_id", "week", "gross_core", "gross_all", "net_core", "discounts", "segment_revenue",
    "segment_units", "gross_units", "cancelled_units", "order_count",
]


def weekly_sales_summary(orders: DataFrame) -> DataFrame:
    """Weekly totals per company from the order rollup (weeks with at least one order).

    Gross adds each order's tax and shipping once; a week whose taxes are all
    null has null gross.  Net core is uncancelled core revenue minus the
    discounts of orders with no cancelled units.
    """
    return _period_totals(orders, ["company_id", "week"]).select(*WEEKLY_SALES_COLUMNS)


def segment_revenue_loaded(orders: DataFrame) -> DataFrame:
    """Segment revenue plus the whole tax and shipping of each order holding segment units."""
    has_segment = F.col("segment_units") > 0
    loaded = (F.coalesce(F.col("taxes"), F.lit(0)) + F.coalesce(F.col("shipping"), F.lit(0)))
    return (orders.groupBy("company_id", "week")
            .agg((F.sum("segment_value") + F.sum(F.when(has_segment, loaded).otherwise(F.lit(0))))
                 .cast(MONEY).alias("segment_revenue_loaded"),
                 F.count_if(has_segment).cast("bigint").alias("segment_orders")))


def daily_sales(orders_with_day: DataFrame) -> DataFrame:
    """Daily gross core (value + each order's tax and shipping) and distinct orders per company."""
    charges = F.sum("taxes") + F.sum("shipping")
    return (orders_with_day.groupBy("company_id", F.col("order_date").alias("day"))
            .agg((F.sum("core_value") + charges).cast(MONEY).alias("gross_core"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"))
            .select("company_id", "day", week_start("day").alias("week"),
                    F.date_format("day", "yyyy-MM-dd (EEE)").alias("label"), "gross_core", "orders"))


def best_and_worst_day(daily: DataFrame) -> DataFrame:
    """Best and worst day of each week, weekend share and top-day share (ties go to the earlier day)."""
    d = daily.where(F.col("gross_core").isNotNull())
    day_no = F.unix_date("day")
    weekend = F.dayofweek("day").isin(1, 7)
    agg = (d.groupBy("company_id", "week")
           .agg(F.max(F.struct(F.col("gross_core"), (-day_no).alias("k"), F.col("day"))).alias("best"),
                F.min(F.struct(F.col("gross_core"), day_no.alias("k"), F.col("day"))).alias("worst"),
                F.sum("gross_core").alias("week_total"),
                F.sum(F.when(weekend, F.col("gross_core")).otherwise(F.lit(0))).alias("weekend_total")))
    total = F.col("week_total").cast("double")
    return agg.select(
        "company_id", "week",
        F.col("best.day").alias("best_day"), F.col("best.gross_core").cast(MONEY).alias("best_gross"),
        F.col("worst.day").alias("worst_day"), F.col("worst.gross_core").cast(MONEY).alias("worst_gross"),
        F.when(total != 0, F.col("weekend_total").cast("double") / total).alias("weekend_share"),
        F.when(total != 0, F.col("best.gross_core").cast("double") / total).alias("top_day_share"),
    )


# The scorecard: (section, position, metric, kind).  kind 'pct' compares by percent change,
# 'pts2' / 'pts1' by the difference in points rounded to 2 / 1 decimals.
SCORECARD_METRICS = [
    ("sales", 1, "gross_core", "pct"),
    ("sales", 2, "gross_all", "pct"),
    ("sales", 3, "daily_avg_core", "pct"),
    ("sales", 4, "net_core", "pct"),
    ("sales", 5, "discounts", "pct"),
    ("sales", 6, "discount_rate", "pts2"),
    ("segment", 1, "segment_revenue", "pct"),
    ("segment", 2, "segment_units", "pct"),
    ("segment", 3, "segment_revenue_share", "pts1"),
    ("segment", 4, "segment_unit_share", "pts1"),
    ("units", 1, "order_count", "pct"),
    ("units", 2, "gross_units", "pct"),
    ("units", 3, "cancelled_units", "pct"),
    ("calculated", 1, "aov", "pct"),
    ("calculated", 2, "revenue_per_unit", "pct"),
    ("calculated", 3, "cancellation_rate", "pts2"),
]


def scorecard_values(weekly: DataFrame) -> DataFrame:
    """The sixteen metric values of each company week (one column each, double)."""
    dbl = {c: F.col(c).cast("double") for c in WEEKLY_SALES_COLUMNS[2:]}
    return weekly.select(
        "company_id", "week",
        dbl["gross_core"].alias("gross_core"),
        dbl["gross_all"].alias("gross_all"),
        (dbl["gross_core"] / 7.0).alias("daily_avg_core"),
        dbl["net_core"].alias("net_core"),
        dbl["discounts"].alias("discounts"),
        (safe_ratio("discounts", "gross_core") * 100.0).alias("discount_rate"),
        dbl["segment_revenue"].alias("segment_revenue"),
        dbl["segment_units"].alias("segment_units"),
        (safe_ratio("segment_revenue", "gross_core") * 100.0).alias("segment_revenue_share"),
        (safe_ratio("segment_units", "gross_units") * 100.0).alias("segment_unit_share"),
        dbl["order_count"].alias("order_count"),
        dbl["gross_units"].alias("gross_units"),
        dbl["cancelled_units"].alias("cancelled_units"),
        safe_ratio("gross_core", "order_count").alias("aov"),
        safe_ratio("gross_core", "gross_units").alias("revenue_per_unit"),
        (safe_ratio("cancelled_units", "gross_units") * 100.0).alias("cancellation_rate"),
    )


def _metric_change(kind: str, cur, prev):
    if kind == "pts2":
        return F.round(cur - prev, 2)
    if kind == "pts1":
        return F.round(cur - prev, 1)
    return F.round(pct_change(cur, prev), 1)


def weekly_sales_scorecard(weekly: DataFrame) -> DataFrame:
    """Sixteen metrics per company week beside the same metrics of week - 7 days.

    The previous week is found with an equi-join on the week key (a missing
    week stays missing, never an older one), then the sixteen metrics are
    unpivoted with one ``inline`` instead of a many-branch union.
    """
    values = scorecard_values(weekly)
    names = [m for _, _, m, _ in SCORECARD_METRICS]
    prev = values.select("company_id", F.date_add("week", 7).alias("week"),
                         *[F.col(m).alias(f"prev_{m}") for m in names])
    paired = values.join(prev, ["company_id", "week"], "left")
    entries = [
        F.struct(F.lit(section).alias("section"), F.lit(pos).alias("position"), F.lit(m).alias("metric"),
                 F.col(m).alias("current"), F.col(f"prev_{m}").alias("previous"),
                 _metric_change(kind, F.col(m), F.col(f"prev_{m}")).alias("change"))
        for section, pos, m, kind in SCORECARD_METRICS
    ]
    return paired.select("company_id", "week", F.inline(F.array(*entries)))


def sales_trends(weekly: DataFrame) -> DataFrame:
    """Each week against the company's up to four previous reported weeks.

    The window is partitioned by company over one row per reported week, so
    its size is bounded by the number of weeks, not by order volume.
    """
    w = Window.partitionBy("company_id").orderBy("week")
    prior = w.rowsBetween(-4, -1)
    gross = F.col("gross_core").cast("double")
    mean_gross = F.avg(gross).over(prior)
    fourth = F.lag(gross, 4).over(w)
    n_prior = F.count(F.lit(1)).over(prior)
    newest_units = F.lag("gross_units", 1).over(w)
    oldest_units = F.first("gross_units").over(prior)
    mean_segment = F.avg(F.col("segment_revenue").cast("double")).over(prior)
    return weekly.select(
        "company_id", "week",
        F.when(mean_gross > 0, (gross - mean_gross) / mean_gross * 100.0).alias("gross_vs_mean_pct"),
        F.when(fourth > 0, (gross - fourth) / fourth * 100.0).alias("gross_vs_4th_pct"),
        F.when(n_prior >= 3, F.when(newest_units > oldest_units, "increasing").otherwise("decreasing"))
        .alias("units_direction"),
        F.when((n_prior >= 2) & (mean_segment > 0),
               (F.col("segment_revenue").cast("double") - mean_segment) / mean_segment * 100.0)
        .alias("segment_vs_mean_pct"),
    )


def revenue_drivers(lines: DataFrame) -> DataFrame:
    """How much of each week's change in revenue came from units and how much from prices, per SKU.

    A week is compared with the one before if the company has lines in both.  Lines without a
    SKU are one product.  The volume effect values the change in units at last week's price.
    A product that is new or gone has no price to compare, so its whole change is volume.
    """
    weekly = (lines.groupBy("company_id", week_start("order_date").alias("week"), F.when(F.col("sku") != "", F.col("sku")).alias("sku"))
              .agg(F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("revenue")))
    none, free = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    current = weekly.select("*", none.alias("prev_units"), free.alias("prev_revenue"))
    previous = weekly.select("company_id", F.date_add("week", 7).alias("week"), "sku", none.alias("units"), free.alias("revenue"),
                             F.col("units").alias("prev_units"), F.col("revenue").alias("prev_revenue"))
    weeks = weekly.select("company_id", "week").distinct()
    compared = weeks.join(weeks.select("company_id", F.date_add("week", 7).alias("week")), ["company_id", "week"])
    totals = ["units", "prev_units", "revenue", "prev_revenue"]
    both = (current.unionByName(previous).groupBy("company_id", "week", "sku").agg(*[F.sum(c).alias(c) for c in totals])
            .join(compared, ["company_id", "week"], "left_semi")
            .withColumn("change", F.col("revenue") - F.col("prev_revenue")))
    change, was = F.col("change").cast("double"), F.col("prev_revenue").cast("double")
    volume = F.when((F.col("units") == 0) | (F.col("prev_units") == 0), change).otherwise(
        (F.col("units") - F.col("prev_units")) * was / F.when(F.col("prev_units") != 0, F.col("prev_units")))
    return both.select("company_id", "week", "sku", "units", "prev_units", *[F.col(c).cast(MONEY).alias(c) for c in
                       ("revenue", "prev_revenue", "change")], volume.alias("volume_effect"), (change - volume).alias("price_effect"))


def report_periods(lines: DataFrame, as_of) -> DataFrame:
    """Report period of each distinct order date for a run on ``as_of``.

    With M the Monday on or before as_of: 'current' is [M-7, M), 'previous'
    is [M-14, M-7), everything else 'other'.
    """
    monday = week_start(F.lit(as_of).cast("date"))
    d = F.col("order_date")
    period = (F.when((d >= F.date_sub(monday, 7)) & (d < monday), "current")
              .when((d >= F.date_sub(monday, 14)) & (d < F.date_sub(monday, 7)), "previous")
              .otherwise("other"))
    return (lines.select("order_date").distinct()
            .select("order_date", period.alias("period"), week_start(d).alias("week"),
                    F.date_format(d, "yyyy-MM").alias("month_key"),
                    F.date_sub(F.trunc(d, "month"), 1).alias("prev_month_end")))


# Display kind of each scorecard metric's values: money, counts or rates.
SCORECARD_DISPLAY = {
    "gross_core": "currency2", "gross_all": "currency2", "daily_avg_core": "currency2", "net_core": "currency2",
    "discounts": "currency2", "discount_rate": "percent", "segment_revenue": "currency2", "segment_units": "count",
    "segment_revenue_share": "percent", "segment_unit_share": "percent", "order_count": "count",
    "gross_units": "count", "cancelled_units": "count", "aov": "currency2", "revenue_per_unit": "currency2",
    "cancellation_rate": "percent",
}
# Scorecard labels read back into metrics, and the key each one becomes.
SCORECARD_KEYS = {m: m for m in ["gross_core", "gross_all", "net_core", "discounts", "segment_revenue",
                                 "segment_units", "order_count", "gross_units", "cancelled_units"]}


def format_scorecard(card: DataFrame) -> DataFrame:
    """Display text for each scorecard row: values as money, counts or percents; change as percent or points."""
    from opsledger.functions import display

    def by_kind(c: str):
        out = None
        for kind in sorted(set(SCORECARD_DISPLAY.values())):
            metrics = [m for m, k in SCORECARD_DISPLAY.items() if k == kind]
            expr = display.FORMATTERS[kind](c)
            cond = F.col("metric").isin(*metrics)
            out = F.when(cond, expr) if out is None else out.when(cond, expr)
        return out

    change_kind = {m: ("points" if k.startswith("pts") else "signed_percent") for _, _, m, k in SCORECARD_METRICS}
    pts = [m for m, k in change_kind.items() if k == "points"]
    change = (F.when(F.col("metric").isin(*pts), display.points("change"))
              .otherwise(display.percent("change", 1, signed=True)))
    return card.select("company_id", "week", "section", "position", "metric", by_kind("current").alias("current_text"),
                       by_kind("previous").alias("previous_text"), change.alias("change_text"))


def parse_scorecard_metrics(rows: DataFrame, key_map: dict[str, str] | None = None) -> DataFrame:
    """(report_id, row_no, metric, current_text) display rows back to (report_id, key, value).

    Unparseable text gives no value; labels outside ``key_map`` are ignored;
    per report and key the row with the highest row_no wins.
    """
    from opsledger.functions.display import parse_display_number

    keys = key_map or SCORECARD_KEYS
    mapping = F.create_map(*[x for kv in keys.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    r = rows.select("report_id", "row_no", F.try_element_at(mapping, F.col("metric")).alias("key"),
                    parse_display_number("current_text").alias("value"))
    return (r.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .groupBy("report_id", "key").agg(F.max_by("value", "row_no").alias("value")))


RESTATED = ["gross_core", "net_core", "gross_units", "cancelled_units", "order_count"]
REPORT_HOUR = 10


def sales_restatements(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly totals from the loads known when the week was first reported, against those from all loads.

    A week is reported at ``REPORT_HOUR`` on the Monday after it; a row counts
    towards the first report if it was loaded by then.
    """
    due = F.to_timestamp_ntz(F.date_add(week_start(F.to_date("created_at")), 7).cast("string")) + F.expr(
        f"INTERVAL {REPORT_HOUR} HOURS")

    def weekly(rows: DataFrame, prefix: str) -> DataFrame:
        totals = weekly_sales_summary(order_rollup_with_day(land_order_lines(rows), catalog))
        return totals.select("company_id", "week", *[F.col(c).alias(f"{prefix}_{c}") for c in RESTATED])

    j = weekly(raw.where(F.col("loaded_at") <= due), "first").join(weekly(raw, "current"), ["company_id", "week"], "full")
    differs = [~F.col(f"first_{c}").eqNullSafe(F.col(f"current_{c}")) for c in RESTATED]
    first, current = F.col("first_gross_core").cast("double"), F.col("current_gross_core").cast("double")
    return j.select("company_id", "week", *[f"{side}_{c}" for c in RESTATED for side in ("first", "current")],
                    F.when(first != 0, (current - first) / first * 100.0).alias("gross_change_pct"),
                    reduce(or_, differs).alias("restated"))


def monthly_gross_margin(lines: DataFrame, catalog: DataFrame, unit_values: DataFrame) -> DataFrame:
    """Per company, month, condition and model: units, revenue, cost and margin of uncancelled lines.

    SKUs outside the stock groups are ``other`` without a model; their cost is unknown, hence null.
    """
    groups = F.coalesce(F.col("sku_groups"), F.array().cast("array<string>"))
    condition = (F.when(F.arrays_overlap(groups, F.array(F.lit("stock_new_core"), F.lit("stock_new_segment"))), "new")
                 .when(F.array_contains(groups, "stock_open_box"), "open_box"))
    kinds = catalog.select("sku", condition.alias("condition"), "model").where("condition is not null")
    j = lines.where("cancelled_at is null").join(kinds, "sku", "left")
    sold = (j.groupBy("company_id", month_start("order_date").alias("month"),
                      F.coalesce("condition", F.lit("other")).alias("condition"), "model")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("revenue")))
    cost = sold.join(unit_values.select("model", "condition", "unit_cost"), ["model", "condition"], "left")
    cost = cost.withColumn("cost", (F.col("units") * F.col("unit_cost")).cast(MONEY))
    margin = F.col("revenue") - F.col("cost")
    return cost.select("company_id", "month", "condition", "model", "units", "revenue", "cost",
                       margin.cast(MONEY).alias("margin"),
                       F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double") * 100.0)
                       .alias("margin_pct"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs in the same order with their lift over chance, per company.

    An order's SKUs are gathered once and paired there, so the work follows the
    orders' own sizes and no SKU's orders are ever gathered in one task.
    """
    sold = lines.where("cancelled_at is null and quantity > 0 and trim(sku) != ''")
    orders = sold.groupBy("company_id", "order_name").agg(F.sort_array(F.collect_set("sku")).alias("skus"))
    totals = orders.groupBy("company_id").agg(F.count("*").alias("n_orders"))
    each = orders.select("company_id", F.explode("skus").alias("sku")).groupBy("company_id", "sku").agg(
        F.count("*").alias("n"))
    first = orders.select("company_id", "skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = first.select("company_id", "sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
    both = pairs.groupBy("company_id", "sku_a", "sku_b").agg(F.count("*").alias("orders_both"))
    return (both.join(each.select("company_id", F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")),
                      ["company_id", "sku_a"])
            .join(each.select("company_id", F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")),
                  ["company_id", "sku_b"])
            .join(totals, "company_id")
            .select("company_id", "sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * F.col("n_orders") / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))
