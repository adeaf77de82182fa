"""Stock health over status snapshots: burn rate, runway, reorder flags and their reports.

A company's status reports are numbered 1, 2, ... by report date (``seq``).
All look-backs ("the last four snapshots", "the previous snapshot") are
expressed on ``seq`` and solved with equi-joins or bounded row copies: each
SKU row is copied forward to the at most four report numbers whose window
contains it, then one hash aggregation on (company, sku, seq) assembles the
window.  No window ever spans a company's whole history of SKU rows, so a
company holding a third of the data still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.text import clean_description, without_brand_tail
from opsledger.sources.stock import warehouse_names

DEFAULT_LEAD_WEEKS = 10
WINDOW_SNAPSHOTS = 4
HEALTHY_LABEL = "all inventory healthy"


def report_seq(snapshots: DataFrame) -> DataFrame:
    """(company_id, report_date, seq): a company's distinct report dates numbered from 1."""
    dates = snapshots.select("company_id", "report_date").distinct()
    return dates.withColumn("seq", F.row_number().over(Window.partitionBy("company_id").orderBy("report_date")))


def sku_per_report(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """One quantity per company, report and non-excluded SKU: the last row of the file wins."""
    excluded = catalog.where("is_excluded").select("sku")
    s = snapshots.join(excluded, "sku", "left_anti")
    return (s.groupBy("company_id", "report_date", "sku")
            .agg(F.max_by("qty", "row_no").alias("qty"),
                 F.max_by("description", F.when(F.col("description").isNotNull(), F.col("row_no")))
                 .alias("description")))


def burn_windows(per_sku: DataFrame, seqs: DataFrame, n: int = WINDOW_SNAPSHOTS) -> DataFrame:
    """Burn per company, report seq s >= 2 and SKU present at s.

    The window is seqs max(1, s-n+1)..s with absent SKUs counting 0.  burn =
    sum of positive drops between consecutive snapshots / (window size - 1).
    Each row at seq t is copied to targets t..t+n-1, and one aggregation
    pivots the n values of each window into columns q0 (at s) .. q{n-1}.
    """
    rows = per_sku.join(seqs, ["company_id", "report_date"])
    copies = rows.select("company_id", "sku", "qty", F.col("seq").alias("t"),
                         F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    copies = copies.withColumn("seq", F.col("t") + F.col("k"))
    agg = (copies.groupBy("company_id", "sku", "seq")
           .agg(*[F.max(F.when(F.col("k") == k, F.col("qty"))).alias(f"q{k}") for k in range(n)]))
    present = agg.where(F.col("q0").isNotNull() & (F.col("seq") >= 2))
    s = F.col("seq")
    drops = []
    for k in range(1, n):
        older, newer = F.coalesce(F.col(f"q{k}"), F.lit(0.0)), F.coalesce(F.col(f"q{k - 1}"), F.lit(0.0))
        drops.append(F.when(s - k >= 1, F.greatest(older - newer, F.lit(0.0))).otherwise(F.lit(0.0)))
    intervals = s - F.greatest(F.lit(1), s - (n - 1))
    burn = sum(drops[1:], drops[0]) / intervals
    return (present.join(seqs, ["company_id", "seq"])
            .select("company_id", "report_date", "seq", "sku", F.col("q0").alias("stock"), burn.alias("burn")))


def _flag(runway: Column, lead: Column) -> Column:
    buffer = runway - lead
    return (F.when(runway.isNull(), "OK").when(buffer < 0, "OVERDUE").when(buffer < 1, "THIS WEEK")
            .when(buffer < 4, "SOON").otherwise("OK"))


def inventory_health_seq(snapshots: DataFrame, catalog: DataFrame,
                         default_lead: int = DEFAULT_LEAD_WEEKS) -> DataFrame:
    """inventory_health with the report ``seq`` kept for the look-back reports."""
    per_sku = sku_per_report(snapshots, catalog)
    seqs = report_seq(per_sku)
    measured = burn_windows(per_sku, seqs)
    # Catalog SKUs absent from a report are added with zero stock and burn: the result holds every SKU in every report.
    reports = seqs.where(F.col("seq") >= 2)
    listed = reports.crossJoin(catalog.select("sku").distinct())
    added = (listed.join(measured.select("company_id", "seq", "sku"), ["company_id", "seq", "sku"], "left_anti")
             .select("company_id", "report_date", "seq", "sku", F.lit(0.0).alias("stock"),
                     F.lit(0.0).alias("burn")))
    allrows = measured.unionByName(added)
    cat = catalog.select("sku", F.col("product_name").alias("cat_name"), F.col("is_priority").alias("cat_pri"),
                         F.col("lead_time_weeks").alias("cat_lead"))
    h = allrows.join(cat, "sku", "left")
    stock, burn = F.col("stock"), F.col("burn")
    runway = F.when((stock > 0) & (burn > 0), stock / burn)
    lead = F.coalesce(F.col("cat_lead"), F.lit(default_lead)).cast("int")
    h = h.select("company_id", "report_date", "seq", "sku",
                 F.coalesce("cat_name", "sku").alias("product_name"),
                 F.coalesce("cat_pri", F.lit(False)).alias("is_priority"),
                 "stock", "burn", runway.alias("runway_weeks"),
                 F.date_add("report_date", F.bround(runway * 7, 0).cast("int")).alias("stockout_date"),
                 lead.alias("lead_time_weeks"), _flag(runway, lead).alias("reorder_flag"))
    prior = h.select("company_id", "sku", (F.col("seq") + 1).alias("seq"), F.col("burn").alias("prior_burn"))
    h = h.join(prior, ["company_id", "sku", "seq"], "left")
    p = F.col("prior_burn")
    velocity = F.when(p.isNotNull() & (p != 0), F.bround((burn - p) / p * 100.0, 0).cast("bigint"))
    return h.select(*[c for c in h.columns if c != "prior_burn"], p.alias("prior_burn"),
                    velocity.alias("velocity_pct"), F.coalesce(p == 0, F.lit(False)).alias("velocity_new"))


HEALTH_COLUMNS = ["company_id", "report_date", "sku", "product_name", "is_priority", "stock", "burn",
                  "runway_weeks", "stockout_date", "lead_time_weeks", "reorder_flag", "velocity_pct",
                  "velocity_new"]


def inventory_health(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per company, status report (seq >= 2) and SKU: stock, burn, runway, stockout, flag, velocity."""
    return inventory_health_seq(snapshots, catalog).select(*HEALTH_COLUMNS)


def health_history_snapshot(health: DataFrame) -> DataFrame:
    """The per-period record kept in history: burn rounded to 1 dp (half to even)."""
    return health.select("company_id", "report_date", "sku", "product_name", "stock",
                         F.bround("burn", 1).alias("burn"), "reorder_flag")


def product_names(snapshots: DataFrame, catalog: DataFrame, brand_tails: list[str] | None = None) -> DataFrame:
    """A name for every SKU that a company has stocked, and where it comes from.

    The catalog's name comes first, then the warehouse's newest description, cleaned and
    without a brand of ``brand_tails`` that it repeats at its end, then the SKU itself.
    """
    described = warehouse_names(snapshots).withColumn(
        "warehouse_name", without_brand_tail(clean_description("description"), brand_tails))
    return (snapshots.select("company_id", "sku").distinct()
            .join(described, ["company_id", "sku"], "left")
            .join(catalog.select("sku", F.col("product_name").alias("catalog_name")), "sku", "left")
            .select("company_id", "sku", F.coalesce("catalog_name", "warehouse_name", "sku").alias("product_name"),
                    "warehouse_name", F.when(F.col("catalog_name").isNotNull(), "catalog")
                    .when(F.col("warehouse_name").isNotNull(), "warehouse").otherwise("sku").alias("name_source")))


def _ranked(df: DataFrame, order: list, k: int | None, keys=("company_id", "report_date")) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    r = df.withColumn("rank", F.row_number().over(w))
    return r.where(F.col("rank") <= k) if k is not None else r


def active_items(health: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows worth showing: rounded burn > 0, stock >= 20, or a priority or modelled catalog SKU."""
    listed = catalog.where(F.col("is_priority") | F.col("model").isNotNull()).select(
        "sku", F.lit(True).alias("_listed"))
    h = health.join(listed, "sku", "left")
    keep = (F.bround("burn", 1) > 0) | (F.col("stock") >= 20) | F.coalesce("_listed", F.lit(False))
    return (_ranked(h.where(keep), [F.desc("burn"), "sku"], None)
            .select("company_id", "report_date", "rank", "sku", "product_name", "stock", "burn", "reorder_flag"))


def priority_items(health: DataFrame) -> DataFrame:
    return health.where("is_priority").select(
        "company_id", "report_date", "sku", "product_name", "stock", "burn", "stockout_date", "reorder_flag",
        "velocity_pct")


def reorder_queue(health: DataFrame) -> DataFrame:
    """Items not OK in urgency order; 'now' for urgent, 'next' for the first SOON when none is urgent."""
    severity = F.when(F.col("reorder_flag") == "OVERDUE", 1).when(F.col("reorder_flag") == "THIS WEEK", 2).otherwise(3)
    q = health.where(F.col("reorder_flag") != "OK").withColumn("_sev", severity)
    q = _ranked(q, ["_sev", "stockout_date", "sku"], None)
    report = Window.partitionBy("company_id", "report_date")
    urgent = F.count_if(F.col("_sev") <= 2).over(report)
    first_soon = F.min(F.when(F.col("_sev") == 3, F.col("rank"))).over(report)
    action = (F.when(F.col("_sev") <= 2, "now")
              .when((urgent == 0) & (F.col("rank") == first_soon), "next").otherwise("watch"))
    return q.select("company_id", "report_date", "rank", "sku", "product_name", "reorder_flag", "stockout_date",
                    action.alias("action"))


def velocity_movers(health_seq: DataFrame, k: int = 5) -> DataFrame:
    m = health_seq.where(F.col("velocity_pct").isNotNull())
    return (_ranked(m, [F.desc(F.abs("velocity_pct")), "sku"], k)
            .select("company_id", "report_date", "rank", "sku", F.col("prior_burn").alias("old_burn"),
                    F.col("burn").alias("new_burn"), "velocity_pct"))


def dead_stock(health: DataFrame, k: int = 5, min_stock: float = 100, max_weeks: float = 52) -> DataFrame:
    d = health.where((F.col("stock") > min_stock) & ((F.col("runway_weeks") > max_weeks) | (F.col("burn") <= 0)))
    return (_ranked(d, [F.desc("stock"), "sku"], k)
            .select("company_id", "report_date", "rank", "sku", "stock", "burn", "runway_weeks"))


def critical_reorders(health: DataFrame, k: int = 3) -> DataFrame:
    """Count of OVERDUE / THIS WEEK rows per report and the first k product names by burn."""
    urgent = F.col("reorder_flag").isin("OVERDUE", "THIS WEEK")
    counts = (health.groupBy("company_id", "report_date")
              .agg(F.count_if(urgent).cast("bigint").alias("critical_count")))
    first = (_ranked(health.where(urgent), [F.desc("burn"), "sku"], k)
             .groupBy("company_id", "report_date")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "product_name"))).alias("_first")))
    names = F.array_join(F.transform("_first", lambda x: x["product_name"]), ", ")
    return (counts.join(first, ["company_id", "report_date"], "left")
            .select("company_id", "report_date", "critical_count",
                    F.when(F.col("critical_count") == 0, F.lit(HEALTHY_LABEL)).otherwise(names).alias("names")))


def stock_drop_alerts(snapshots: DataFrame, catalog: DataFrame, k: int = 5, threshold: float = -40.0) -> DataFrame:
    """Stock change against report seq max(s-4, 1), for SKUs in both; below -40% is an alert.

    The old stock comes from the snapshots themselves, as health rows start at the second report.
    """
    cur = inventory_health_seq(snapshots, catalog).withColumn("base_seq", F.greatest(F.col("seq") - 4, F.lit(1)))
    per_sku = sku_per_report(snapshots, catalog)
    base = per_sku.join(report_seq(per_sku), ["company_id", "report_date"]).select(
        "company_id", "sku", F.col("seq").alias("base_seq"), F.col("qty").alias("old_stock"))
    j = cur.join(base, ["company_id", "sku", "base_seq"]).where(F.col("old_stock") > 0)
    j = j.withColumn("change_pct", (F.col("stock") - F.col("old_stock")) / F.col("old_stock") * 100.0)
    return (_ranked(j.where(F.col("change_pct") < threshold), [F.desc("burn"), "sku"], k)
            .select("company_id", "report_date", "rank", "sku", "old_stock", "stock", "change_pct"))


def burn_trends(health_seq: DataFrame, k: int = 5, threshold: float = 15.0, lookback: int = 4) -> DataFrame:
    """Burn against the SKU's mean burn over seqs s-4..s-1; reports need at least 2 earlier seqs.

    Earlier seqs are counted over the company's reports (seq starts at 2 in
    health rows, so "at least 2 earlier" means s >= 3).  Each row is copied
    forward to the next ``lookback`` seqs and averaged there.
    """
    fwd = health_seq.select("company_id", "sku", "burn",
                            F.explode(F.sequence(F.col("seq") + 1, F.col("seq") + lookback)).alias("seq"))
    prior = fwd.groupBy("company_id", "sku", "seq").agg(F.avg("burn").alias("prior_mean"))
    j = health_seq.where(F.col("seq") >= 3).join(prior, ["company_id", "sku", "seq"])
    change = (F.col("burn") - F.col("prior_mean")) / F.col("prior_mean") * 100.0
    t = j.where((F.col("burn") > 0) & (F.col("prior_mean") > 0)).withColumn("change_pct", change)
    t = t.where(F.abs("change_pct") > threshold)
    return (_ranked(t, [F.desc("burn"), "sku"], k)
            .select("company_id", "report_date", "rank", "sku", "burn", "prior_mean", "change_pct",
                    F.when(F.col("change_pct") > 0, "accelerating").otherwise("decelerating").alias("trend")))


def monthly_burn_changes(snapshots: DataFrame, catalog: DataFrame, k: int = 6, threshold: float = 10.0) -> DataFrame:
    """Monthly burn (positive drops whose later snapshot falls in the month) against the previous month."""
    per_sku = sku_per_report(snapshots, catalog)
    seqs = report_seq(per_sku)
    rows = per_sku.join(seqs, ["company_id", "report_date"])
    max_seq = seqs.groupBy("company_id").agg(F.max("seq").alias("max_seq"))
    as_cur = rows.select("company_id", "sku", "seq", F.col("qty").alias("cur"), F.lit(None).cast("double").alias("prev"))
    as_prev = (rows.join(max_seq, "company_id").where(F.col("seq") < F.col("max_seq"))
               .select("company_id", "sku", (F.col("seq") + 1).alias("seq"), F.lit(None).cast("double").alias("cur"),
                       F.col("qty").alias("prev")))
    pairs = (as_cur.unionByName(as_prev).where(F.col("seq") >= 2)
             .groupBy("company_id", "sku", "seq").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev")))
    drop = F.greatest(F.coalesce("prev", F.lit(0.0)) - F.coalesce("cur", F.lit(0.0)), F.lit(0.0))
    monthly = (pairs.join(seqs, ["company_id", "seq"])
               .groupBy("company_id", F.trunc("report_date", "month").alias("month"), "sku")
               .agg(F.sum(drop).alias("monthly_burn")))
    prev = monthly.select("company_id", "sku", F.add_months("month", 1).alias("month"),
                          F.col("monthly_burn").alias("prev_burn"))
    j = monthly.join(prev, ["company_id", "sku", "month"]).where((F.col("monthly_burn") > 0) & (F.col("prev_burn") > 0))
    j = j.withColumn("change_pct", (F.col("monthly_burn") - F.col("prev_burn")) / F.col("prev_burn") * 100.0)
    j = j.where(F.abs("change_pct") > threshold)
    return (_ranked(j, [F.desc("monthly_burn"), "sku"], k, keys=("company_id", "month"))
            .select("company_id", "month", "rank", "sku", "prev_burn", "monthly_burn", "change_pct",
                    F.when(F.col("change_pct") > 0, "up").otherwise("down").alias("direction")))
