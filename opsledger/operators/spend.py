"""Spend operators over the common transaction table.

Weekly and monthly totals are aggregated to one row per company and period
first; every window afterwards is partitioned by company over those period
rows, so window sizes are bounded by the number of periods, not by the
number of transactions.  Top-k windows use ``row_number() <= k``, which
Spark plans with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.columns import month_start, week_start
from opsledger.functions.text import title_case, vendor_key
from opsledger.operators.medians import earlier_medians

MONEY = "decimal(38,2)"
ANCHOR = 3


def with_week(txns: DataFrame) -> DataFrame:
    return txns.withColumn("week", week_start("txn_date"))


def vendor_keys(txns: DataFrame) -> DataFrame:
    return txns.select("company_id", "source", "txn_id", "description",
                       vendor_key("description").alias("vendor_key"))


def company_week_spine(periods: DataFrame) -> DataFrame:
    """Every week from each company's first to last week present in ``periods``."""
    bounds = periods.groupBy("company_id").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    return bounds.select("company_id",
                         F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))


def weekly_spend_summary(txns: DataFrame) -> DataFrame:
    """Weekly total, count and largest charge on a dense week spine, with the previous week's total."""
    weekly = (with_week(txns).groupBy("company_id", "week")
              .agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("txn_count"),
                   F.max("amount").alias("largest")))
    spine = company_week_spine(weekly)
    dense = (spine.join(weekly, ["company_id", "week"], "left")
             .select("company_id", "week",
                     F.coalesce("total_spend", F.lit(0)).cast(MONEY).alias("total_spend"),
                     F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                     F.col("largest").cast("decimal(18,2)").alias("largest")))
    w = Window.partitionBy("company_id").orderBy("week")
    prev = F.coalesce(F.lag("total_spend", 1).over(w), F.lit(0)).cast(MONEY)
    out = dense.withColumn("prev_week_spend", prev)
    change = (F.col("total_spend") - F.col("prev_week_spend")).cast(MONEY)
    return out.select(
        "company_id", "week", "total_spend", "txn_count", "largest", "prev_week_spend",
        change.alias("change"),
        F.when(F.col("prev_week_spend") > 0,
               change.cast("double") / F.col("prev_week_spend").cast("double") * 100.0).alias("pct_change"),
    )


def spend_by_source(txns: DataFrame) -> DataFrame:
    return (with_week(txns).groupBy("company_id", "week", "source")
            .agg(F.round(F.sum("amount"), 2).cast(MONEY).alias("total"),
                 F.count(F.lit(1)).cast("bigint").alias("txn_count")))


def _anchors(text) -> F.Column:
    """Every piece of a text of up to ``ANCHOR`` characters, the empty one too."""
    return F.expr(f"array_distinct(flatten(transform(sequence(0, {ANCHOR}), "
                  f"n -> transform(sequence(1, greatest(length({text}), 1)), i -> substring({text}, i, n)))))")


def categorize(txns_with_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Category per transaction from vendor-pattern rules (lowest priority, then lowest rule_id).

    Only the distinct vendor keys are matched.  A pattern can stand only where its first
    characters do, so keys meet rules by these in an equi-join, whatever the number of
    rules, and the whole pattern is checked there.
    """
    keys = txns_with_keys.select("vendor_key").distinct().select("vendor_key", F.explode(_anchors("vendor_key")).alias("anchor"))
    begun = rules.withColumn("anchor", F.substring("pattern", 1, ANCHOR))
    matched = (keys.join(begun, "anchor").where(F.instr("vendor_key", F.col("pattern")) > 0)
               .groupBy("vendor_key")
               .agg(F.min_by("category", F.struct("priority", "rule_id")).alias("rule_category")))
    return (txns_with_keys.join(matched, "vendor_key", "left")
            .withColumn("category", F.coalesce("rule_category", "category")).drop("rule_category"))


def spend_by_category(txns: DataFrame, rules: DataFrame) -> DataFrame:
    """Weekly total, count and share per category, plus a 'TOTAL' row per week (rank 0)."""
    t = categorize(with_week(txns).withColumn("vendor_key", vendor_key("description")), rules)
    per_cat = (t.groupBy("company_id", "week", "category")
               .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).cast("bigint").alias("txn_count")))
    wk = Window.partitionBy("company_id", "week")
    week_total = F.sum("total").over(wk)
    ranked = per_cat.select(
        "company_id", "week", "category", "total", "txn_count",
        F.when(week_total != 0, F.col("total").cast("double") / week_total.cast("double") * 100.0).alias("share"),
        F.row_number().over(wk.orderBy(F.desc("total"), "category")).alias("rank"))
    totals = (per_cat.groupBy("company_id", "week")
              .agg(F.sum("total").cast(MONEY).alias("total"), F.sum("txn_count").cast("bigint").alias("txn_count"))
              .select("company_id", "week", F.lit("TOTAL").alias("category"), "total", "txn_count",
                      F.lit(100.0).alias("share"), F.lit(0).alias("rank")))
    return ranked.unionByName(totals)


def _exact_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group (mean of the middle two for an even count).

    Counts each distinct value first (a partial aggregation), then walks the
    sorted distinct values of each group with a running count.  The window
    sorts with spill, so a hot group never has to fit in one buffer.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    run = counts.select(
        *keys, value,
        F.sum("_n").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(w).alias("_total"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    return (run.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
                 F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
            .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median")))


CADENCES = [(6, 8, "weekly"), (13, 16, "biweekly"), (25, 35, "monthly"), (85, 95, "quarterly")]


def recurring_subscriptions(txns: DataFrame, min_hits: int = 2, max_spread: float = 0.3) -> DataFrame:
    """Recurring vendor charges: enough hits, stable amounts, cadence from the mean gap."""
    t = txns.withColumn("vendor_key", vendor_key("description")).where(F.col("vendor_key") != "")
    t = t.withColumn("amt", F.col("amount").cast("double"))
    keys = ["company_id", "vendor_key"]
    stats = (t.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("occurrences"), F.min("amt").alias("lo"), F.max("amt").alias("hi"),
                  F.sum("amount").cast(MONEY).alias("total"),
                  F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
             .where(F.col("occurrences") >= min_hits))
    med = _exact_median(t.join(stats.select(*keys), keys, "left_semi"), keys, "amt")
    s = stats.join(med, keys)
    s = s.where((F.col("median") > 0) & ((F.col("hi") - F.col("lo")) / F.col("median") <= max_spread))
    gap = F.datediff("last", "first") / (F.col("occurrences") - 1)
    cadence = None
    for lo, hi, name in CADENCES:
        cond = (gap >= lo) & (gap <= hi)
        cadence = F.when(cond, name) if cadence is None else cadence.when(cond, name)
    w = Window.partitionBy("company_id").orderBy(F.desc("total"), "vendor_key")
    return s.select(
        "company_id", "vendor_key", title_case("vendor_key").alias("vendor"),
        F.col("occurrences").cast("bigint"),
        F.bround("median", 2).alias("median_amount"),
        F.bround(gap, 1).alias("mean_gap_days"),
        cadence.otherwise("irregular").alias("cadence"),
        "total",
        F.row_number().over(w).alias("rank"))


def duplicate_charges(txns: DataFrame) -> DataFrame:
    """Same vendor key and amount charged more than once in one week."""
    t = with_week(txns).withColumn("vendor_key", vendor_key("description"))
    return (t.groupBy("company_id", "week", "vendor_key", "amount")
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"),
                 F.sort_array(F.collect_set("source")).alias("sources"))
            .where(F.col("occurrences") > 1))


def spend_spikes(txns: DataFrame, min_hits: int = 2, factor: float = 3) -> DataFrame:
    """Charges above ``factor`` times what the company usually paid that vendor on earlier days.

    The usual amount is the exact median of at least ``min_hits`` earlier charges.  Charges
    are counted by vendor, day and amount first.  Amounts are compared in whole cents.
    """
    keys = ["company_id", "vendor_key", "txn_date", "amount"]
    keyed = with_week(txns).withColumn("vendor_key", vendor_key("description")).where("vendor_key != ''")
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("cents", (F.col("amount") * 100).cast("bigint"))
    spikes = (earlier_medians(counts, ["company_id", "vendor_key"], "txn_date", "cents", "n")
              .where((F.col("earlier") >= min_hits) & (F.col("cents") > F.col("usual") * factor))
              .withColumnRenamed("earlier", "earlier_charges"))
    return keyed.join(spikes.select(*keys, "earlier_charges", "usual", "cents"), keys).select(
        "company_id", "source", "txn_id", "week", "txn_date", "vendor_key", "amount", (F.col("usual") / 100).alias("usual_amount"),
        "earlier_charges", (F.col("cents") / F.col("usual")).alias("ratio"))


def large_transactions(txns: DataFrame, threshold=1000) -> DataFrame:
    return (with_week(txns).where(F.col("amount") > F.lit(threshold))
            .select("company_id", "source", "txn_id", "week", "txn_date", "description", "amount", "category"))


def top_vendors(txns: DataFrame, k: int = 10, saved: int = 5) -> DataFrame:
    """Weekly top-k descriptions (raw text) by total, with count and mean; the top ``saved`` are flagged."""
    per = (with_week(txns).where(F.col("description").isNotNull())
           .groupBy("company_id", "week", "description")
           .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).cast("bigint").alias("txn_count")))
    w = Window.partitionBy("company_id", "week").orderBy(F.desc("total"), "description")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company_id", "week", "rank", "description", "total", "txn_count",
                    (F.col("total").cast("double") / F.col("txn_count")).alias("mean"),
                    (F.col("rank") <= saved).alias("saved")))


def top_transactions(txns: DataFrame, k: int = 50, log_k: int = 20, large=1000) -> DataFrame:
    w = Window.partitionBy("company_id", "week").orderBy(F.desc("amount"), "txn_date", "source", "txn_id")
    return (with_week(txns).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company_id", "week", "rank", "source", "txn_id", "txn_date", "description", "amount",
                    (F.col("amount") >= F.lit(large)).alias("is_large"),
                    (F.col("rank") <= log_k).alias("in_log")))


def recurring_top_vendors(top: DataFrame, lookback: int = 4, min_weeks: int = 2, min_hits: int = 2,
                          k: int = 3) -> DataFrame:
    """Descriptions that keep appearing in the saved weekly top five.

    Weeks with saved vendors are numbered per company; each saved row is
    copied forward to the next ``lookback`` numbered weeks and counted there,
    an equi-join replacing a scan of earlier weeks.
    """
    saved = top.where("saved").select("company_id", "week", "description")
    weeks = saved.select("company_id", "week").distinct()
    seq = weeks.withColumn("seq", F.row_number().over(Window.partitionBy("company_id").orderBy("week")))
    s = saved.join(seq, ["company_id", "week"])
    forward = s.select("company_id", "description",
                       F.explode(F.sequence(F.col("seq") + 1, F.col("seq") + lookback)).alias("target"))
    counts = (forward.groupBy("company_id", "target", "description")
              .agg(F.count(F.lit(1)).cast("bigint").alias("appearances"))
              .where(F.col("appearances") >= min_hits))
    targets = seq.where(F.col("seq") > min_weeks).select("company_id", F.col("seq").alias("target"), "week")
    w = Window.partitionBy("company_id", "target").orderBy(F.desc("appearances"), "description")
    return (counts.join(targets, ["company_id", "target"])
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company_id", "week", "rank", "description", "appearances"))


def spend_same_week_last_month(weekly: DataFrame) -> DataFrame:
    base = weekly.select("company_id", F.date_add("week", 28).alias("week"), F.col("total_spend").alias("baseline"))
    j = weekly.select("company_id", "week", "total_spend").join(base, ["company_id", "week"])
    return j.select("company_id", "week", "total_spend", "baseline",
                    F.when(F.col("baseline") > 0,
                           (F.col("total_spend") - F.col("baseline")).cast("double")
                           / F.col("baseline").cast("double") * 100.0).otherwise(0.0).alias("change_pct"))


def spend_trends(weekly: DataFrame) -> DataFrame:
    w = Window.partitionBy("company_id").orderBy("week")
    prior = w.rowsBetween(-4, -1)
    total = F.col("total_spend").cast("double")
    n = F.count(F.lit(1)).over(prior)
    mean = F.avg(total).over(prior)
    newest = F.lag(total, 1).over(w)
    oldest = F.first(total).over(prior)
    out = weekly.select(
        "company_id", "week", n.alias("_n"), mean.alias("prior_mean"),
        F.when(mean > 0, (total - mean) / mean * 100.0).otherwise(0.0).alias("vs_mean_pct"),
        F.when(n >= 3, F.when(newest > oldest, "increasing").otherwise("decreasing")).alias("direction"))
    return out.where(F.col("_n") >= 1).drop("_n")


def monthly_spend_trends(txns: DataFrame) -> DataFrame:
    m = (txns.groupBy("company_id", month_start("txn_date").alias("month"))
         .agg(F.sum("amount").cast(MONEY).alias("total_spend"), F.count(F.lit(1)).cast("bigint").alias("txn_count")))
    w = Window.partitionBy("company_id").orderBy("month")
    prior = w.rowsBetween(-3, -1)
    mean = F.avg(F.col("total_spend").cast("double")).over(prior)
    n = F.count(F.lit(1)).over(prior)
    last_total = F.lag("total_spend", 1).over(w)
    return m.select(
        "company_id", "month", "total_spend", "txn_count", mean.alias("prior_mean"),
        F.when(mean > 0, (F.col("total_spend").cast("double") - mean) / mean * 100.0).alias("vs_mean_pct"),
        F.when(n >= 2, F.col("total_spend") > last_total).alias("increasing"),
        last_total.alias("last_total"), F.lag("txn_count", 1).over(w).alias("last_count"))


def weekly_cash_balance(bank_pages: DataFrame) -> DataFrame:
    """Latest non-null balance per company and fetch week (latest fetched_at, then highest page_id).

    Reduces pages to one row per company and week before any window, so the
    as-of lookup below never sorts raw pages.
    """
    p = bank_pages.where(F.col("current_balance").isNotNull())
    return (p.groupBy("company_id", week_start(F.to_date("fetched_at")).alias("week"))
            .agg(F.max_by("current_balance", F.struct("fetched_at", "page_id")).alias("balance")))


def cash_runway(weekly: DataFrame, bank_pages: DataFrame, as_of_weeks: int = 4) -> DataFrame:
    """Weeks of cash per company week: latest balance fetched before week end over mean burn.

    The balance for week w is the one on the latest page fetched before
    w + 7 days, i.e. the latest page of any fetch week <= w: an as-of lookup
    done with ``last(ignorenulls)`` over the union of weeks and balances.
    """
    bal = weekly_cash_balance(bank_pages)
    w = Window.partitionBy("company_id").orderBy("week")
    burn = F.avg(F.col("total_spend").cast("double")).over(w.rowsBetween(-as_of_weeks, 0))
    spend = weekly.select("company_id", "week", burn.alias("weekly_burn"), F.lit(None).cast("double").alias("balance"),
                          F.lit(1).alias("_is_week"))
    events = spend.unionByName(bal.select("company_id", "week", F.lit(None).cast("double").alias("weekly_burn"),
                                          "balance", F.lit(0).alias("_is_week")))
    asof = Window.partitionBy("company_id").orderBy("week", "_is_week").rowsBetween(Window.unboundedPreceding, 0)
    j = events.withColumn("cash_balance", F.last("balance", ignorenulls=True).over(asof)).where("_is_week = 1")
    ratio = F.col("cash_balance") / F.col("weekly_burn")
    return (j.where((F.col("cash_balance") > 0) & (F.col("weekly_burn") > 0))
            .select("company_id", "week", "cash_balance", "weekly_burn",
                    F.bround(ratio, 1).alias("weeks_remaining"),
                    F.date_add(F.date_add("week", 7), F.bround(ratio * 7, 0).cast("int")).alias("runout_date")))


def pack_period_snapshot(weekly: DataFrame, top: DataFrame, by_source: DataFrame, runway: DataFrame) -> DataFrame:
    """One history record per company week: totals, vendor and source maps, runway struct."""
    keys = ["company_id", "week"]
    tv = (top.where("saved").groupBy(*keys)
          .agg(F.map_from_entries(F.collect_list(F.struct("description", F.col("total").cast("double"))))
               .alias("top_vendors")))
    bs = (by_source.groupBy(*keys)
          .agg(F.map_from_entries(F.collect_list(F.struct("source", F.col("total").cast("double"))))
               .alias("by_source")))
    rw = runway.select(*keys, F.struct("cash_balance", "weekly_burn", "weeks_remaining", "runout_date").alias("runway"))
    empty = F.create_map().cast("map<string,double>")
    return (weekly.select(*keys, F.col("total_spend").cast("double"), F.col("prev_week_spend").cast("double"),
                          "txn_count")
            .join(tv, keys, "left").join(bs, keys, "left").join(rw, keys, "left")
            .select(*keys, "total_spend", "prev_week_spend", "txn_count",
                    F.coalesce("top_vendors", empty).alias("top_vendors"),
                    F.coalesce("by_source", empty).alias("by_source"), "runway"))


def unpack_vendor_map(packed: DataFrame) -> DataFrame:
    """Flatten the vendor map back to (company_id, week, description, total) rows."""
    return packed.select("company_id", "week", F.explode("top_vendors").alias("description", "total"))


def unpack_source_map(packed: DataFrame) -> DataFrame:
    return packed.select("company_id", "week", F.explode("by_source").alias("source", "total"))
