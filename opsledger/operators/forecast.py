"""Weekly demand per SKU over its supplier's lead time, with a backtest of the same method.

The forecast is the mean of the last weeks before it.  How many weeks is chosen per
company: those that would have come closest over the ten weeks just before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.columns import week_start

MEAN_WEEKS = (4, 13, 26)
TEST_WEEKS = 10
DEFAULT_LEAD_WEEKS = 10
SKU = ["company_id", "sku"]


def weekly_units(lines: DataFrame) -> DataFrame:
    """Units sold per company, SKU and week, and the newest order date among all lines, cancelled ones too."""
    sold = F.when(F.col("cancelled_at").isNull(), F.col("quantity"))
    return lines.groupBy(*SKU, week_start("order_date").alias("week")).agg(
        F.coalesce(F.sum(sold), F.lit(0)).alias("units"), F.max("order_date").alias("last_date"))


def _weeks(start: Column, n: Column | int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n) - 1), lambda i: F.date_add(start, (7 * i).cast("int")))


def _means(units: DataFrame, origins: list) -> DataFrame:
    """Mean weekly units before each origin, for every SKU sold before it: one row per number of weeks.

    A SKU that is newer than that is averaged over the weeks since its first sale.
    """
    pairs = F.array(*[F.struct(F.lit(o).alias("origin"), F.lit(n).alias("weeks")) for o in origins for n in MEAN_WEEKS])
    rows = units.where("units > 0").select("*", F.inline(pairs)).where(F.col("week") < F.col("origin"))
    recent = F.col("week") >= F.date_sub("origin", 7 * F.col("weeks"))
    on_sale = F.datediff("origin", F.min("week")) / 7
    return rows.groupBy(*SKU, "origin", "weeks").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / F.least("weeks", on_sale)).alias("predicted_units"))


def _best_weeks(means: DataFrame, units: DataFrame, origins: list) -> DataFrame:
    """Per company and origin, the number of weeks whose mean came closest over the weeks up to that origin."""
    sold = units.select(*SKU, "week", "units", F.explode(F.array(*origins)).alias("origin")).where(
        (F.col("week") >= F.col("origin")) & (F.col("week") < F.date_add("origin", 7 * TEST_WEEKS))).drop("week")
    predicted = F.col("predicted_units")
    # A week without a row has no units, so it misses by the prediction itself.
    error = F.first("predicted_units") * TEST_WEEKS + F.coalesce(F.sum(F.abs(predicted - F.col("units")) - predicted), F.lit(0.0))
    by_sku = means.join(sold, [*SKU, "origin"], "left").groupBy(*SKU, "origin", "weeks").agg(error.alias("error"))
    total = by_sku.groupBy("company_id", "origin", "weeks").agg(F.sum("error").alias("error"))
    return total.groupBy("company_id", F.date_add("origin", 7 * TEST_WEEKS).alias("origin")).agg(
        F.min_by("weeks", F.struct("error", "weeks")).alias("weeks"))


def demand_forecast(units: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted units per company, SKU and week.

    ``units`` comes from :func:`weekly_units` and is read several times, so store it
    first.  ``forecast`` rows start in the week after the last whole one and cover the
    SKU's lead time; ``backtest`` rows cover the ten weeks before, predicted from what was known then,
    beside what was sold.  A company without ten weeks to choose by uses the longest mean.
    """
    last = units.agg(F.date_trunc("week", F.date_add(F.max("last_date"), 1)).cast("date").alias("d"))
    units = units.where("trim(sku) != ''").select(*SKU, "week", "units")
    end = last.first().d
    origins = [F.date_sub(F.lit(end).cast("date"), 7 * TEST_WEEKS * i) for i in range(3)]
    means = _means(units, origins)
    longest = max(MEAN_WEEKS)
    chosen = (means.where(F.col("origin") >= origins[1])
              .join(_best_weeks(means, units, origins).withColumnRenamed("weeks", "best"), ["company_id", "origin"], "left")
              .where(F.col("weeks") == F.coalesce("best", F.lit(longest))))
    lead = F.coalesce("lead_time_weeks", F.lit(DEFAULT_LEAD_WEEKS))
    ahead = (chosen.where(F.col("origin") == origins[0]).join(catalog.select("sku", "lead_time_weeks"), "sku", "left")
             .where(lead > 0)
             .select(*SKU, F.explode(_weeks(F.col("origin"), lead)).alias("week"), F.lit("forecast").alias("kind"),
                     "predicted_units", F.lit(None).cast("bigint").alias("actual_units")))
    past = (chosen.where(F.col("origin") == origins[1])
            .select(*SKU, "predicted_units", F.explode(_weeks(F.col("origin"), TEST_WEEKS)).alias("week"))
            .join(units, [*SKU, "week"], "left")
            .select(*SKU, "week", F.lit("backtest").alias("kind"), "predicted_units",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units")))
    return ahead.unionByName(past)
