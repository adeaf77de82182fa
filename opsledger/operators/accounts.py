"""Monthly profit and loss, and how complete the data behind weekly reports was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.columns import month_start, week_start
from opsledger.functions.text import vendor_key
from opsledger.operators.sales import MONEY, monthly_gross_margin
from opsledger.operators.spend import categorize

SOLD_COLUMNS = ["company_id", "order_name", "order_date", "cancelled_at", "sku", "price", "quantity", "discount_amount", "shipping"]
SALES_ITEMS = ["revenue", "uncosted_revenue", "production_cost", "discounts", "shipping", "gross_profit", "result"]
RUN_AFTER = "INTERVAL '7 10' DAY TO HOUR"
FEEDS = ["orders", "card", "bank", "shipped", "received", "status"]


def monthly_profit_and_loss(lines: DataFrame, catalog: DataFrame, unit_values: DataFrame, txns: DataFrame,
                            rules: DataFrame) -> DataFrame:
    """What each company earned and spent per month, one row per item, and per category for spend.

    Sales count without cancelled lines.  Goods of unknown cost add revenue but no cost;
    ``uncosted_revenue`` says how much revenue that is.  Shipping stands on every line of an
    order and counts once.  Purchases of stock count as spend like all other charges.
    """
    keys = ["company_id", "month"]
    goods = monthly_gross_margin(lines, catalog, unit_values).groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("production_cost"),
        F.sum(F.when(F.col("cost").isNull(), F.col("revenue"))).alias("uncosted_revenue"))
    orders = (lines.where("cancelled_at is null").groupBy("company_id", month_start("order_date").alias("month"), "order_name")
              .agg(F.sum("discount_amount").alias("discounts"), F.max("shipping").alias("shipping"))
              .groupBy(*keys).agg(F.sum("discounts").alias("discounts"), F.sum("shipping").alias("shipping")))
    spend = (categorize(txns.withColumn("vendor_key", vendor_key("description")), rules)
             .groupBy("company_id", month_start("txn_date").alias("month"), "category").agg(F.sum("amount").cast(MONEY).alias("amount")))
    months = goods.join(orders, keys, "full").join(spend.groupBy(*keys).agg(F.sum("amount").alias("spend")), keys, "full")
    known = ["revenue", "uncosted_revenue", "production_cost", "discounts", "shipping", "spend"]
    months = months.select(*keys, *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in known])
    months = months.withColumn("gross_profit", F.expr("revenue - discounts + shipping - production_cost").cast(MONEY))
    months = months.withColumn("result", (F.col("gross_profit") - F.col("spend")).cast(MONEY))
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("amount")) for c in SALES_ITEMS]))
    return (months.select(*keys, items.alias("i")).select(*keys, "i.item", F.lit("").alias("category"), "i.amount")
            .unionByName(spend.select(*keys, F.lit("spend").alias("item"), "category", "amount")))


def order_landings(order_lines: DataFrame) -> DataFrame:
    """When each order line was first loaded, with the date that its newest load gives: company_id, day, landed_at."""
    newest = F.max_by(F.struct("company_id", F.to_date("created_at").alias("day")), "loaded_at")
    return (order_lines.groupBy("line_id").agg(newest.alias("line"), F.min("loaded_at").alias("landed_at"))
            .select("line.*", "landed_at"))


def report_readiness(orders: DataFrame, spend: DataFrame, flows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How much of each week's data had landed when its report ran, on the next Monday at ten.

    ``orders`` and ``spend`` hold one row per item with its day and ``landed_at``, ``flows`` one
    per accepted daily file, of which a week should have seven.  A week's stock is known from one
    readable status file, dated from its Tuesday to the next Monday.
    """
    keys = ["company_id", "week", "feed"]
    on_time = F.count_if(F.col("landed_at") <= F.col("week").cast("timestamp_ntz") + F.expr(RUN_AFTER)).alias("on_time")

    def landed(rows: DataFrame, feed, day, items) -> DataFrame:
        return (rows.withColumn("week", week_start(day)).withColumn("feed", feed).groupBy(*keys)
                .agg(items.alias("items"), on_time))

    status = (snapshots.groupBy("company_id", week_start(F.date_sub("report_date", 1)).alias("day"))
              .agg(F.min("arrived_at").alias("landed_at")))
    parts = [landed(orders, F.lit("orders"), "day", F.count("*")), landed(spend, F.col("source"), "txn_date", F.count("*")),
             landed(flows.withColumnRenamed("arrived_at", "landed_at"), F.col("feed"), "report_date", F.lit(7)),
             landed(status, F.lit("status"), "day", F.lit(1))]
    found = reduce(DataFrame.unionByName, parts)
    spans = found.groupBy("company_id").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = spans.select("company_id", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    spine = weeks.select("*", F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"))
    expected = F.when(F.col("feed").isin("shipped", "received"), 7).when(F.col("feed") == "status", 1).otherwise(0)
    full = spine.join(found, keys, "left").select(*keys, F.coalesce("items", expected).cast("bigint").alias("items"),
                                                  F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time"))
    return full.withColumn("on_time_pct", F.when(F.col("items") > 0, F.col("on_time") / F.col("items") * 100.0))
