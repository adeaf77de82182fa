"""Weekly spend kept up to date from card and bank pages that arrive as streams.

Both page feeds are read as file streams; each page is exploded on the
executors into typed items with the same rules as the batch landing.  Event
time is the transaction date and the allowed lateness is 30 days behind the
largest transaction date seen so far.  Lateness is judged per page, in
arrival order (fetched_at, then feed, then page id): a spend transaction is
late when it is older than the watermark set by every page that arrived
before its own.  Late transactions are counted, not applied.  A later copy
of an item id replaces the earlier one, so a charge re-fetched with a new
amount, or turned into a refund, counts once, as its newest copy.

The stream appends every item once, with the page it came on.  Because a page's watermark
depends on all earlier pages of both feeds and on nothing else, the totals are worked out
when they are read, from the items of finished batches.  They do not depend on how arrivals
are grouped into batches, and a restart from the checkpoint resumes with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsledger.functions.columns import week_start
from opsledger.sources import spend as src
from opsledger.sources.tables import SCHEMAS
from opsledger.streaming.sinks import append_to_table, read_table

LATENESS_DAYS = 30

ITEMS = (
    "company_id BIGINT, source STRING, page_id BIGINT, fetched_at TIMESTAMP_NTZ, pos INT, item_key STRING, txn_id STRING, "
    "txn_date DATE, amount DECIMAL(18,2), counted BOOLEAN"
)


def _item_key() -> F.Column:
    """The id matching copies of one item; items without an id stand alone (page and position)."""
    return F.coalesce(F.col("txn_id"), F.concat(F.lit("\u0000page:"), F.col("page_id").cast("string"), F.lit(":"),
                                                F.col("pos").cast("string")))


def stream_items(card_pages: DataFrame, bank_pages: DataFrame) -> DataFrame:
    """Both page streams as one stream of typed items with their arrival position (stateless)."""
    card = card_pages.select("company_id", "page_id", "fetched_at", F.posexplode("items").alias("pos", "item"))
    bank = bank_pages.select("company_id", "page_id", "fetched_at",
                             F.posexplode("transactions").alias("pos", "item"))
    keep = ["company_id", "page_id", "fetched_at", "pos"]
    c = card.select(*keep, *src.card_fields())
    b = bank.select(*keep, *src.bank_fields())
    items = c.unionByName(b)
    counted = (src.reject_reason().isNull() & F.col("_is_spend")).alias("counted")
    return items.select("company_id", "source", "page_id", "fetched_at", "pos", _item_key().alias("item_key"),
                        "txn_id", "txn_date", "amount", F.coalesce(counted, F.lit(False)).alias("counted"))


def page_watermarks(items: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per page: the date below which its spend transactions are late.

    The running maximum over pages in arrival order is taken in two levels so
    no single task sees all pages: the maximum per fetch hour, a
    running maximum over the (few) hours, then a running maximum within each
    hour.
    """
    pages = (items.where("counted").groupBy("source", "page_id", "fetched_at")
             .agg(F.max("txn_date").alias("page_max")))
    all_pages = items.select("source", "page_id", "fetched_at").distinct()
    pages = all_pages.join(pages, ["source", "page_id", "fetched_at"], "left")
    pages = pages.withColumn("hour", F.date_trunc("hour", "fetched_at"))
    hours = pages.groupBy("hour").agg(F.max("page_max").alias("hour_max"))
    before_hour = hours.select("hour", F.max("hour_max").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("before_hour"))
    order = Window.partitionBy("hour").orderBy("fetched_at", "source", "page_id")
    within = F.max("page_max").over(order.rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest("before_hour", "within_hour")
    return (pages.withColumn("within_hour", within).join(before_hour, "hour")
            .select("source", "page_id", "fetched_at", F.date_sub(seen, lateness_days).alias("watermark")))


def newest_copies(items: DataFrame) -> DataFrame:
    """The copy of each item that arrived last."""
    newest = F.max_by(F.struct("txn_id", "txn_date", "amount", "counted"), F.struct("fetched_at", "page_id", "pos"))
    return (items.groupBy("company_id", "source", "item_key").agg(newest.alias("r"))
            .select("company_id", "source", "item_key", "r.*"))


def judged_items(items: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Every item with whether it came too late to count."""
    marks = page_watermarks(items, lateness_days)
    late = F.col("counted") & (F.col("txn_date") < F.col("watermark"))
    return (items.join(marks, ["source", "page_id", "fetched_at"])
            .withColumn("late", F.coalesce(late, F.lit(False))).drop("watermark"))


def weekly_totals(items: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """One row per company and week with at least one counted transaction."""
    current = newest_copies(judged_items(items, lateness_days).where("not late")).where("counted")
    return (current.groupBy("company_id", week_start("txn_date").alias("week"))
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_spend"), F.count(F.lit(1)).alias("txn_count"),
                 F.max("amount").cast("decimal(18,2)").alias("largest")))


def late_dropped(items: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Late spend transactions per company and feed, which no total holds."""
    return (judged_items(items, lateness_days).where("late").groupBy("company_id", "source")
            .agg(F.count(F.lit(1)).alias("late_dropped")))


def read_page_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of page files as a stream, oldest file first."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def start_weekly_spend(spark: SparkSession, card_folder: str, bank_folder: str, table: str, checkpoint: str,
                       files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append the items of the pages that land in both folders to ``table``."""
    items = stream_items(read_page_stream(spark, card_folder, "card_pages", files_per_trigger),
                         read_page_stream(spark, bank_folder, "bank_pages", files_per_trigger))
    return append_to_table(items, table, checkpoint, available_now)


def spend_items(spark: SparkSession, table: str) -> DataFrame:
    """Every item of the pages that finished batches have read."""
    return read_table(spark, table, ITEMS)
