"""Order-line landing: raw exports to the current typed order-line table.

The export repeats lines (exact copies) and re-exports a line with a later
``loaded_at`` when its state changes (e.g. a cancellation).  The current
table keeps, per ``line_id``, the newest load.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.columns import clean_sku
from opsledger.session import path_exists, write_by_date

ORDER_LINE_COLUMNS = [
    "line_id", "company_id", "order_name", "created_at", "cancelled_at", "order_date", "sku",
    "price", "quantity", "discount_amount", "taxes", "shipping",
]


def typed_order_lines(raw: DataFrame) -> DataFrame:
    """Rename and clean raw export columns (no de-duplication)."""
    return raw.select(
        "line_id", "company_id", "order_name", "created_at", "cancelled_at",
        F.to_date("created_at").alias("order_date"),
        clean_sku("lineitem_sku").alias("sku"),
        F.col("lineitem_price").cast("decimal(18,2)").alias("price"),
        F.col("lineitem_quantity").cast("bigint").alias("quantity"),
        F.col("discount_amount").cast("decimal(18,2)"),
        F.col("taxes").cast("decimal(18,2)"),
        F.col("shipping").cast("decimal(18,2)"),
        "loaded_at",
    )


def latest_per_line(typed: DataFrame) -> DataFrame:
    """One row per line_id: the row with the greatest loaded_at.

    Copies of a line meet in one aggregation on line_id, partly before the
    shuffle.  Exact copies share line_id and loaded_at, so they collapse.
    """
    payload = [c for c in ORDER_LINE_COLUMNS if c != "line_id"]
    newest = F.max_by(F.struct(*payload), F.col("loaded_at"))
    return (typed.groupBy("line_id")
            .agg(newest.alias("r"))
            .select("line_id", *[F.col(f"r.{c}").alias(c) for c in payload]))


def land_order_lines(raw: DataFrame) -> DataFrame:
    """Current order lines: latest load per line_id, typed, SKU cleaned, order_date added."""
    return latest_per_line(typed_order_lines(raw)).select(*ORDER_LINE_COLUMNS)


def order_lines_in_range(lines: DataFrame, start, end) -> DataFrame:
    """Current lines whose order_date is within [start, end], both inclusive."""
    return lines.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def land_order_lines_in_range(raw: DataFrame, start, end) -> DataFrame:
    """Current lines whose order_date is within [start, end], without landing all others.

    Only a line with some load created in the range can qualify.  That filter reaches the
    scan, and the newest load is then chosen among all loads of those lines.
    """
    day = F.timestamp_add("DAY", F.lit(1), F.lit(end).cast("date").cast("timestamp_ntz"))
    created = (F.col("created_at") >= F.lit(start).cast("date").cast("timestamp_ntz")) & (F.col("created_at") < day)
    touched = raw.where(created).select("line_id")
    return order_lines_in_range(land_order_lines(raw.join(touched, "line_id", "left_semi")), start, end)


def newest_order_date(raw: DataFrame):
    """The newest order date among the current lines, from the three columns it depends on."""
    current = raw.groupBy("line_id").agg(F.max_by(F.to_date("created_at"), "loaded_at").alias("order_date"))
    return current.agg(F.max("order_date")).first()[0]


def write_order_lines(lines: DataFrame, path: str) -> None:
    """Write current lines partitioned by order_date; a rerun replaces only the dates it covers."""
    write_by_date(lines, path, "order_date")


MERGE_STATE_SCHEMA = "last_batch_date DATE, base_date DATE, base_path STRING, dates_since_base INT"


def _read_progress(spark, state_path: str):
    """The newest progress record under ``state_path`` (or None before the first one).

    Progress is an append-only folder of one-row files, so a stop while a
    record is being written leaves the previous records intact.  Only a missing
    folder means "nothing done yet"; one that can't be read is an error.
    """
    path = f"{state_path}/progress"
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(MERGE_STATE_SCHEMA).parquet(path)
    return rows.orderBy(F.desc("last_batch_date"), F.desc_nulls_last("base_date")).first()


def latest_per_line_with_load(typed, *keys: str):
    """Newest load per line_id (and ``keys``), keeping ``loaded_at`` so later merges can compare loads."""
    payload = [c for c in ORDER_LINE_COLUMNS if c != "line_id"] + ["loaded_at"]
    newest = F.max_by(F.struct(*payload), F.col("loaded_at"))
    return (typed.groupBy("line_id", *keys).agg(newest.alias("r"))
            .select("line_id", *[F.col(f"r.{c}").alias(c) for c in payload], *keys))


def _merged_view(spark, table_path: str, base_date, base_path):
    """Current rows with ``loaded_at``: the compacted base plus every later log date, newest load wins."""
    parts = []
    if base_date is not None:
        parts.append(spark.read.parquet(base_path))
    if path_exists(spark, f"{table_path}/log"):
        log = spark.read.parquet(f"{table_path}/log")
        if base_date is not None:
            log = log.where(F.col("batch_date") > F.lit(base_date))
        parts.append(log.drop("batch_date"))
    return latest_per_line_with_load(reduce(DataFrame.unionByName, parts)) if parts else None


def upsert_order_lines(raw, table_path: str, state_path: str, dates_per_job: int | None = None,
                       compact_every: int = 32, max_jobs: int | None = None) -> int:
    """Merge raw order-line loads into the current table at ``table_path``, batch by load date.

    Batches are the calendar dates of ``loaded_at`` after the last date recorded
    under ``state_path``.  Each has a partition of its own in ``log``, and applying
    it again replaces that partition.  One job writes all new dates, or
    ``dates_per_job`` at a time, and then records the last of them; a stop at any
    point resumes after the last recorded date.

    The table is merge-on-read: late loads and re-exports reach back months of
    order dates, which a merge in place would rewrite every time.  Once
    ``compact_every`` dates have gathered since the last base snapshot, over however
    many runs, they are folded into a new one.  Snapshots and log dates older than the
    recorded base are no longer read and may expire.  Returns the number of dates merged.
    """
    spark = raw.sparkSession
    typed = typed_order_lines(raw).withColumn("batch_date", F.to_date("loaded_at"))
    progress = _read_progress(spark, state_path)
    done, base_date, base_path, waiting = progress or (None, None, None, 0)
    pending = typed.select("batch_date").distinct()
    if done is not None:
        pending = pending.where(F.col("batch_date") > F.lit(done))
    # One value per calendar day of loads: bounded by the span of days, not by data volume.
    dates = [r["batch_date"] for r in pending.orderBy("batch_date").collect()]
    step = dates_per_job or len(dates) or 1
    merged = 0
    for group in [dates[i:i + step] for i in range(0, len(dates), step)][:max_jobs]:
        # A range on the raw column reaches the Parquet scan as a pushed filter.
        start = datetime.datetime.combine(group[0], datetime.time())
        end = datetime.datetime.combine(group[-1] + datetime.timedelta(days=1), datetime.time())
        batch = typed.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        write_by_date(latest_per_line_with_load(batch, "batch_date"), f"{table_path}/log", "batch_date")
        merged += len(group)
        waiting += len(group)
        if waiting >= compact_every:
            current = _merged_view(spark, table_path, base_date, base_path)
            base_date, waiting = group[-1], 0
            base_path = f"{table_path}/base/{base_date.isoformat()}-{uuid.uuid4().hex[:12]}"
            current.write.parquet(base_path)
        (spark.createDataFrame([(group[-1], base_date, base_path, waiting)], MERGE_STATE_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{state_path}/progress"))
    return merged


def read_merged_order_lines(spark, table_path: str, state_path: str):
    """The merged table with the columns of the current order-line table."""
    progress = _read_progress(spark, state_path)
    view = _merged_view(spark, table_path, *(progress[1:3] if progress else (None, None)))
    if view is None:
        raise FileNotFoundError(f"no merged order lines under {table_path}")
    return view.select(*ORDER_LINE_COLUMNS)
