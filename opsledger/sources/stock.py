"""Warehouse file landing: e-mailed status and daily flow attachments to typed tables.

Attachments arrive already decoded to a header array (``inventory_files``)
and one string-cell array per data row (``inventory_lines``).  Column roles
are resolved per file from its header with array expressions, so files with
different layouts land in one pass; the join of lines to files is an
equi-join on ``file_id`` that Spark broadcasts only when the file table's
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.columns import clean_sku, first_valid_date_in, parse_quantity, strip_ws

# Header keywords per column role, matched as case-insensitive substrings; the first
# column (in file order) that contains any keyword takes the role.
SKU_KEYWORDS = ["item", "sku"]
QTY_KEYWORDS = ["hand", "qty", "available"]
DESCRIPTION_KEYWORDS = ["descrip", "name", "product"]
OPEN_PO_HEADER = "Open PO"
STATUS_SUBJECT = "items status"

# Daily flow feeds and the quantity column each must carry next to 'Item #'.
FLOW_ITEM_HEADER = "Item #"
FLOW_QTY_HEADERS = {"shipped": "Shipped QTY", "received": "Q Received"}

SNAPSHOT_COLUMNS = ["company_id", "file_id", "report_date", "arrived_at", "row_no", "sku", "qty",
                    "description", "open_po"]
FLOW_COLUMNS = ["company_id", "feed", "report_date", "file_id", "row_no", "sku", "qty"]


def _role_index(header: Column, keywords: list[str]) -> Column:
    """1-based position of the first header cell containing any keyword (any case); 0 if none."""
    hits = F.transform(header, lambda h: F.exists(F.array(*[F.lit(k) for k in keywords]),
                                                  lambda k: F.instr(F.lower(h), k) > 0))
    return F.array_position(hits, True)


def report_date(files: DataFrame) -> Column:
    """First valid yyyy-MM-dd in the URL-decoded file name, else the arrival date."""
    name = F.coalesce(F.try_url_decode(F.col("file_name")), F.col("file_name"))
    return F.coalesce(first_valid_date_in(name), F.to_date(F.col("arrived_at")))


def status_file_manifest(files: DataFrame) -> DataFrame:
    """One row per status-report attachment with its resolved layout and whether it is readable.

    Unreadable attachments (no decoded header, or not a CSV) are kept with
    ``readable`` false so a run records them as skipped instead of failing.
    """
    f = files.where((F.col("feed") == "status") & F.lower(F.col("subject")).contains(STATUS_SUBJECT))
    header = F.col("header")
    n = F.size(header)
    sku_pos = _role_index(header, SKU_KEYWORDS)
    qty_pos = _role_index(header, QTY_KEYWORDS)
    desc_pos = _role_index(header, DESCRIPTION_KEYWORDS)
    po_pos = F.array_position(header, OPEN_PO_HEADER)
    readable = header.isNotNull() & F.lower(F.col("file_name")).endswith(".csv")
    return f.select(
        "company_id", "file_id", "file_name", "arrived_at", report_date(f).alias("report_date"),
        readable.alias("readable"),
        F.when(sku_pos > 0, sku_pos).otherwise(F.lit(1)).alias("sku_pos"),
        F.when(qty_pos > 0, qty_pos).otherwise(n).alias("qty_pos"),
        F.when(desc_pos > 0, desc_pos).alias("desc_pos"),
        F.when(po_pos > 0, po_pos).alias("po_pos"),
    )


def _cell(pos: Column) -> Column:
    """The cell at a 1-based position of ``cells``; null when the row is shorter."""
    return F.get(F.col("cells"), pos - 1)


def land_stock_snapshots(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One typed row per data line of each readable status file with a non-blank SKU.

    Duplicate SKUs within a file are all kept with their ``row_no``; the
    last-row-wins rule is applied by the jobs that need one value per SKU.
    """
    m = status_file_manifest(files).where("readable")
    j = lines.join(m, "file_id")
    sku = clean_sku(_cell(F.col("sku_pos")))
    po_text = _cell(F.col("po_pos"))
    return (j.select(
        "company_id", "file_id", "report_date", "arrived_at", "row_no",
        sku.alias("sku"),
        parse_quantity(_cell(F.col("qty_pos"))).alias("qty"),
        F.when(F.col("desc_pos").isNotNull(), _cell(F.col("desc_pos"))).alias("description"),
        F.when(F.col("po_pos").isNotNull(), parse_quantity(po_text)).alias("open_po"),
    ).where(F.col("sku").isNotNull() & (F.col("sku") != "")))


def latest_status_files(manifest: DataFrame) -> DataFrame:
    """Per company and report date, the readable status file that arrived last (then highest file_id)."""
    return (manifest.where("readable").groupBy("company_id", "report_date")
            .agg(F.max_by("file_id", F.struct("arrived_at", "file_id")).alias("file_id")))


def report_snapshots(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Snapshot rows of the last-arriving status file of each company and report date."""
    keep = latest_status_files(status_file_manifest(files)).select("file_id")
    return land_stock_snapshots(files, lines).join(keep, "file_id", "left_semi")


def report_attachments(files: DataFrame, subject: str = STATUS_SUBJECT, sender: str | None = None,
                       extensions: tuple[str, ...] = (".csv",)) -> DataFrame:
    """The one attachment of each mail that reports are built from: its first with a wanted extension.

    A mail is what one sender sent to a company at one time under one subject.  Its subject
    must hold ``subject`` in any case; with ``sender`` only that address counts, also in
    any case.  ``attachments`` says how many files came with the mail.
    """
    mail = files.where(F.lower("subject").contains(subject.lower()))
    if sender is not None:
        mail = mail.where(F.lower("sender") == sender.lower())
    wanted = F.lit(False)
    for extension in extensions:
        wanted = wanted | F.lower("file_name").endswith(extension.lower())
    first = F.min_by(F.struct("file_id", "file_name"), F.when(wanted, F.col("file_id")))
    return (mail.groupBy("company_id", "arrived_at", "sender", "subject")
            .agg(first.alias("first"), F.count("*").alias("attachments"), F.count_if(wanted).alias("_wanted"))
            .where("_wanted > 0").select("company_id", "arrived_at", "sender", "subject", "first.*", "attachments"))


def warehouse_names(snapshots: DataFrame) -> DataFrame:
    """The newest description of every SKU that ever had one: company_id, sku, description.

    Of the rows with a description, the report with the latest date counts (then the last to
    arrive, then the highest file_id), and in it the first row.
    """
    described = snapshots.where(strip_ws("description") != "")
    newest = F.max_by("description", F.struct("report_date", "arrived_at", "file_id", -F.col("row_no")))
    return described.groupBy("company_id", "sku").agg(newest.alias("description"))


def flow_file_layout(files: DataFrame) -> DataFrame:
    """One row per daily flow attachment: whether it parsed and has its columns, and where these are."""
    f = files.where(F.col("feed").isin(*FLOW_QTY_HEADERS))
    qty_header = F.coalesce(*[F.when(F.col("feed") == k, F.lit(v)) for k, v in FLOW_QTY_HEADERS.items()])
    parsed = F.col("header").isNotNull()
    has_columns = parsed & F.array_contains("header", FLOW_ITEM_HEADER) & F.array_contains("header", qty_header)
    return f.select("company_id", "file_id", "feed", "file_name", "arrived_at", report_date(f).alias("report_date"),
                    parsed.alias("parsed"), F.coalesce(has_columns, F.lit(False)).alias("has_columns"),
                    F.array_position("header", FLOW_ITEM_HEADER).alias("sku_pos"),
                    F.array_position("header", qty_header).alias("qty_pos"))


def flow_cells() -> tuple[Column, Column]:
    """SKU and quantity of a line whose file's layout stands beside it."""
    return clean_sku(_cell(F.col("sku_pos"))), parse_quantity(_cell(F.col("qty_pos")))


def flow_file_manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per daily flow attachment: parsed, has_columns, has_rows and accepted.

    ``has_rows`` comes from a per-file count of non-blank lines (one
    aggregation keyed by file_id).  The accepted file of a company, feed and
    day is the earliest arrival (then lowest file_id) that parsed, has the
    columns and has rows; later copies never count.
    """
    non_blank = F.exists(F.col("cells"), lambda c: strip_ws(c) != "")
    filled = lines.where(non_blank).groupBy("file_id").agg(F.lit(True).alias("has_rows"))
    m = flow_file_layout(files).join(filled, "file_id", "left").withColumn("has_rows", F.coalesce("has_rows", F.lit(False)))
    usable = F.col("parsed") & F.col("has_columns") & F.col("has_rows")
    w = Window.partitionBy("company_id", "feed", "report_date").orderBy(
        F.when(usable, 0).otherwise(1), "arrived_at", "file_id")
    return m.withColumn("accepted", usable & (F.row_number().over(w) == 1)).select(
        "company_id", "file_id", "feed", "file_name", "arrived_at", "report_date", "parsed", "has_columns", "has_rows",
        "sku_pos", "qty_pos", "accepted")


def land_stock_flows(files: DataFrame, lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Flow lines of the accepted file of each company, feed and day (non-blank SKUs only)."""
    m = manifest if manifest is not None else flow_file_manifest(files, lines)
    acc = m.where("accepted").select("file_id", "company_id", "feed", "report_date", "sku_pos", "qty_pos")
    sku, qty = flow_cells()
    return (lines.join(acc, "file_id")
            .select("company_id", "feed", "report_date", "file_id", "row_no", sku.alias("sku"), qty.alias("qty"))
            .where(F.col("sku").isNotNull() & (F.col("sku") != "")))


def report_file_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of every emailed file: used, or the first reason why not.

    Of several usable status files for one company and date the last to arrive
    counts, of shipped and received files the first.
    """
    flows = flow_file_manifest(files, lines).select("file_id", "has_columns", "has_rows")
    status = status_file_manifest(files).select("file_id", "readable")
    filled = land_stock_snapshots(files, lines).select("file_id").distinct().withColumn("has_skus", F.lit(True))
    counts = lines.groupBy("file_id").agg(F.count("*").alias("data_rows"))
    j = files.withColumn("report_date", report_date(files))
    for part in (flows, status, filled, counts):
        j = j.join(part, "file_id", "left")
    is_status, is_flow = F.col("feed") == "status", F.col("feed").isin(*FLOW_QTY_HEADERS)
    reason = (F.when(F.col("header").isNull(), "unreadable")
              .when(~is_flow & ~(is_status & F.coalesce("readable", F.lit(False))), "ignored")
              .when(is_flow & ~F.col("has_columns"), "missing_columns")
              .when(F.when(is_flow, ~F.col("has_rows")).otherwise(F.col("has_skus").isNull()), "empty"))
    direction = F.when(is_status, -1).otherwise(1)
    order = Window.partitionBy("company_id", "feed", "report_date", F.col("reason").isNull()).orderBy(
        direction * F.unix_micros(F.col("arrived_at").cast("timestamp")), direction * F.col("file_id"))
    rank = F.row_number().over(order)
    return j.withColumn("reason", reason).select(
        "file_id", "company_id", "feed", "file_name", "arrived_at", "report_date",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("reason", F.when(rank == 1, "used").otherwise("superseded")).alias("outcome"))
