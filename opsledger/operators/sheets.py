"""Office stock sheets: a ragged spreadsheet range parsed by row label.

A sheet is kept as (sheet_id, row_no, cells) rows.  Every parser below reads
cells by column letter from the padded row, and rules that depend on row
order ("first match", "last duplicate wins", "inside a section") use
``row_no`` through ``min_by`` / ``max_by`` aggregations or a window
partitioned by sheet, so a sheet's rows never leave their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.columns import parse_sheet_number, strip_ws

SHEET_WIDTH = 12
COLUMNS = "ABCDEFGHIJKL"

# Category rows of the sheet: label in column A, then total, standard and segment in B, C, D.
CATEGORY_LABELS = ["New Units", "Warranty", "Open Box", "Total"]
# Category row label -> stock condition, and sheet column -> product model.
CATEGORY_CONDITIONS = {"New Units": "new", "Open Box": "open_box", "Warranty": "warranty"}
COLUMN_MODELS = {"standard": "standard", "segment": "junior"}
# Column F values that are headers, not repair issues (compared lower-case).
REPAIR_HEADERS = ["warranty", "all", "total", "standard", "kids"]
GRADE_PREFIX = "Creak Grade"
SECTION_OPEN = "accessories"
SECTION_CLOSE_PREFIX = "test unit"


def cell(letter: str) -> Column:
    """The padded cell in a column letter (A..L)."""
    return F.col("cells")[COLUMNS.index(letter)]


def padded_grid(office_cells: DataFrame) -> DataFrame:
    """Rows padded with '' to twelve cells, so every column letter can be read."""
    cells = F.coalesce(F.col("cells"), F.array().cast("array<string>"))
    pad = F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(SHEET_WIDTH) - F.size(cells)))
    padded = F.transform(F.concat(cells, pad), lambda c: F.coalesce(c, F.lit("")))
    return office_cells.select("company_id", "sheet_id", "read_at", "row_no", padded.alias("cells"))


def sheets(office_cells: DataFrame) -> DataFrame:
    """One row per sheet: (company_id, sheet_id, read_at)."""
    return office_cells.groupBy("sheet_id").agg(F.first("company_id").alias("company_id"),
                                                F.first("read_at").alias("read_at"))


def land_office_sheets(office_cells: DataFrame) -> DataFrame:
    """Four category rows per sheet: the first row whose trimmed A equals the label (any case).

    total, standard and segment come from B, C and D; all 0 when no row
    matches.  Every sheet gets its four rows from a fixed label list, then
    a left join brings the first matching row.
    """
    g = padded_grid(office_cells)
    label_key = F.lower(strip_ws(cell("A")))
    wanted = F.array(*[F.lit(x.lower()) for x in CATEGORY_LABELS])
    hits = (g.where(F.array_contains(wanted, label_key))
            .groupBy("sheet_id", label_key.alias("key"))
            .agg(F.min_by(F.struct(parse_sheet_number(cell("B")).alias("total"),
                                   parse_sheet_number(cell("C")).alias("standard"),
                                   parse_sheet_number(cell("D")).alias("segment")), "row_no").alias("v")))
    labels = F.array(*[F.struct(F.lit(x).alias("category"), F.lit(x.lower()).alias("key"))
                       for x in CATEGORY_LABELS])
    base = sheets(office_cells).select("company_id", "sheet_id", "read_at", F.inline(labels))
    j = base.join(hits, ["sheet_id", "key"], "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("v.total"), zero)
    standard = F.coalesce(F.col("v.standard"), zero)
    segment = F.coalesce(F.col("v.segment"), zero)
    return j.select("company_id", "sheet_id", "read_at", "category", total.alias("total"),
                    standard.alias("standard"), segment.alias("segment"),
                    (total == standard + segment).alias("reconciles"))


def office_units(categories: DataFrame) -> DataFrame:
    """Office counts as (sheet_id, condition, model, units) from the category rows."""
    condition = None
    for label, cond in CATEGORY_CONDITIONS.items():
        hit = F.col("category") == label
        condition = F.when(hit, cond) if condition is None else condition.when(hit, cond)
    per_model = F.array(*[F.struct(F.lit(model).alias("model"), F.col(column).cast("bigint").alias("units"))
                          for column, model in COLUMN_MODELS.items()])
    c = categories.select("sheet_id", condition.alias("condition"), per_model.alias("m"))
    return (c.where(F.col("condition").isNotNull())
            .select("sheet_id", "condition", F.inline("m")))


def office_pairs() -> Column:
    """The fixed (condition, model) pairs an office sheet reports."""
    return F.array(*[F.struct(F.lit(cd).alias("condition"), F.lit(md).alias("model"))
                     for cd in CATEGORY_CONDITIONS.values() for md in COLUMN_MODELS.values()])


def sheet_grade_counts(office_cells: DataFrame) -> DataFrame:
    """Counts per creak grade from columns K and L; the last row of a grade wins."""
    g = padded_grid(office_cells)
    k = strip_ws(cell("K"))
    grade = F.when(k.startswith(GRADE_PREFIX), strip_ws(F.substring(k, len(GRADE_PREFIX) + 1, 1 << 30))).otherwise(k)
    rows = g.where(F.lower(k).startswith(GRADE_PREFIX.lower()))
    return (rows.groupBy("sheet_id", grade.alias("grade"))
            .agg(F.first("company_id").alias("company_id"),
                 F.max_by(parse_sheet_number(cell("L")), "row_no").alias("count"))
            .select("company_id", "sheet_id", "grade", "count"))


def sheet_repair_queue(office_cells: DataFrame) -> DataFrame:
    """Repair issues (F) with counts (G) > 0, headers skipped, last row per issue, largest first."""
    g = padded_grid(office_cells)
    issue = strip_ws(cell("F"))
    count = parse_sheet_number(cell("G"))
    rows = g.select("company_id", "sheet_id", "row_no", issue.alias("issue"), count.alias("count"))
    rows = rows.where((F.col("issue") != "") & ~F.lower("issue").isin(*REPAIR_HEADERS) & (F.col("count") > 0))
    last = (rows.groupBy("sheet_id", "issue")
            .agg(F.first("company_id").alias("company_id"), F.max_by("count", "row_no").alias("count")))
    w = Window.partitionBy("sheet_id").orderBy(F.desc("count"), "issue")
    return last.select("company_id", "sheet_id", F.row_number().over(w).alias("rank"), "issue", "count")


def sheet_section_rows(office_cells: DataFrame) -> DataFrame:
    """Labelled rows inside an accessories section (which can reopen); last row per label wins.

    The section state of a row is the last marker strictly before it, found
    with ``last(ignorenulls)`` over the sheet's rows in row order.
    """
    g = padded_grid(office_cells)
    a = strip_ws(cell("A"))
    marker = (F.when(F.lower(a) == SECTION_OPEN, F.lit("open"))
              .when(F.lower(a).startswith(SECTION_CLOSE_PREFIX), F.lit("close")))
    w = Window.partitionBy("sheet_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    s = g.select("company_id", "sheet_id", "row_no", a.alias("label"), marker.alias("marker"),
                 F.last(marker, ignorenulls=True).over(w).alias("state"), parse_sheet_number(cell("B")).alias("count"))
    inside = s.where((F.col("state") == "open") & F.col("marker").isNull() & (F.col("label") != ""))
    return (inside.groupBy("sheet_id", "label")
            .agg(F.first("company_id").alias("company_id"), F.max_by("count", "row_no").alias("count"))
            .select("company_id", "sheet_id", "label", "count"))


def sheet_asof(targets: DataFrame, sheet_list: DataFrame, date_col: str = "report_date") -> DataFrame:
    """For each (company_id, date) the latest sheet read at or before the end of that date.

    Targets and sheets are unioned per company and ordered by time; a
    target sorts before a sheet read exactly at the next midnight, and
    ``last(sheet_id, ignorenulls)`` carries the latest sheet forward.  The
    window holds one row per report and per sheet of a company.
    """
    t = targets.select("company_id", F.col(date_col).alias("_d"),
                       F.to_timestamp_ntz(F.date_add(F.col(date_col), 1).cast("string")).alias("_ts"),
                       F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("sheet_id"))
    s = sheet_list.select("company_id", F.lit(None).cast("date").alias("_d"), F.col("read_at").alias("_ts"),
                          F.lit(1).alias("_kind"), "sheet_id")
    w = (Window.partitionBy("company_id").orderBy("_ts", "_kind", "sheet_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    u = t.unionByName(s).withColumn("_sheet", F.last("sheet_id", ignorenulls=True).over(w))
    return u.where(F.col("_kind") == 0).select("company_id", F.col("_d").alias(date_col), F.col("_sheet").alias("sheet_id"))


def latest_sheet(sheet_list: DataFrame) -> DataFrame:
    """Each company's most recently read sheet."""
    return (sheet_list.groupBy("company_id")
            .agg(F.max_by("sheet_id", F.struct("read_at", "sheet_id")).alias("sheet_id")))


def align_accessories(latest_stock: DataFrame, sections: DataFrame, latest_sheets: DataFrame,
                      accessory_map: DataFrame) -> DataFrame:
    """Office accessory labels beside the warehouse on-hand of their mapped SKUs.

    ``latest_stock`` is (company_id, sku, qty) of each company's latest
    status report.  Labels match map labels ignoring case and surrounding
    space; one SKU may feed several labels.  Warehouse-only map labels not
    on the sheet are appended with a null office count.
    """
    amap = accessory_map.select(F.lower(strip_ws("label")).alias("key"), "sku").distinct()
    stock_by_key = (latest_stock.join(amap, "sku")
                    .groupBy("company_id", "key").agg(F.sum("qty").alias("warehouse")))
    mapped_keys = amap.select("key").distinct().withColumn("mapped", F.lit(True))
    office = (sections.join(latest_sheets, ["company_id", "sheet_id"], "left_semi")
              .select("company_id", "label", F.col("count").alias("office"), F.lower(strip_ws("label")).alias("key")))
    on_sheet = (office.join(mapped_keys, "key", "left").join(stock_by_key, ["company_id", "key"], "left")
                .select("company_id", "label", "office",
                        F.when(F.col("mapped").isNotNull(), F.coalesce("warehouse", F.lit(0.0)))
                        .otherwise(F.lit(0.0)).alias("warehouse"),
                        F.coalesce("mapped", F.lit(False)).alias("mapped")))
    companies = latest_stock.select("company_id").union(latest_sheets.select("company_id")).distinct()
    extra = companies.crossJoin(accessory_map.where("warehouse_only").select("label").distinct())
    extra = extra.withColumn("key", F.lower(strip_ws("label")))
    extra = (extra.join(office.select("company_id", "key"), ["company_id", "key"], "left_anti")
             .join(stock_by_key, ["company_id", "key"], "left")
             .select("company_id", "label", F.lit(None).cast("bigint").alias("office"),
                     F.coalesce("warehouse", F.lit(0.0)).alias("warehouse"), F.lit(True).alias("mapped")))
    return on_sheet.unionByName(extra)
