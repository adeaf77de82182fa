"""Stock, close and office-sheet jobs: each reads the landed tables of a data folder.

Dimensions such as the catalog are joined like any other table, so Spark
decides by their size whether to broadcast them.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators import close as cl
from opsledger.operators import inventory as inv
from opsledger.operators import planning
from opsledger.operators import sheets as sh
from opsledger.session import landed_by_date, path_exists, prepare_session, run_dir, stored
from opsledger.sources import stock as src
from opsledger.sources.history import read_period_snapshots, write_period_snapshot
from opsledger.sources.orders import land_order_lines
from opsledger.sources.published import publish, read_published
from opsledger.sources.tables import Tables


FLOW_MANIFEST = ("company_id BIGINT, file_id BIGINT, feed STRING, file_name STRING, arrived_at TIMESTAMP_NTZ, report_date DATE, "
                 "parsed BOOLEAN, has_columns BOOLEAN, has_rows BOOLEAN, accepted BOOLEAN")


class StockInputs:
    """Lazily built shared inputs of the stock jobs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, files: DataFrame | None = None,
                 lines: DataFrame | None = None, office_cells: DataFrame | None = None):
        """Inputs of one data folder; ``files``, ``lines`` and ``office_cells`` may replace its tables
        (a stream passes the files that have arrived so far)."""
        prepare_session(spark)
        self.t = Tables(spark, data_dir)
        self.catalog = self.t.product_catalog
        self.files = files if files is not None else self.t.inventory_files
        self.lines = lines if lines is not None else self.t.inventory_lines
        self.office_cells = office_cells if office_cells is not None else self.t.office_cells
        self.stored_flow_manifest = cache(lambda: stored(self.flow_manifest(), "flow-manifest"))

    # status snapshots
    def status_manifest(self) -> DataFrame:
        return src.status_file_manifest(self.files)

    def snapshots(self) -> DataFrame:
        return src.land_stock_snapshots(self.files, self.lines)

    def report_files(self) -> DataFrame:
        return src.latest_status_files(self.status_manifest())

    def reports(self) -> DataFrame:
        return self.report_files().select("company_id", "report_date")

    def report_rows(self) -> DataFrame:
        return self.snapshots().join(self.report_files().select("file_id"), "file_id", "left_semi")

    def breakdown(self) -> DataFrame:
        return cl.warehouse_breakdown(self.report_rows(), self.reports(), cl.stock_classes(self.catalog))

    # daily flows
    def flow_manifest(self) -> DataFrame:
        return src.flow_file_manifest(self.files, self.lines)

    def flows(self) -> DataFrame:
        return src.land_stock_flows(self.files, self.lines, self.stored_flow_manifest())

    def flow_totals(self) -> DataFrame:
        return cl.flow_totals(self.flows(), self.stored_flow_manifest(), cl.new_unit_models(self.catalog))

    def covered(self) -> DataFrame:
        return cl.covered_days(self.stored_flow_manifest())

    # office sheets
    def sheet_list(self) -> DataFrame:
        return sh.sheets(self.office_cells)

    def categories(self) -> DataFrame:
        return sh.land_office_sheets(self.office_cells)

    def combined(self) -> DataFrame:
        return cl.combine_locations(self.breakdown(), self.sheet_list(), self.categories())

    def valuation(self) -> DataFrame:
        return cl.inventory_valuation(self.combined(), self.t.unit_values)

    def picks(self) -> DataFrame:
        return cl.pick_close_snapshot(self.reports())

    def walked(self) -> DataFrame:
        return cl.walk_back_to_close(self.picks(), self.breakdown(), self.flow_totals(), self.covered())

    def health_seq(self) -> DataFrame:
        return inv.inventory_health_seq(self.report_rows(), self.catalog)


# ---- landing

def land_stock_snapshots(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the typed rows of every readable status file by report date at ``path`` (a new folder by default)."""
    rows = StockInputs(spark, data_dir).snapshots().select(*src.SNAPSHOT_COLUMNS)
    return landed_by_date(rows, path or run_dir(spark, "stock-snapshots"), "report_date")


def land_stock_flows(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the lines of the accepted shipped and received files by report date, and save a manifest of all files.

    Both lie under ``path`` (a new folder by default); a rerun replaces the dates that it covers.
    """
    s, path = StockInputs(spark, data_dir), path or run_dir(spark, "stock-flows")
    write_period_snapshot(s.stored_flow_manifest().drop("sku_pos", "qty_pos"), f"{path}/manifest", "report_date")
    return landed_by_date(s.flows().select(*src.FLOW_COLUMNS), f"{path}/lines", "report_date")


def flow_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily flow file: parsed, has_columns, has_rows, accepted."""
    return StockInputs(spark, data_dir).flow_manifest().drop("sku_pos", "qty_pos")


def log_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each emailed warehouse file was used and, if not, why."""
    s = StockInputs(spark, data_dir)
    return src.report_file_log(s.files, s.lines)


def report_attachments(spark: SparkSession, data_dir: str, sender: str | None = None) -> DataFrame:
    """The attachment of each warehouse mail that stock reports are built from."""
    return src.report_attachments(StockInputs(spark, data_dir).files, sender=sender)


def read_flow_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The files behind the flow lines landed at ``path``: one row each with parsed, has_columns, has_rows and accepted."""
    return read_period_snapshots(spark, f"{path}/manifest", FLOW_MANIFEST, "report_date")


# ---- stock health

def inventory_health(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stock health per report; its record for later comparisons is saved at ``path`` (a new history by default)."""
    health = stored(StockInputs(spark, data_dir).health_seq().select(*inv.HEALTH_COLUMNS), "health")
    write_period_snapshot(inv.health_history_snapshot(health), path or run_dir(spark, "stock-history"), "report_date")
    return health


def product_names(spark: SparkSession, data_dir: str, brand_tails: list[str] | None = None) -> DataFrame:
    """A readable name for every stocked SKU of each company."""
    s = StockInputs(spark, data_dir)
    return inv.product_names(s.snapshots(), s.catalog, brand_tails)


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return inv.active_items(s.health_seq(), s.catalog)


def priority_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.priority_items(StockInputs(spark, data_dir).health_seq())


def reorder_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.reorder_queue(StockInputs(spark, data_dir).health_seq())


def velocity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.velocity_movers(StockInputs(spark, data_dir).health_seq())


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.dead_stock(StockInputs(spark, data_dir).health_seq())


def critical_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.critical_reorders(StockInputs(spark, data_dir).health_seq())


def stock_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return inv.stock_drop_alerts(s.report_rows(), s.catalog)


def burn_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.burn_trends(StockInputs(spark, data_dir).health_seq())


def monthly_burn_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return inv.monthly_burn_changes(s.report_rows(), s.catalog)


def clean_product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    from opsledger.functions.text import clean_description
    d = StockInputs(spark, data_dir).snapshots().where(F.col("description").isNotNull()).select("description").distinct()
    return d.select("description", clean_description("description").alias("clean"))


# ---- counts, flows and close

def warehouse_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).breakdown()


def open_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return cl.open_purchase_orders(s.report_rows(), s.reports(), s.catalog)


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).flow_totals()


def flow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.flow_coverage(StockInputs(spark, data_dir).flow_manifest())


def pick_close_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).picks()


def walk_back_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).walked()


def month_close_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return cl.month_close_trigger(s.status_manifest().where("readable").select("company_id", "report_date"))


def stock_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return cl.stock_ledger_check(s.breakdown(), s.flow_totals(), s.covered())


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered in the store against units shipped by the warehouse, per SKU and week."""
    s = StockInputs(spark, data_dir)
    return cl.unshipped_orders(land_order_lines(s.t.order_lines), s.flows(), s.stored_flow_manifest())


def purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order after each stock report, and at what cost."""
    s = StockInputs(spark, data_dir)
    return planning.purchase_plan(s.health_seq(), s.report_rows(), s.catalog, s.t.unit_values)


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stockout with the units and revenue that it is likely to have cost."""
    s = StockInputs(spark, data_dir)
    return planning.stockout_losses(s.report_rows(), land_order_lines(s.t.order_lines))


def combine_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).combined()


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return StockInputs(spark, data_dir).valuation()


def inventory_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.inventory_value_history(StockInputs(spark, data_dir).valuation())


def weeks_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StockInputs(spark, data_dir)
    return cl.weeks_of_cover(s.valuation(), s.flow_totals())


def month_end_close(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Close every month, save the closes at ``path`` (a new history by default) and return those in force there."""
    path = path or run_dir(spark, "closes")
    write_closes(close_from_inputs(StockInputs(spark, data_dir)), path)
    return read_closes(spark, path)


def close_from_inputs(s: StockInputs, picks: DataFrame | None = None, sheet_list: DataFrame | None = None) -> DataFrame:
    """Month-end close rows over whatever files, lines and sheets ``s`` holds.

    ``picks`` names the month-ends and their snapshots; by default they are chosen from the reports.
    ``sheet_list`` may say otherwise which office sheets belong to whom.
    """
    picks = stored(s.picks() if picks is None else picks, "close-picks")
    breakdown = stored(s.breakdown(), "close-breakdown")
    walked = stored(cl.walk_back_to_close(picks, breakdown, s.flow_totals(), s.covered()), "walked-back")
    return cl.month_end_close(picks, walked, breakdown, s.sheet_list() if sheet_list is None else sheet_list, s.categories(),
                              s.t.unit_values).select(*cl.CLOSE_COLUMNS)


CLOSES = ("company_id BIGINT, month_end DATE, snapshot_date DATE, stale BOOLEAN, stale_days INT, status STRING, "
          "new_units BIGINT, open_box_units BIGINT, warranty_units BIGINT, sellable_units BIGINT, census_units BIGINT, "
          "cost_value DECIMAL(38,2), retail_value DECIMAL(38,2), office_ok BOOLEAN")


def write_closes(closes: DataFrame, path: str) -> None:
    """Save closes; each replaces only the one saved earlier for its company and month."""
    write_period_snapshot(closes, path, "month_end")


def read_closes(spark: SparkSession, path: str) -> DataFrame:
    """The saved close in force of every company and month; none before the first save."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLOSES)
    return read_period_snapshots(spark, path, CLOSES, "month_end")


# ---- office sheets and the current position

def land_office_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return sh.land_office_sheets(Tables(spark, data_dir).office_cells)


def sheet_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return sh.sheet_grade_counts(Tables(spark, data_dir).office_cells)


def sheet_repair_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return sh.sheet_repair_queue(Tables(spark, data_dir).office_cells)


def sheet_section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return sh.sheet_section_rows(Tables(spark, data_dir).office_cells)


def _latest_reports(s: StockInputs) -> DataFrame:
    """Each company's latest status report (greatest report date) and its file."""
    return (s.report_files().groupBy("company_id")
            .agg(F.max_by(F.struct("report_date", "file_id"), "report_date").alias("r"))
            .select("company_id", "r.report_date", "r.file_id"))


def _align_accessories(s: StockInputs) -> DataFrame:
    latest = _latest_reports(s)
    stock = (s.snapshots().join(latest.select("file_id"), "file_id", "left_semi")
             .groupBy("company_id", "sku").agg(F.sum("qty").alias("qty")))
    amap = s.t.accessory_map
    return sh.align_accessories(stock, sh.sheet_section_rows(s.t.office_cells), sh.latest_sheet(s.sheet_list()),
                                amap)


def align_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _align_accessories(StockInputs(spark, data_dir))


def inventory_position_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The latest position per company and its side tables (accessories, grades, repair queue, valuation)."""
    s = StockInputs(spark, data_dir)
    # Of the status files only each company's latest is parsed.
    newest = stored(_latest_reports(s), "latest-reports")
    is_status = F.col("feed") == "status"
    files = s.files.where(~is_status).unionByName(s.files.where(is_status).join(newest, "file_id", "left_semi"))
    s = StockInputs(spark, data_dir, files=stored(files, "position-files"))
    latest = newest.select("company_id", "report_date")
    keys = ["company_id", "report_date"]
    val = stored(s.valuation().join(latest, keys, "left_semi"), "position-valuation")
    tot = val.where((F.col("location") == "all") & (F.col("model") == "all"))
    head = (tot.groupBy(*keys)
            .agg(F.max(F.when(F.col("measure") == "sellable", F.col("units"))).alias("sellable_units"),
                 F.max(F.when(F.col("measure") == "census", F.col("units"))).alias("census_units"),
                 F.max(F.when(F.col("measure") == "sellable", F.col("cost_value"))).alias("cost_value"),
                 F.max(F.when(F.col("measure") == "sellable", F.col("retail_value"))).alias("retail_value")))
    ok = s.combined().join(latest, keys, "left_semi").groupBy(*keys).agg(F.max("office_ok").alias("office_ok"))
    po = (cl.open_purchase_orders(s.report_rows(), latest, s.catalog)
          .groupBy(*keys).agg(F.sum("open_po").alias("open_po")))
    cover = cl.weeks_of_cover(val, s.flow_totals()).drop("sellable")
    position = (latest.join(head, keys, "left").join(ok, keys, "left").join(po, keys, "left")
                .join(cover, keys, "left")
                .select("company_id", "report_date", "sellable_units", "census_units", "cost_value", "retail_value",
                        "office_ok", "open_po", "shipped_30d", "received_30d", "cover_weeks"))
    newest_sheet = sh.latest_sheet(s.sheet_list())
    cells = s.t.office_cells
    return {
        "position": position,
        "accessories": _align_accessories(s),
        "grades": sh.sheet_grade_counts(cells).join(newest_sheet, ["company_id", "sheet_id"], "left_semi"),
        "repair_queue": sh.sheet_repair_queue(cells).join(newest_sheet, ["company_id", "sheet_id"], "left_semi"),
        "valuation": (val.where(F.col("measure").isin(*cl.CONDITIONS) & (F.col("location") != "all") & (F.col("model") != "all"))
                      .withColumnRenamed("measure", "condition")),
    }


def inventory_position(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the latest position and its side tables together at ``path`` (a new folder by default)."""
    path = path or run_dir(spark, "inventory-position")
    publish(spark, inventory_position_tables(spark, data_dir), path)
    return read_published(spark, path)["position"]
