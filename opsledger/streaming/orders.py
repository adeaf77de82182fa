"""The current order-line table kept up to date from loads that arrive as a stream.

The stream appends every load, typed and cleaned, and reading takes the newest load of
each line.  No line is ever too late, and neither repeated rows nor the cut between
batches change the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsledger.sources.orders import ORDER_LINE_COLUMNS, latest_per_line, typed_order_lines
from opsledger.sources.tables import SCHEMAS
from opsledger.streaming.sinks import append_to_table, read_table

LOADS = (
    "line_id BIGINT, company_id BIGINT, order_name STRING, created_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, "
    "order_date DATE, sku STRING, price DECIMAL(18,2), quantity BIGINT, discount_amount DECIMAL(18,2), "
    "taxes DECIMAL(18,2), shipping DECIMAL(18,2), loaded_at TIMESTAMP_NTZ"
)


def start_order_lines(spark: SparkSession, folder: str, table: str, checkpoint: str, files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Append the exports that land in ``folder`` to ``table``."""
    loads = (spark.readStream.schema(SCHEMAS["order_lines"]).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(folder))
    return append_to_table(typed_order_lines(loads), table, checkpoint, available_now)


def current_order_lines(spark: SparkSession, table: str) -> DataFrame:
    """The whole current table after the last finished batch; it may be read while the stream runs."""
    return latest_per_line(read_table(spark, table, LOADS)).select(*ORDER_LINE_COLUMNS)
