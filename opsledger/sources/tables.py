"""Declared schemas of the landed tables and a reader that never infers types.

Order lines are an order-system export; card and bank pages are API
responses kept as fetched; inventory files and lines are e-mailed warehouse
attachments decoded to string cells; office cells are spreadsheet rows.
The four dimension tables (catalog, unit values, accessory map, vendor
rules) are small and fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.session import table_path

SCHEMAS = {
    "order_lines": (
        "line_id BIGINT, company_id BIGINT, order_name STRING, created_at TIMESTAMP_NTZ, "
        "cancelled_at TIMESTAMP_NTZ, lineitem_sku STRING, lineitem_name STRING, "
        "lineitem_price DECIMAL(18,2), lineitem_quantity BIGINT, discount_amount DECIMAL(18,2), "
        "taxes DECIMAL(18,2), shipping DECIMAL(18,2), loaded_at TIMESTAMP_NTZ"
    ),
    "card_pages": (
        "page_id BIGINT, company_id BIGINT, fetched_at TIMESTAMP_NTZ, next_cursor STRING, "
        "items ARRAY<STRUCT<id: STRING, posted_at_date: STRING, initiated_at_date: STRING, "
        "description: STRING, amount: STRUCT<amount: BIGINT, currency: STRING>, "
        "merchant: STRUCT<mcc_description: STRING>>>"
    ),
    "bank_pages": (
        "page_id BIGINT, company_id BIGINT, account_name STRING, fetched_at TIMESTAMP_NTZ, "
        "current_balance DOUBLE, transactions ARRAY<STRUCT<id: STRING, postedAt: STRING, "
        "createdAt: STRING, bankDescription: STRING, note: STRING, amount: DOUBLE, kind: STRING>>"
    ),
    "inventory_files": (
        "file_id BIGINT, company_id BIGINT, feed STRING, file_name STRING, subject STRING, "
        "sender STRING, arrived_at TIMESTAMP_NTZ, header ARRAY<STRING>"
    ),
    "inventory_lines": "file_id BIGINT, row_no INT, cells ARRAY<STRING>",
    "office_cells": (
        "sheet_id BIGINT, company_id BIGINT, read_at TIMESTAMP_NTZ, row_no INT, cells ARRAY<STRING>"
    ),
    "product_catalog": (
        "sku STRING, product_name STRING, model STRING, sku_groups ARRAY<STRING>, "
        "is_priority BOOLEAN, is_excluded BOOLEAN, lead_time_weeks INT"
    ),
    "unit_values": "model STRING, condition STRING, unit_cost DECIMAL(18,2), unit_retail DECIMAL(18,2)",
    "accessory_map": "label STRING, sku STRING, warehouse_only BOOLEAN",
    "close_requests": "request_id BIGINT, company_id BIGINT, requested_at TIMESTAMP_NTZ, dry_run BOOLEAN, reason STRING",
    "vendor_rules": "rule_id BIGINT, pattern STRING, category STRING, priority INT",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
