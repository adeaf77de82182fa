"""Several tables published together: readers see all tables of one run, or all of an earlier one.

Each run writes its tables under a version of its own and records the version last.  A run
that stops before leaves no record, so nothing of it is read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "version STRING, tables ARRAY<STRING>"


def publish(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> None:
    version = f"{time.time_ns():020d}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{version}/{name}")
    record = spark.createDataFrame([(version, list(tables))], RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the newest complete run."""
    newest = spark.read.schema(RECORD).parquet(f"{path}/published").orderBy(F.desc("version")).first()
    return {name: spark.read.parquet(f"{path}/{newest.version}/{name}") for name in newest.tables}
