"""The incremental order-line merge ends at the same table as a one-shot landing."""

import uuid

import pytest
from pyspark.sql import functions as F

from opsledger.session import shared_dir
from opsledger.sources import orders as src
from opsledger.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _paths(spark):
    base = f"{shared_dir(spark)}/merge-test-{uuid.uuid4().hex[:8]}"
    return f"{base}/table", f"{base}/state"


def test_merge_equals_landing(spark, odd_dir):
    raw = Tables(spark, odd_dir).order_lines
    table, state = _paths(spark)
    src.upsert_order_lines(raw, table, state, dates_per_job=60, compact_every=100)
    assert _rows(src.read_merged_order_lines(spark, table, state)) == _rows(src.land_order_lines(raw))


def test_stop_and_restart_resumes_after_last_batch(spark, odd_dir):
    raw = Tables(spark, odd_dir).order_lines
    table, state = _paths(spark)
    first = src.upsert_order_lines(raw, table, state, dates_per_job=60, compact_every=100, max_jobs=3)
    assert first == 180
    done = src._read_progress(spark, state)["last_batch_date"]
    rest = src.upsert_order_lines(raw, table, state, dates_per_job=60, compact_every=100)
    batch_dates = {r[0] for r in raw.selectExpr("to_date(loaded_at)").distinct().collect()}
    assert rest == len({d for d in batch_dates if d > done})
    assert _rows(src.read_merged_order_lines(spark, table, state)) == _rows(src.land_order_lines(raw))


def test_batches_applied_twice_change_nothing(spark, odd_dir):
    raw = Tables(spark, odd_dir).order_lines
    table, state = _paths(spark)
    src.upsert_order_lines(raw, table, state, dates_per_job=90, compact_every=1000)
    once = _rows(src.read_merged_order_lines(spark, table, state))
    # A fresh progress folder makes the job re-apply every batch onto the same table.
    _, state_again = _paths(spark)
    src.upsert_order_lines(raw, table, state_again, dates_per_job=90, compact_every=1000)
    assert _rows(src.read_merged_order_lines(spark, table, state_again)) == once


def test_older_load_never_replaces_newer(spark):
    import datetime as dt
    from decimal import Decimal
    # Made-up lines for this test: line 1 is re-exported cancelled, then an older copy arrives late.
    t = dt.datetime
    cols = ("line_id", "company_id", "order_name", "created_at", "cancelled_at", "lineitem_sku",
            "lineitem_name", "lineitem_price", "lineitem_quantity", "discount_amount", "taxes", "shipping",
            "loaded_at")
    d = Decimal("1.00")
    data = [
        (1, 7, "#1001", t(2025, 1, 6, 9), None, "100", "Chair", d, 1, d, d, d, t(2025, 1, 6, 10)),
        (1, 7, "#1001", t(2025, 1, 6, 9), t(2025, 1, 8), "100", "Chair", d, 1, d, d, d, t(2025, 1, 9, 10)),
        (1, 7, "#1001", t(2025, 1, 6, 9), None, "100", "Chair", d, 1, d, d, d, t(2025, 1, 7, 10)),
        (2, 7, "#1002", t(2025, 1, 7, 9), None, " 200.0", "Desk", d, 2, d, None, d, t(2025, 1, 20, 10)),
    ]
    raw = spark.createDataFrame(data, cols)
    table, state = _paths(spark)
    src.upsert_order_lines(raw, table, state, dates_per_job=1, compact_every=2)
    got = {r["line_id"]: r for r in src.read_merged_order_lines(spark, table, state).collect()}
    assert got[1]["cancelled_at"] == t(2025, 1, 8)
    assert got[2]["sku"] == "200"
    assert len(got) == 2


def test_daily_runs_compact_and_equal_the_landing(spark, sf0001):
    raw = Tables(spark, sf0001).order_lines
    days = [r[0] for r in raw.selectExpr("to_date(loaded_at) AS d").distinct().orderBy("d").limit(7).collect()]
    table, state = _paths(spark)
    for day in days:
        src.upsert_order_lines(raw.where(F.to_date("loaded_at") <= F.lit(day)), table, state, compact_every=3)
    progress = src._read_progress(spark, state)
    assert (progress.base_date, progress.dates_since_base) == (days[5], 1)
    assert _rows(src.read_merged_order_lines(spark, table, state)) == _rows(
        src.land_order_lines(raw.where(F.to_date("loaded_at") <= F.lit(days[-1]))))


def test_an_unreadable_log_is_an_error(spark, sf0001, tmp_path):
    raw = Tables(spark, sf0001).order_lines
    table, state = str(tmp_path / "table"), str(tmp_path / "state")
    src.upsert_order_lines(raw, table, state, compact_every=10_000)
    # Corrupted on purpose for the test.
    for file in (tmp_path / "table" / "log").glob("*/*.parquet"):
        file.write_bytes(b"broken")
        (file.parent / f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="(?i)parquet"):
        src.read_merged_order_lines(spark, table, state).collect()
