"""Spend landing: card and bank API pages to one common transaction table.

Pages are exploded on executors (``posexplode``); nothing is paged through
the driver.  A transaction id that appears on several pages of one company
(fetch windows overlap) is kept once, as the copy on the latest-fetched
page.  Rows with no amount or no valid date are rejected and counted;
credits and deposits are dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.columns import parse_iso_date

TRANSACTION_COLUMNS = ["company_id", "txn_id", "txn_date", "description", "amount", "category", "source"]
REJECT_REASONS = ("bad_date", "missing_amount")


def _blank_to_null(c):
    return F.when(F.col(c) != "", F.col(c)) if isinstance(c, str) else F.when(c != "", c)


def _latest_copy(items: DataFrame) -> DataFrame:
    """Keep one copy per (company, item id): the one on the latest-fetched page (then highest page_id).

    Items without an id cannot be matched across pages and are all kept.  ``landed_at`` is
    when the item was first fetched.
    """
    key = F.coalesce(F.col("item.id"),
                     F.concat(F.lit("\u0000page:"), F.col("page_id").cast("string"), F.lit(":"),
                              F.col("pos").cast("string")))
    ranked = items.withColumn("_key", key)
    newest = F.max_by(F.struct("item", "page_id", "pos"), F.struct("fetched_at", "page_id", "pos"))
    return (ranked.groupBy("company_id", "_key").agg(newest.alias("r"), F.min("fetched_at").alias("landed_at"))
            .select("company_id", F.col("r.item").alias("item"), F.col("r.page_id").alias("page_id"), "landed_at"))


def card_fields() -> list:
    """Typed card columns of one exploded ``item`` (before any copy is chosen)."""
    posted = F.col("item.posted_at_date")
    raw_date = F.when(posted.isNull() | (posted == ""), F.col("item.initiated_at_date")).otherwise(posted)
    cents = F.col("item.amount.amount")
    return [
        F.col("item.id").alias("txn_id"),
        parse_iso_date(raw_date).alias("txn_date"),
        F.col("item.description").alias("description"),
        (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount"),
        F.coalesce(_blank_to_null(F.col("item.merchant.mcc_description")), F.lit("Uncategorized")).alias("category"),
        F.lit("card").alias("source"),
        F.when(cents.isNull(), "missing_amount").alias("_amount_issue"),
        (cents > 0).alias("_is_spend"),
    ]


def card_items(card_pages: DataFrame) -> DataFrame:
    """Card page items, latest copy per id, with amount and date resolved (before filtering)."""
    items = card_pages.select("company_id", "page_id", "fetched_at", F.posexplode("items").alias("pos", "item"))
    return _latest_copy(items).select("company_id", "landed_at", *card_fields())


def _date_before_t(c):
    return parse_iso_date(F.substring_index(c, "T", 1))


def bank_fields() -> list:
    """Typed bank columns of one exploded ``item``; money out becomes a positive amount."""
    amount = F.col("item.amount")
    return [
        F.col("item.id").alias("txn_id"),
        F.coalesce(_date_before_t(F.col("item.postedAt")), _date_before_t(F.col("item.createdAt"))).alias("txn_date"),
        F.coalesce(_blank_to_null(F.col("item.bankDescription")), _blank_to_null(F.col("item.note")),
                   F.lit("Unknown")).alias("description"),
        F.abs(amount).cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.col("item.kind"), F.lit("Unknown")).alias("category"),
        F.lit("bank").alias("source"),
        F.when(amount.isNull(), "missing_amount").alias("_amount_issue"),
        (amount < 0).alias("_is_spend"),
    ]


def bank_items(bank_pages: DataFrame) -> DataFrame:
    """Bank transactions, latest copy per id, sign flipped for money out (before filtering)."""
    items = bank_pages.select("company_id", "page_id", "fetched_at",
                              F.posexplode("transactions").alias("pos", "item"))
    return _latest_copy(items).select("company_id", "landed_at", *bank_fields())


def reject_reason() -> "F.Column":
    """Why a classified item is rejected (null when kept): no amount, or a spend row with no valid date."""
    return (F.when(F.col("_amount_issue").isNotNull(), F.col("_amount_issue"))
            .when(F.col("_is_spend") & F.col("txn_date").isNull(), "bad_date"))


def _classified(card_pages: DataFrame | None, bank_pages: DataFrame | None) -> DataFrame:
    """All items of both feeds with a reject reason (null when kept) and a spend flag; one feed may be missing."""
    frames = []
    if card_pages is not None:
        frames.append(card_items(card_pages))
    if bank_pages is not None:
        frames.append(bank_items(bank_pages))
    if not frames:
        raise ValueError("give card pages, bank pages or both; a feed without rows may be an empty table")
    allx = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return allx.withColumn("reject_reason", reject_reason())


def land_spend_transactions(card_pages: DataFrame | None, bank_pages: DataFrame | None) -> DataFrame:
    """One row per kept spend transaction: positive amount, valid date, both feeds stacked."""
    return spend_landings(card_pages, bank_pages).select(*TRANSACTION_COLUMNS)


def spend_landings(card_pages: DataFrame | None, bank_pages: DataFrame | None) -> DataFrame:
    """The kept spend transactions with ``landed_at``, when each was first fetched."""
    c = _classified(card_pages, bank_pages)
    return c.where(F.col("reject_reason").isNull() & F.col("_is_spend")).select(*TRANSACTION_COLUMNS, "landed_at")


def transaction_rejects(card_pages: DataFrame | None, bank_pages: DataFrame | None) -> DataFrame:
    """Count of rejected rows per company, source and reason (only counts > 0)."""
    c = _classified(card_pages, bank_pages)
    return (c.where(F.col("reject_reason").isNotNull())
            .groupBy("company_id", "source", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rejected")))
