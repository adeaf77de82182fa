"""Prose for the weekly sales, spend and stock sections and the monthly close.

Each section's facts are written as plain sentences by Spark expressions
from the computed tables (one row per company, period and section), and
wrapped in a prompt for a language model.  A narrator is any function that
turns a list of prompts into a list of texts, such as a client for a hosted
model; it runs on the executors over Arrow batches with ``mapInPandas``.
With no narrator the facts themselves are the prose, marked ``template``,
so the reports never depend on a model being reachable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NARRATION_COLUMNS = ["company_id", "period", "section", "facts", "prompt", "prose", "narrated_by"]
NARRATION_SCHEMA = ("company_id BIGINT, period DATE, section STRING, facts STRING, prompt STRING, "
                    "prose STRING, narrated_by STRING")

def _money(c: str) -> F.Column:
    return F.format_number(F.coalesce(F.col(c), F.lit(0)).cast("double"), 2)


def section_facts(sales: DataFrame, spend: DataFrame, stock: DataFrame, close: DataFrame) -> DataFrame:
    """One row per company, period and section with the section's facts as sentences."""
    s = sales.select(
        "company_id", F.col("week").alias("period"), F.lit("sales").alias("section"),
        F.concat(F.lit("Week of "), F.col("week").cast("string"), F.lit(": gross core sales $"), _money("gross_core"),
                 F.lit(", net core $"), _money("net_core"), F.lit(", segment revenue $"), _money("segment_revenue"),
                 F.lit(" from "), F.col("order_count").cast("string"), F.lit(" orders; "),
                 F.col("gross_units").cast("string"), F.lit(" units sold, "),
                 F.col("cancelled_units").cast("string"), F.lit(" cancelled.")).alias("facts"))
    change = F.when(F.col("pct_change").isNotNull(),
                    F.concat(F.lit(" ("), F.format_number(F.col("pct_change"), 1), F.lit("% against the week before)")))
    p = spend.select(
        "company_id", F.col("week").alias("period"), F.lit("spend").alias("section"),
        F.concat(F.lit("Week of "), F.col("week").cast("string"), F.lit(": spend $"), _money("total_spend"),
                 F.coalesce(change, F.lit("")), F.lit(" over "), F.col("txn_count").cast("string"),
                 F.lit(" transactions; largest charge $"), _money("largest"), F.lit(".")).alias("facts"))
    k = stock.select(
        "company_id", F.col("report_date").alias("period"), F.lit("stock").alias("section"),
        F.concat(F.lit("Stock report of "), F.col("report_date").cast("string"), F.lit(": "),
                 F.col("critical_count").cast("string"), F.lit(" items need reordering now"),
                 F.when(F.col("names").isNotNull() & (F.col("names") != ""),
                        F.concat(F.lit(" ("), F.col("names"), F.lit(")"))).otherwise(F.lit("")),
                 F.lit(".")).alias("facts"))
    c = close.where(F.col("snapshot_date").isNotNull()).select(
        "company_id", F.col("month_end").alias("period"), F.lit("close").alias("section"),
        F.concat(F.lit("Month ending "), F.col("month_end").cast("string"), F.lit(": "),
                 F.col("sellable_units").cast("string"), F.lit(" sellable units ("),
                 F.col("new_units").cast("string"), F.lit(" new, "), F.col("open_box_units").cast("string"),
                 F.lit(" open-box) valued at $"), _money("cost_value"), F.lit(" cost and $"),
                 _money("retail_value"), F.lit(" retail; "), F.col("warranty_units").cast("string"),
                 F.lit(" warranty units; snapshot of "), F.col("snapshot_date").cast("string"),
                 F.when(F.col("stale"), F.lit(" (stale)")).otherwise(F.lit("")), F.lit(".")).alias("facts"))
    return s.unionByName(p).unionByName(k).unionByName(c)


def with_prompts(facts: DataFrame) -> DataFrame:
    instruction = F.concat(F.lit("Write two or three plain sentences for a business owner about this "),
                           F.col("section"),
                           F.lit(" section. Use only the figures given; do not invent numbers.\n\nFacts:\n"))
    return facts.withColumn("prompt", F.concat(instruction, F.col("facts")))


def narrate(prompts: DataFrame, narrator: Callable[[list[str]], list[str]] | None = None,
            name: str = "model") -> DataFrame:
    """Add ``prose``: the narrator's text for each prompt, or the facts themselves without one."""
    if narrator is None:
        return prompts.select(*NARRATION_COLUMNS[:5], F.col("facts").alias("prose"),
                              F.lit("template").alias("narrated_by"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = list(narrator(b["prompt"].tolist()))
            yield b.assign(prose=texts, narrated_by=name)[NARRATION_COLUMNS]

    return prompts.select(*NARRATION_COLUMNS[:5]).mapInPandas(run, NARRATION_SCHEMA)
