"""Categories for spend that arrives without one, learned from how categorised charges are described.

A description counts by its vendor key.  An unknown key falls back to its first two
words, then to the first, and at last to the most common category of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.text import vendor_key

HELD_OUT_DAYS = 91
UNCATEGORIZED = "Uncategorized"


def _levels() -> Column:
    """What a vendor key is looked up by, the most exact first in rank: the key, two words, one word, nothing."""
    words = F.split("vendor_key", " ")
    shorter = [F.array_join(F.slice(words, 1, n), " ") for n in range(3)]
    return F.array(*[F.struct(F.lit(level).alias("level"), text.alias("words"))
                     for level, text in enumerate([*shorter, F.col("vendor_key")])])


def learn_categories(labelled: DataFrame) -> DataFrame:
    """The most common category for every lookup: level, words, category and its share (ties: first by code point).

    ``labelled`` needs vendor_key and category.
    """
    counts = (labelled.groupBy("vendor_key", "category").agg(F.count("*").alias("n"))
              .select("category", "n", F.inline(_levels())).groupBy("level", "words", "category").agg(F.sum("n").alias("n")))
    best = F.min_by(F.struct("category", "n"), F.struct(-F.col("n"), F.col("category")))
    return (counts.groupBy("level", "words").agg(best.alias("b"), F.sum("n").alias("total"))
            .select("level", "words", F.col("b.category").alias("category"), (F.col("b.n") / (F.col("total") + 1)).alias("share")))


def categorize_spend(txns: DataFrame) -> DataFrame:
    """Predict categories for bank charges, uncategorised card charges and the newest categorised ones.

    The last are held out from learning, so that given and predicted categories can be
    compared.  Each vendor key is looked up once, however many charges share it.
    """
    labelled = (F.col("source") == "card") & (F.col("category") != UNCATEGORIZED)
    newest = txns.where(labelled).agg(F.date_sub(F.max("txn_date"), HELD_OUT_DAYS).alias("d")).first().d
    held_out = labelled & (F.col("txn_date") > F.lit(newest).cast("date"))
    keyed = txns.withColumn("vendor_key", vendor_key("description"))
    learned = learn_categories(keyed.where(labelled & ~held_out))
    asked = keyed.where(held_out | ~labelled)
    found = (asked.select("vendor_key").distinct().select("vendor_key", F.inline(_levels()))
             .join(learned, ["level", "words"]).groupBy("vendor_key")
             .agg(F.max_by(F.struct("category", "share"), "level").alias("p")))
    return asked.join(found, "vendor_key").select(
        "company_id", "source", "txn_id", F.when(held_out, F.col("category")).alias("given_category"),
        F.col("p.category").alias("predicted_category"), F.col("p.share").alias("confidence"))
