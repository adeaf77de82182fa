"""Connected components of a graph given by its links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.session import shared_dir


def _kept(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node and component.

    ``links`` has columns a and b.  Each round points the larger neighbours of a
    node at its smallest one, then its smaller neighbours too, until nothing moves
    and every component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the longest path.  A busy node's neighbours are
    never gathered in one task: its minimum is aggregated and joined back.
    """
    shared_dir(spark)
    edges = _kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    state = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = _kept(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(small.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
