"""Connected components of a graph of document ids, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.storage import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link and only stars' centres are pointed at."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
    return tangled.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a``, ``b``); a component is named by its smallest node.

    Each round points every node's larger neighbours, then its smaller ones,
    at the smallest node next to it, so that long chains halve, until all links
    are stars.  Rows are only grouped into minima and joined, never
    gathered.  An empty table gives an empty result.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = stored(smaller.select("a", F.col("least").alias("b"))
                       .unionByName(smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
