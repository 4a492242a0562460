"""Connected components of links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``), its ``component``: the smallest node it reaches.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour (the large-star and small-star steps of Kiveris et al.),
    which ends after about log(n) rounds with one star for each component. The
    links stay distributed; every round is kept in the session's checkpoint
    folder, so that lost executors cost one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select(F.col("v"), F.col("v")).distinct())
        before = state
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
