"""Connected components of a table of links, by star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstats.llm.storage import stored


def _towards_smallest(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's far end together with the smallest node its near end knows of."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each round hangs nodes below smaller ones and stores the links. Paths
    shrink to stars in a number of rounds that grows with the logarithm of
    their length. Without links the result is empty.
    """
    down = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).filter("node != component").union(
                down.select("b", "b").distinct()
            )
        seen = state
        both = down.filter("a != b").union(down.filter("a != b").select("b", "a"))
        # Larger neighbours of each node move below the smallest node in reach ...
        large = _towards_smallest(both, both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... then so do the node itself and its smaller neighbours.
        small = _towards_smallest(large, large)
        moved = small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).filter("a != b").distinct()
        down = stored(moved, "links")
