"""Teasers that the same readers click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def related_teasers(events: DataFrame, most: int = 10) -> DataFrame:
    """For each teaser the ``most`` others whose clicking readers overlap most with its own.

    Similarity is the share of common readers among all readers of the two. A
    reader counts once per teaser. Pairs come from a join by reader whose rows
    are counted before they leave their task, so what is shuffled grows with
    the pairs of teasers, not with the readers of each pair; a reader of very
    many teasers is split over tasks by Spark's handling of skewed joins.
    """
    clicks = events.filter((F.col("event_type") == "click") & F.col("user_id").isNotNull() & F.col("teaser_id").isNotNull())
    reads = clicks.select("user_id", "teaser_id").distinct()
    other = reads.select("user_id", F.col("teaser_id").alias("related_id"))
    common = reads.join(other, "user_id").filter("teaser_id < related_id")
    pairs = common.groupBy("teaser_id", "related_id").agg(F.count("*").alias("common_readers"))
    readers = reads.groupBy("teaser_id").agg(F.count("*").alias("readers"))
    sized = pairs.join(readers, "teaser_id").join(
        readers.select(F.col("teaser_id").alias("related_id"), F.col("readers").alias("related_readers")), "related_id"
    )
    similarity = F.col("common_readers") / (F.col("readers") + F.col("related_readers") - F.col("common_readers"))
    scored = sized.select("teaser_id", "related_id", "common_readers", similarity.alias("similarity"))
    both = scored.union(scored.select("related_id", "teaser_id", "common_readers", "similarity"))
    closest = Window.partitionBy("teaser_id").orderBy(F.desc("similarity"), "related_id")
    return both.withColumn("rnk", F.row_number().over(closest)).filter(F.col("rnk") <= most).select(
        "teaser_id", "related_id", "rnk", "common_readers", "similarity"
    )
