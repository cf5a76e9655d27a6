"""Whether a test's leading variant is ahead by more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two-sided 95 percent bound of the standard normal distribution.
Z_BOUND = 1.96


def winner_significance(snapshots: DataFrame, results: DataFrame, bound: float = Z_BOUND) -> DataFrame:
    """Pooled two-proportion z test between the two variants with the highest click rates.

    Variants without impressions are left out, and so are tests with fewer than
    two others. Equal rates go by variant id. Without any click, or with a click
    for every impression, there is no z score and nothing is significant. The
    stored winner stands beside it.
    """
    views, clicks = F.col("impressions").cast("double"), F.col("clicks").cast("double")
    rated = snapshots.filter(F.col("impressions") > 0).select(
        "test_id", "variant_id", views.alias("n"), clicks.alias("c"), (clicks / views).alias("rate")
    )
    best_first = Window.partitionBy("test_id").orderBy(F.desc("rate"), "variant_id")
    leading = rated.withColumn("place", F.row_number().over(best_first)).filter("place <= 2")
    variant = F.struct("variant_id", "n", "c", "rate")
    pairs = leading.groupBy("test_id").agg(
        F.max(F.when(F.col("place") == 1, variant)).alias("a"), F.max(F.when(F.col("place") == 2, variant)).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    pairs = pairs.filter(b.isNotNull()).withColumn("p", (a["c"] + b["c"]) / (a["n"] + b["n"]))
    error = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / a["n"] + 1 / b["n"]))
    scored = pairs.select(
        "test_id",
        a["variant_id"].alias("leader"),
        b["variant_id"].alias("runner_up"),
        F.when((F.col("p") > 0) & (F.col("p") < 1), (a["rate"] - b["rate"]) / error).alias("z_score"),
    )
    return scored.join(results.select("test_id", "winner_variant"), "test_id", "left").select(
        "test_id", "leader", "runner_up", "z_score", F.coalesce(F.col("z_score") >= bound, F.lit(False)).alias("significant"), "winner_variant"
    )
