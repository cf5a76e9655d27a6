"""What other winner thresholds would have decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstats.functions.ctr import experiment_ctr
from clickstats.operators.experiments import with_distinct_variants

THRESHOLDS = (1.05, 1.1, 1.2, 1.3, 1.5)


def threshold_backtest(accepted: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """Per threshold: tests, tests that get a winner, first winners that still lead at the end, and their mean views.

    A record's variants are ranked once, as only the best can win, whatever the
    threshold. All thresholds are then judged in one aggregation by test, which
    keeps each test's first winners and last leaders, not its records.
    """
    rated = F.transform(
        "distinct", lambda d: F.struct(experiment_ctr(d["views"], d["clicks"]).alias("ctr"), d["id"].alias("id"))
    )
    ranked = with_distinct_variants(accepted).select(
        "test_id",
        F.struct("arrival_seq", "record_pos").alias("ord"),
        F.sort_array(rated, asc=False).alias("ranked"),
        F.aggregate("distinct", F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d["views"]).cast("decimal(38,0)")).alias("views"),
    )
    best, second = F.get("ranked", F.lit(0)), F.coalesce(F.get("ranked", F.lit(1))["ctr"], F.lit(0.0))
    records = ranked.select(
        "test_id", "ord", "views", best.alias("best"), second.alias("second"),
        F.transform(F.filter("ranked", lambda r: r["ctr"] == best["ctr"]), lambda r: r["id"]).alias("leaders"),
    )

    def first_winner(threshold: float):
        wins = (F.col("best.ctr") > 0) & (F.col("best.ctr") >= F.col("second") * F.lit(threshold))
        return F.min(F.when(wins, F.struct("ord", F.col("best.id").alias("id"), "views")))

    tests = records.groupBy("test_id").agg(
        F.max_by("leaders", "ord").alias("leaders"), *[first_winner(t).alias(f"first_{n}") for n, t in enumerate(thresholds)]
    )
    # One row holds all thresholds, so that the messages are read once and not for each of them.
    counts = tests.agg(
        F.count("*").alias("tests"),
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.count(f"first_{n}").alias("decided"),
                    F.count_if(F.array_contains("leaders", F.col(f"first_{n}.id"))).alias("held"),
                    (F.sum(f"first_{n}.views").cast("double") / F.count(f"first_{n}")).alias("mean_views"),
                )
                for n, t in enumerate(thresholds)
            ]
        ).alias("judged"),
    )
    return counts.select("tests", F.inline("judged")).select("threshold", "tests", "decided", "held", "mean_views")
