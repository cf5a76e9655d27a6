"""Experiment decisions: CTR per variant and the winner rule.

A variant wins when its CTR is above 0 and at least ``threshold`` times the
CTR of every other distinct variant id, compared unrounded in binary64. Since
multiplying by a threshold above 1 keeps order, beating the runner-up means
beating everyone, so the rule needs only the two highest CTRs of a sorted
array: no pairwise comparison and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstats.functions.ctr import experiment_ctr
from clickstats.operators.validation import accepted_records, assess_records

WINNER_THRESHOLD = 1.2


def with_distinct_variants(df: DataFrame, source: str = "variants", out: str = "distinct") -> DataFrame:
    """Adds ``out``: one entry per distinct id of ``source``, the entry at the highest position winning.

    Sorting struct(id, pos) groups each id's entries with the last one at the
    end of its run, so an entry survives when the next sorted entry has
    another id. The sorted array is its own column, so it is built once per
    row: O(n log n) in the variants of one message.
    """
    ordered = F.array_sort(
        F.transform(
            F.col(source),
            lambda v, i: F.struct(
                v["id"].alias("id"), i.alias("pos"), v["views"].alias("views"), v["clicks"].alias("clicks")
            ),
        )
    )
    staged = df.select("*", ordered.alias("_sorted"))
    last_of_run = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(F.get(F.col("_sorted"), i + 1)["id"] != x["id"], F.lit(True)),
    )
    return staged.select("*", last_of_run.alias(out)).drop("_sorted")


def with_winner(accepted: DataFrame, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """Adds winner_variant: the variant whose CTR is above 0 and at least ``threshold``
    times every other distinct id's CTR, else NULL."""
    if threshold <= 1:
        raise ValueError("the winner threshold must be above 1, or the winner is not unique")
    ranked = F.sort_array(
        F.transform(
            "_distinct",
            lambda d: F.struct(experiment_ctr(d["views"], d["clicks"]).alias("ctr"), d["id"].alias("id")),
        ),
        asc=False,
    )
    staged = with_distinct_variants(accepted, "variants", "_distinct").select("*", ranked.alias("_ranked"))
    staged = staged.select(
        "*", F.get(F.col("_ranked"), 0).alias("_top"), F.coalesce(F.get(F.col("_ranked"), 1)["ctr"], F.lit(0.0)).alias("_runner")
    )
    winner = F.when(
        (F.col("_top.ctr") > 0) & (F.col("_top.ctr") >= F.col("_runner") * F.lit(threshold)), F.col("_top.id")
    )
    return staged.select("*", winner.alias("winner_variant")).drop("_distinct", "_ranked", "_top", "_runner")


def compute_ctr(accepted: DataFrame) -> DataFrame:
    """Unrounded CTR of every variant entry of every accepted message (0.0 without views)."""
    return accepted.select(
        "batch_id", "record_pos", F.posexplode("variants").alias("variant_pos", "v")
    ).select(
        "batch_id",
        "record_pos",
        F.col("variant_pos").cast("int").alias("variant_pos"),
        F.col("v.id").alias("variant_id"),
        F.col("v.views").alias("views"),
        F.col("v.clicks").alias("clicks"),
        experiment_ctr(F.col("v.views"), F.col("v.clicks")).alias("ctr"),
    )


def variant_ctrs(accepted: DataFrame) -> DataFrame:
    """CTR per distinct variant id of each accepted message; a repeated id's last entry counts."""
    return with_distinct_variants(accepted).select(
        "batch_id", "record_pos", "arrival_seq", "test_id", F.explode("distinct").alias("d")
    ).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "test_id",
        F.col("d.id").alias("variant_id"),
        experiment_ctr(F.col("d.views"), F.col("d.clicks")).alias("ctr"),
    )


def determine_winner(accepted: DataFrame, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """The winner of every accepted message, NULL where no variant leads by the threshold."""
    return with_winner(accepted, threshold).select(
        "batch_id", "record_pos", "arrival_seq", "test_id", "winner_variant"
    )


def decided_records(deliveries: DataFrame, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """Accepted records with their winner: the input of every state change."""
    return with_winner(accepted_records(deliveries), threshold)


def evaluate_messages(deliveries: DataFrame, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """Every record decided: accepted with its winner, or rejected with its first error."""
    assessed = assess_records(deliveries)
    return with_winner(assessed, threshold).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "accepted",
        "test_id",
        "error",
        "winner_variant",
    )
