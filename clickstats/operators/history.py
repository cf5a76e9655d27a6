"""How tests evolve across messages: late arrivals, winner changes, versions, regressions.

Each query orders a test's writes (its prior row first, then accepted records
by arrival_seq and record position) with a skew-safe ordered scan per test or
variant key (see sequences). Only a few narrow columns travel through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.ctr import experiment_ctr, snapshot_ctr
from clickstats.functions.jsonvalues import member, to_long
from clickstats.operators.experiments import with_distinct_variants
from clickstats.operators.sequences import ordered_scan
from clickstats.operators.state import write_order


def _order(is_new: bool) -> Column:
    return write_order(is_new, F.col("record_pos") if is_new else F.lit(-1))


def _test_writes(prior_results: DataFrame, decided: DataFrame) -> DataFrame:
    """Writes per test: prior rows then accepted records, with their time and winner."""
    before = prior_results.select(
        "test_id",
        _order(False).alias("ord"),
        F.lit(False).alias("is_record"),
        F.lit(None).cast("string").alias("batch_id"),
        F.lit(None).cast("int").alias("record_pos"),
        "arrival_seq",
        F.col("evaluated_at").alias("ts"),
        "winner_variant",
    )
    after = decided.select(
        "test_id",
        _order(True).alias("ord"),
        F.lit(True).alias("is_record"),
        "batch_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "arrival_seq",
        F.col("msg_timestamp").alias("ts"),
        "winner_variant",
    )
    return before.unionByName(after)


def late_messages(prior_results: DataFrame, decided: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Accepted messages older than a message of the same test applied before them."""
    writes = ordered_scan(_test_writes(prior_results, decided), ["test_id"], "ord", ["ts"], running_max="ts", width=chunk_width)
    writes = writes.withColumnRenamed("max_before", "newest_before")
    return writes.filter(
        F.col("is_record") & F.col("ts").isNotNull() & (F.col("ts") < F.col("newest_before"))
    ).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "test_id",
        F.col("ts").alias("msg_timestamp"),
        "newest_before",
        F.floor((F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint").alias(
            "lag_seconds"
        ),
    )


def winner_changes(prior_results: DataFrame, decided: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Every applied record that changed its test's stored winner (null-safe)."""
    writes = ordered_scan(_test_writes(prior_results, decided), ["test_id"], "ord", ["winner_variant"], width=chunk_width)
    writes = writes.withColumn("old_winner", F.col("prev.winner_variant"))
    return writes.filter(F.col("is_record") & ~F.col("old_winner").eqNullSafe(F.col("winner_variant"))).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "test_id",
        "old_winner",
        F.col("winner_variant").alias("new_winner"),
    )


def result_versions(prior_results: DataFrame, decided: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Version history of each test's result row, with validity ranges in arrival order."""
    writes = ordered_scan(_test_writes(prior_results, decided), ["test_id"], "ord", ["arrival_seq"], width=chunk_width)
    return writes.select(
        "test_id",
        F.col("seq").alias("version"),
        "winner_variant",
        F.col("ts").alias("evaluated_at"),
        F.col("arrival_seq").alias("valid_from_seq"),
        F.col("next.arrival_seq").alias("valid_to_seq"),
        F.col("next").isNull().alias("is_current"),
    )


def _variant_writes(prior_snapshots: DataFrame, snap_rows: DataFrame) -> DataFrame:
    before = prior_snapshots.select(
        "test_id",
        "variant_id",
        _order(False).alias("ord"),
        F.lit(False).alias("is_record"),
        F.lit(None).cast("string").alias("batch_id"),
        F.lit(None).cast("int").alias("record_pos"),
        "arrival_seq",
        F.col("impressions").alias("views"),
        "clicks",
    )
    after = snap_rows.select(
        "test_id",
        "variant_id",
        _order(True).alias("ord"),
        F.lit(True).alias("is_record"),
        "batch_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "arrival_seq",
        F.col("impressions").alias("views"),
        "clicks",
    )
    return before.unionByName(after)


def counter_regressions(prior_snapshots: DataFrame, snap_rows: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Snapshot rows whose running totals fell below the previously applied ones."""
    writes = ordered_scan(
        _variant_writes(prior_snapshots, snap_rows), ["test_id", "variant_id"], "ord", ["views", "clicks"], width=chunk_width
    ).select("*", F.col("prev.views").alias("prev_views"), F.col("prev.clicks").alias("prev_clicks"))
    return writes.filter(
        F.col("is_record")
        & F.col("prev").isNotNull()
        & ((F.col("views") < F.col("prev_views")) | (F.col("clicks") < F.col("prev_clicks")))
    ).select("batch_id", "record_pos", "test_id", "variant_id", "prev_views", "views", "prev_clicks", "clicks")


def variant_counter_history(decided: DataFrame, chunk_width: int | None = None) -> DataFrame:
    """Each variant's running totals and CTR across its test's accepted messages, with deltas."""
    rows = with_distinct_variants(decided).select(
        "test_id",
        "batch_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "arrival_seq",
        "msg_timestamp",
        F.explode("distinct").alias("d"),
    ).select(
        "test_id",
        F.col("d.id").alias("variant_id"),
        "batch_id",
        "record_pos",
        "arrival_seq",
        "msg_timestamp",
        F.col("d.views").alias("impressions"),
        F.col("d.clicks").alias("clicks"),
    )
    rows = rows.withColumn("ord", F.struct("arrival_seq", "record_pos")).withColumn("is_record", F.lit(True))
    scanned = ordered_scan(rows, ["test_id", "variant_id"], "ord", ["impressions", "clicks"], width=chunk_width)
    return scanned.select(
        "test_id",
        "variant_id",
        "seq",
        "batch_id",
        "record_pos",
        "arrival_seq",
        "msg_timestamp",
        "impressions",
        "clicks",
        snapshot_ctr(F.col("impressions"), F.col("clicks")).alias("ctr"),
        (F.col("impressions") - F.col("prev.impressions")).alias("views_delta"),
        (F.col("clicks") - F.col("prev.clicks")).alias("clicks_delta"),
    )


def test_lift(results: DataFrame) -> DataFrame:
    """Leader, its CTR, the runner-up CTR and the lift of each test's stored message."""
    payload = F.try_parse_json(F.col("raw_payload"))
    typed = F.transform(
        F.try_variant_get(payload, "$.variants", "array<variant>"),
        lambda v: F.struct(
            to_long(member(v, "$.id")).alias("id"),
            to_long(member(v, "$.views")).alias("views"),
            to_long(member(v, "$.clicks")).alias("clicks"),
        ),
    )
    typed_rows = with_distinct_variants(results.select("test_id", "winner_variant", typed.alias("typed")), "typed")
    ctrs = F.transform(
        "distinct",
        lambda d: F.struct(
            (-experiment_ctr(d["views"], d["clicks"])).alias("neg_ctr"),
            d["id"].alias("id"),
        ),
    )
    with_ranked = typed_rows.select("test_id", "winner_variant", F.array_sort(ctrs).alias("ranked"))
    leader = F.get(F.col("ranked"), 0)
    runner = F.coalesce(-F.get(F.col("ranked"), 1)["neg_ctr"], F.lit(0.0))
    return with_ranked.select(
        "test_id",
        F.coalesce(F.size("ranked"), F.lit(0)).cast("int").alias("variants"),
        leader["id"].alias("leader"),
        (-leader["neg_ctr"] + F.lit(0.0)).alias("leader_ctr"),
        (runner + F.lit(0.0)).alias("runner_up_ctr"),
        F.when(runner != 0, -leader["neg_ctr"] / runner).alias("lift"),
        "winner_variant",
    )


def test_overview(results: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per test: stored winner and times, and pooled counters over its snapshot rows."""
    pooled = snapshots.groupBy("test_id").agg(
        F.count("*").alias("variants"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )
    joined = results.select("test_id", "winner_variant", "evaluated_at", "updated_at").join(
        pooled, "test_id", "left"
    )
    impressions = F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    return joined.select(
        "test_id",
        "winner_variant",
        "evaluated_at",
        "updated_at",
        F.coalesce(F.col("variants"), F.lit(0)).cast("bigint").alias("variants"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        F.when(impressions > 0, clicks.cast("double") / impressions.cast("double")).alias("pooled_ctr"),
    )
