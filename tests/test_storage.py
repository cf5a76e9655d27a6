"""Versioned state storage, JDBC export and the whole batch job."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickstats import schemas
from clickstats.operators import experiments, validation
from clickstats.plans import jobs
from clickstats.sources import state_store, tables
from tests import builders as b
from tests.conftest import table_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ensure_tables_is_idempotent(spark, scratch_dir):
    location = os.path.join(scratch_dir, "state")
    assert state_store.ensure_tables(spark, location).count() == 0
    assert state_store.ensure_tables(spark, location).count() == 0
    assert state_store.current_version(spark, location) == 0
    results, snapshots = state_store.read_state(spark, location)
    assert results.schema.simpleString() == spark.createDataFrame([], schemas.RESULTS).schema.simpleString()
    assert snapshots.count() == 0


def test_failed_save_keeps_previous_version(spark, scratch_dir):
    location = os.path.join(scratch_dir, "state")
    folder = table_folder("sf0.001")
    results, snapshots = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    first = state_store.save_state(spark, location, results, snapshots)
    broken = snapshots.withColumn("clicks", F.when(F.lit(True), F.raise_error(F.lit("disk gone"))).cast("bigint"))
    with pytest.raises(Exception):
        state_store.save_state(spark, location, results.limit(1), broken)
    assert state_store.current_version(spark, location) == first
    stored, _ = state_store.read_state(spark, location)
    assert rows(stored) == rows(results)
    again = state_store.save_state(spark, location, results, snapshots)
    assert rows(state_store.read_state(spark, location, again)[1]) == rows(state_store.read_state(spark, location, first)[1])


def test_unreadable_commit_log_is_not_an_empty_one(spark, scratch_dir, monkeypatch):
    assert state_store.current_version(spark, os.path.join(scratch_dir, "nothing")) is None
    monkeypatch.setattr(state_store, "COMMITS_SCHEMA", "version no_such_type")
    with pytest.raises(AnalysisException):
        state_store.current_version(spark, scratch_dir)


def test_two_writers_of_one_version(spark, scratch_dir, monkeypatch):
    """The later writer learns that it lost, and readers never get one table from each."""
    folder = table_folder("sf0.001")
    results, snapshots = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    state_store.ensure_tables(spark, scratch_dir)
    monkeypatch.setattr(state_store, "current_version", lambda *_: 0)
    assert state_store.save_state(spark, scratch_dir, results, snapshots) == 1
    with pytest.raises(state_store.CompetingCommit):
        state_store.save_state(spark, scratch_dir, results.limit(1), snapshots.limit(2))
    assert [rows(t) for t in state_store.read_state(spark, scratch_dir)] == [rows(results), rows(snapshots)]


def test_old_run_after_a_newer_one_does_not_turn_state_back(spark, scratch_dir):
    old, new = b.message(entries=((0, 1, 1000), (1, 2, 1000))), b.message(entries=((0, 500, 1000), (1, 2, 1000)))
    deliveries = b.single_records(spark, [old, new])
    for tag, wanted in (("1", "arrival_seq = 100"), ("2", "arrival_seq = 101"), ("1", "arrival_seq = 100")):
        jobs.evaluate_deliveries(spark, deliveries.filter(wanted), scratch_dir, tag=tag)
    results, snapshots = state_store.read_state(spark, scratch_dir)
    assert [r["winner_variant"] for r in results.collect()] == [0]
    assert {r["variant_id"]: r["clicks"] for r in snapshots.collect()} == {0: 500, 1: 2}


def test_evaluate_deliveries_job(spark, scratch_dir):
    folder = table_folder("sf0.001")
    deliveries = tables.read_deliveries(spark, folder)
    prior_r, prior_s = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    location = os.path.join(scratch_dir, "job")
    run = jobs.evaluate_deliveries(spark, deliveries, location, prior_r, prior_s, tag="1")
    stored_r, stored_s = state_store.read_state(spark, location, run.version)
    want_r, want_s = jobs.merge_state(prior_r, prior_s, experiments.decided_records(deliveries))
    assert rows(stored_r) == rows(want_r)
    assert rows(stored_s) == rows(want_s)
    statuses = spark.read.parquet(run.part("record_status"))
    assert statuses.count() == validation.explode_records(deliveries).count()
    batches = spark.read.parquet(run.part("batch_status"))
    assert batches.count() == deliveries.count()
    rejected = spark.read.parquet(run.part("rejected"))
    assert rows(rejected) == rows(validation.rejected_messages(deliveries))
    # Rerunning the same run leaves the same tables.
    run2 = jobs.evaluate_deliveries(spark, deliveries, location, prior_r, prior_s, tag="1")
    assert rows(state_store.read_state(spark, location, run2.version)[0]) == rows(stored_r)


def test_batch_status_codes(spark):
    df = b.deliveries(
        spark,
        [
            '{"Records": []}',
            b.envelope(b.record(b.message()), b.record(b.message())),
            b.envelope(b.record(b.message()), b.record("bad")),
            b.envelope(b.record("bad"), b.record("also bad")),
        ],
    )
    from clickstats.operators import outcomes

    statuses = outcomes.record_status(validation.assess_records(df))
    got = {r["batch_id"]: r for r in outcomes.batch_status(df.select("batch_id"), statuses).collect()}
    assert [got[f"b000{i}"]["status_code"] for i in range(4)] == [200, 200, 207, 500]
    assert got["b0000"]["body"] == "[]" and got["b0000"]["processed"] == 0
    import json

    body = json.loads(got["b0002"]["body"])
    assert body == [{"status": "success", "test_id": "t:::headline:::1"}, {"status": "error", "error": "invalid_json"}]


def test_incremental_rounds_end_at_full_merge(spark, scratch_dir):
    folder = table_folder("sf0.001")
    deliveries = tables.read_deliveries(spark, folder)
    prior_r, prior_s = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    location = os.path.join(scratch_dir, "rounds")
    summary = jobs.incremental_upsert(spark, deliveries, prior_r, prior_s, location).orderBy("round").collect()
    assert [r["round"] for r in summary] == list(range(1, 11))
    final_r, final_s = state_store.read_state(spark, location)
    want_r, want_s = jobs.merge_state(prior_r, prior_s, experiments.decided_records(deliveries))
    assert rows(final_r) == rows(want_r) and rows(final_s) == rows(want_s)
    assert summary[-1]["tests"] == want_r.count() and summary[-1]["snapshots"] == want_s.count()


@pytest.mark.parametrize("partitions", [1, 8, 16])
def test_rounds_follow_exact_ranks(spark, scratch_dir, partitions):
    deliveries = tables.read_deliveries(spark, table_folder("sf0.1"))
    found = jobs.delivery_rounds(deliveries, os.path.join(scratch_dir, "order"), partitions=partitions)
    by_arrival = sorted((r["arrival_seq"], r["round"]) for r in found.select("arrival_seq", "round").collect())
    assert [r for _, r in by_arrival] == [10 * rank // len(by_arrival) + 1 for rank in range(len(by_arrival))]


def test_rounds_of_few_deliveries(spark, scratch_dir):
    # Ranks 0 to 3 of four would be rounds 1, 3, 6 and 8; equal arrivals share the later one.
    for seqs, want in [([], []), ([5], [1]), ([None, 7, 7, 9], [1, 6, 6, 8])]:
        df = spark.createDataFrame([(s,) for s in seqs], "arrival_seq bigint")
        found = jobs.delivery_rounds(df, os.path.join(scratch_dir, f"few-{len(seqs)}"), partitions=3)
        assert [r["round"] for r in found.orderBy("arrival_seq").collect()] == want


def test_rounds_put_stored_rows_first(spark, scratch_dir):
    """A stored row with a high arrival_seq still gives way to every delivery."""
    folder = table_folder("sf0.001")
    deliveries = tables.read_deliveries(spark, folder)
    late = F.lit(10**12).cast("bigint")
    prior_r = tables.read_results(spark, folder).withColumn("arrival_seq", late)
    prior_s = tables.read_snapshots(spark, folder).withColumn("arrival_seq", late)
    location = os.path.join(scratch_dir, "late-seeds")
    jobs.incremental_upsert(spark, deliveries, prior_r, prior_s, location, rounds=2)
    want_r, want_s = jobs.merge_state(prior_r, prior_s, experiments.decided_records(deliveries))
    final_r, final_s = state_store.read_state(spark, location)
    assert rows(final_r) == rows(want_r) and rows(final_s) == rows(want_s)
