"""State that several runs write: no run's writes are lost, whatever the order. Messages are made up for the tests."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from clickstats.operators import experiments
from clickstats.plans import jobs
from clickstats.sources import shared_state, tables
from tests import builders as b
from tests.conftest import table_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_deliveries(spark, count=24):
    draw = random.Random(8)
    bodies = [
        b.message(f"test {draw.randrange(6)}", tuple((v, draw.randrange(50), 100) for v in range(draw.randrange(2, 4))))
        for _ in range(count)
    ]
    return b.single_records(spark, bodies)


def test_runs_in_any_order_equal_one_merge(spark, scratch_dir):
    folder = table_folder("sf0.001")
    prior = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    deliveries = made_up_deliveries(spark)
    shared_state.seed(spark, scratch_dir, *prior)
    shares = [F.col("arrival_seq") >= 116, F.col("arrival_seq") < 108, F.col("arrival_seq").between(105, 117)]

    def run(n):
        jobs.evaluate_share(spark, deliveries.filter(shares[n]), scratch_dir, f"run {n}")

    run(0)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(run, (1, 2)))
    want = [rows(t) for t in jobs.merge_state(*prior, experiments.decided_records(deliveries))]
    assert [rows(t) for t in shared_state.read_state(spark, scratch_dir)] == want
    run(1)
    shared_state.seed(spark, scratch_dir, *prior)
    shared_state.compact(spark, scratch_dir, most=1)
    assert [rows(t) for t in shared_state.read_state(spark, scratch_dir)] == want


def test_failed_run_changes_nothing(spark, scratch_dir):
    decided = experiments.decided_records(made_up_deliveries(spark, 6))
    shared_state.commit(spark, scratch_dir, "good", decided)
    before = [rows(t) for t in shared_state.read_state(spark, scratch_dir)]
    # The result table is written before the variants are read and fail.
    broken = decided.withColumn("variants", F.when(F.col("arrival_seq") > 0, F.raise_error(F.lit("disk gone"))).cast(decided.schema["variants"].dataType))
    with pytest.raises(Exception, match="disk gone"):
        shared_state.commit(spark, scratch_dir, "bad", broken.withColumn("arrival_seq", F.col("arrival_seq") + 100))
    assert len(os.listdir(os.path.join(scratch_dir, "results"))) == 2
    assert [rows(t) for t in shared_state.read_state(spark, scratch_dir)] == before


def test_compaction_leaves_other_buckets_alone(spark, scratch_dir):
    decided = experiments.decided_records(made_up_deliveries(spark))
    shared_state.commit(spark, scratch_dir, "all", decided)
    for n in range(2):
        shared_state.commit(spark, scratch_dir, f"more {n}", decided.filter("test_id = 'test 3'"))
    before, state = shared_state._current(spark, scratch_dir), [rows(t) for t in shared_state.read_state(spark, scratch_dir)]
    shared_state.compact(spark, scratch_dir, most=2)
    after = shared_state._current(spark, scratch_dir)
    (changed,) = {bucket for (name, bucket), attempts in before.items() if after[name, bucket] != attempts}
    assert len(before["results", changed]) == 3 and len(after["results", changed]) == 1
    assert len({bucket for _, bucket in before}) > 1
    assert [rows(t) for t in shared_state.read_state(spark, scratch_dir)] == state


def test_empty_state_and_run_without_records(spark, scratch_dir):
    assert [t.count() for t in shared_state.read_state(spark, scratch_dir)] == [0, 0]
    jobs.evaluate_share(spark, b.deliveries(spark, ["{}"]), scratch_dir, "nothing")
    assert shared_state.is_committed(spark, scratch_dir, "nothing")
    assert [t.count() for t in shared_state.read_state(spark, scratch_dir)] == [0, 0]
