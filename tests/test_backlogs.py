"""Streams take a backlog of small files in few micro-batches, and reports over it stay the same.

All deliveries and events are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from clickstats import schemas
from clickstats.plans import queries
from clickstats.sources import state_store
from tests import builders

FILES = 5


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Deliveries and events in several files each, with empty stored state."""
    folder = tmp_path_factory.mktemp("backlog")
    tables = {
        "deliveries": builders.single_records(spark, [*[builders.message(f"test {n % 3}") for n in range(9)], "no json"]),
        "user_events": spark.createDataFrame(
            [(n, n % 2, ("click", "impression")[n % 3 > 0], "2022-03-01 10:00:00", "mobile", ("DE", "FR")[n % 5 > 1]) for n in range(30)],
            schemas.USER_EVENTS,
        ),
        "ab_test_results": builders.empty_results(spark),
        "ab_test_variant_snapshots": builders.empty_snapshots(spark),
    }
    for name, df in tables.items():
        rows, parts = df.toArrow(), FILES if name in ("deliveries", "user_events") else 1
        os.makedirs(folder / f"{name}.parquet")
        step = -(-rows.num_rows // parts)
        for n in range(parts):
            pq.write_table(rows.slice(n * step, step), folder / f"{name}.parquet" / f"part-{n}.parquet")
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_in(monkeypatch, location, query, spark, folder):
    monkeypatch.setattr(queries, "work_location", lambda spark, name: location)
    return rows(query(spark, folder))


@pytest.mark.parametrize(
    "stream, batch",
    [
        (queries.stream_results, queries.upsert_results),
        (queries.stream_batch_status, queries.batch_status),
        (queries.stream_rejected_messages, queries.rejected_messages),
        (queries.stream_record_status, queries.record_status),
        (queries.stream_snapshots, queries.upsert_snapshots),
    ],
)
def test_small_files_of_deliveries_share_a_micro_batch(spark, backlog, scratch_dir, monkeypatch, stream, batch):
    want = rows(batch(spark, backlog))
    assert run_in(monkeypatch, scratch_dir, stream, spark, backlog) == want and want
    assert os.listdir(f"{scratch_dir}/log") == ["epoch=0"]


@pytest.mark.parametrize(
    "stream, batch",
    [
        (queries.stream_teaser_ctr, queries.teaser_ctr),
        (queries.stream_country_ctr_gap, queries.country_ctr_gap),
    ],
)
def test_small_files_of_events_share_a_micro_batch(spark, backlog, scratch_dir, monkeypatch, stream, batch):
    want = rows(batch(spark, backlog))
    assert run_in(monkeypatch, scratch_dir, stream, spark, backlog) == want and want
    assert state_store.commits(spark, scratch_dir).count() == 1
