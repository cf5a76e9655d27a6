"""Streaming jobs equal their batch counterparts, across micro-batch splits and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from clickstats.operators import experiments, outcomes, reports, validation
from clickstats.plans import jobs
from clickstats.sources import tables
from clickstats.streaming import deliveries as streams
from clickstats.streaming import events as event_streams
from tests.conftest import table_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land_in_parts(source_path, landing, parts, order_column):
    """Copy one Parquet table into ``parts`` files in ``order_column`` order, as arriving batches."""
    table = pq.read_table(source_path)
    if order_column:
        table = table.sort_by(order_column)
    os.makedirs(landing, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_delivery_stream_equals_batch_across_restart(spark, scratch_dir):
    folder = table_folder("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    staged = os.path.join(scratch_dir, "staged")
    paths = land_in_parts(os.path.join(folder, "deliveries.parquet"), staged, 4, "arrival_seq")
    os.makedirs(landing)
    location = os.path.join(scratch_dir, "state")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    prior_r, prior_s = tables.read_results(spark, folder), tables.read_snapshots(spark, folder)
    streams.seed_state(spark, location, prior_r, prior_s)

    def run():
        q = streams.start_delivery_stream(spark, streams.deliveries_stream(spark, landing), location, checkpoint)
        q.awaitTermination()

    def land(path, n):
        target = os.path.join(landing, os.path.basename(path))
        os.link(path, target)
        # Files land in arrival order; distinct times keep the stream's file order.
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))

    land(paths[0], 0)
    land(paths[1], 1)
    run()
    # Stop and restart from the checkpoint with more files landed.
    land(paths[2], 2)
    land(paths[3], 3)
    run()
    run()

    deliveries = tables.read_deliveries(spark, folder)
    want_r, want_s = jobs.merge_state(prior_r, prior_s, experiments.decided_records(deliveries))
    got_r, got_s = streams.read_state(spark, location)
    assert rows(got_r) == rows(want_r)
    assert rows(got_s) == rows(want_s)
    statuses = streams.read_outputs(spark, location, "record_status", "batch_id string, record_pos int, status string, test_id string, error string")
    assert rows(statuses) == rows(outcomes.record_status(validation.assess_records(deliveries)))
    rejected = streams.read_outputs(
        spark, location, "rejected",
        "batch_id string, record_pos int, arrival_seq bigint, error string, test_id string, body string",
    )
    assert rows(rejected) == rows(validation.rejected_messages(deliveries))


def test_event_stream_report_equals_batch(spark, scratch_dir):
    folder = table_folder("sf0.001")
    landing = os.path.join(scratch_dir, "events")
    land_in_parts(os.path.join(folder, "user_events.parquet"), landing, 3, None)
    location = os.path.join(scratch_dir, "report")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    q = event_streams.start_teaser_ctr_stream(spark, event_streams.events_stream(spark, landing), location, checkpoint)
    q.awaitTermination()
    q = event_streams.start_teaser_ctr_stream(spark, event_streams.events_stream(spark, landing), location, checkpoint)
    q.awaitTermination()
    events = tables.read_user_events(spark, folder)
    assert rows(event_streams.read_report(spark, location)) == rows(reports.teaser_ctr(events))
    gap_location = os.path.join(scratch_dir, "gap")
    q = event_streams.start_country_gap_stream(
        spark, event_streams.events_stream(spark, landing), gap_location, os.path.join(scratch_dir, "cp2")
    )
    q.awaitTermination()
    assert rows(event_streams.read_report(spark, gap_location)) == rows(reports.country_ctr_gap(events))
