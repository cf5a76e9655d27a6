"""Streams with state give the same rows for any split into micro-batches and after restarts.

All messages are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest

from clickstats import schemas
from clickstats.operators import experiments, history, state
from clickstats.streaming import deliveries as delivery_streams
from clickstats.streaming import epochs, late, topics
from tests import builders


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(df, landing, number):
    """Add ``df`` to the folder as one file that is newer than those before it."""
    target = os.path.join(landing, f"part-{number:03d}.parquet")
    pq.write_table(df.toArrow(), target)
    os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))


def dated_deliveries(spark, count=40):
    """Deliveries of one to three messages of four tests, with times in and out of order, ties and missing ones."""
    draw = random.Random(11)
    start = dt.datetime(2025, 1, 1)
    envelopes = []
    for _ in range(count):
        bodies = []
        for _ in range(draw.randrange(1, 4)):
            extra = {"msg_timestamp": str(start + dt.timedelta(hours=draw.randrange(60)))} if draw.random() < 0.9 else {}
            bodies.append(builders.record(builders.message(f"test {draw.randrange(4)}", **extra)))
        envelopes.append(builders.envelope(*bodies, *(["no record"] if draw.random() < 0.2 else [])))
    return builders.deliveries(spark, envelopes)


def late_in_plain_python(deliveries, prior):
    newest, found = dict(prior), []
    for delivery in sorted(deliveries.collect(), key=lambda r: r["arrival_seq"]):
        for pos, record in enumerate(json.loads(delivery["envelope"])["Records"]):
            if isinstance(record, str):
                continue
            body = json.loads(record["Sns"]["Message"])
            if "msg_timestamp" not in body:
                continue
            test, time = body["test_id"], dt.datetime.fromisoformat(body["msg_timestamp"])
            before = newest.get(test)
            if before and time < before:
                lag = int((before - time).total_seconds())
                found.append((delivery["batch_id"], pos, delivery["arrival_seq"], test, time, before, lag))
            newest[test] = max(time, before or time)
    return sorted(found, key=repr)


@pytest.mark.parametrize("merge_every", [2, 16])
def test_late_messages_for_any_split_and_after_restarts(spark, scratch_dir, monkeypatch, merge_every):
    plain_state = late._newest_times
    monkeypatch.setattr(late, "_newest_times", lambda at: dataclasses.replace(plain_state(at), merge_every=merge_every))
    deliveries = dated_deliveries(spark)
    prior_time = dt.datetime(2025, 1, 2, 12)
    prior = spark.createDataFrame(
        [("test 1", "", prior_time, None, "{}", prior_time, prior_time, 1), ("test 2", "", None, None, "{}", prior_time, prior_time, 2)],
        schemas.RESULTS,
    )
    landing, location = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)

    def run():
        stream = delivery_streams.deliveries_stream(spark, landing)
        late.start_late_message_stream(spark, stream, location, prior).awaitTermination()

    bounds = [100, 103, 104, 120, 121, 140]
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        land(deliveries.filter(f"arrival_seq >= {low} and arrival_seq < {high}"), landing, number)
        if number in (1, 4):
            run()
    run()
    got = rows(late.read_late_messages(spark, location))
    assert got == late_in_plain_python(deliveries, {"test 1": prior_time}) and len(got) > 10
    assert got == rows(history.late_messages(prior, experiments.decided_records(deliveries)))


def test_micro_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    total = epochs.KeyedState(scratch_dir, "best", "k string, v int", lambda df: df.groupBy("k").agg({"v": "max"}).toDF("k", "v"), 2)
    changes = [[("a", 1)], [("b", 5), ("a", 0)], [("a", 7)], [("c", 2)], [("b", 6)]]
    frames = [spark.createDataFrame(rows, "k string, v int") for rows in changes]
    assert total.current(spark).collect() == []
    for epoch, frame in enumerate(frames):
        total.change(epoch, frame)
        seen = rows(total.current(spark))
        total.change(epoch, frame)
        # An epoch counts once it is done, not before.
        assert rows(total.current(spark)) == seen
        epochs.mark_done(spark, scratch_dir, epoch)
    assert rows(total.current(spark)) == [("a", 7), ("b", 6), ("c", 2)]


def topic_rows():
    """Bodies as topic values; offsets have gaps."""
    good = [builders.message(f"test {n % 5}", ((0, n, 100), (1, 50, 100)), msg_timestamp="2025-01-01 10:00:00") for n in range(30)]
    values = [json.dumps(body) for body in good]
    values[4:4] = [None, "not json", "[]", json.dumps({"variants": []})]
    start = builders.BASE_TIME
    return [(None, value, start + dt.timedelta(minutes=n), 10 + 3 * n) for n, value in enumerate(values)]


@pytest.mark.parametrize("sizes", [[34], [1, 2, 20, 11]])
def test_topic_results_equal_the_batch_upsert(spark, scratch_dir, sizes):
    given = topic_rows()
    landing, location = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    os.makedirs(landing)
    at = 0
    for number, size in enumerate(sizes):
        land(spark.createDataFrame(given[at : at + size], topics.TOPIC), landing, number)
        at += size
        stream = spark.readStream.schema(topics.TOPIC).option("maxFilesPerTrigger", 1).parquet(landing)
        topics.start_topic_stream(spark, stream, location).awaitTermination()

    envelopes = [json.dumps({"Records": [{"Sns": {"Message": value}}]}) for _, value, *_ in given]
    deliveries = builders.deliveries(spark, envelopes)
    merged = state.upsert_results(builders.empty_results(spark), state.result_rows(experiments.decided_records(deliveries)))
    names = [column.split()[0] for column in topics.RESULTS]
    assert rows(topics.read_topic_results(spark, location)) == rows(merged.select(*names))
    rejected = [(r["offset"], r["error"], r["value"]) for r in topics.read_rejected(spark, location).orderBy("offset").collect()]
    assert rejected == [
        (22, "wrong_type", None), (25, "invalid_json", "not json"), (28, "missing_test_id", "[]"), (31, "missing_test_id", '{"variants": []}'),
    ]
