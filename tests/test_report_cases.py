"""Reports, state and monitoring queries against rows worked out by hand, on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from clickstats import schemas
from clickstats.operators import experiments, history, outcomes, reports, state, validation
from clickstats.plans import jobs
from clickstats.streaming import deliveries as streams
from tests import builders as b

UTC = dt.timezone.utc


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def minute(n):
    """The time at which the n-th delivery was received, as Spark returns it."""
    return (b.BASE_TIME + dt.timedelta(minutes=n)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def events(spark):
    given = [
        (1, 5, "click", "2022-03-01 10:00:00", "mobile", "DE"),
        (1, 5, "click", "2022-03-01 10:00:00", "mobile", "DE"),
        (2, 5, "impression", "2022-03-01T23:30:00-02:00", "Mobile", "FR"),
        (2, 5, "impression", "2022-12-31T23:30:00-02:00", "mobile", None),
        (3, 6, "Click", "2022-05-05", None, "DE"),
        (3, 6, "impression", "2021-05-05", None, " de"),
        (None, None, "click", "2022-07-01", "tablet", "AT"),
        (None, None, "click", "05.05.2022", "tablet", "AT"),
    ]
    return spark.createDataFrame(given, schemas.USER_EVENTS)


def test_reports_by_year_device_and_day(events):
    assert rows(reports.yearly_teaser_ctr(events)) == sorted(
        [(5, 2022, 2, 1, 2.0), (5, 2023, 0, 1, 0.0), (6, 2022, 0, 0, None), (6, 2021, 0, 1, 0.0), (None, 2022, 1, 0, None)], key=repr
    )
    assert rows(reports.teaser_device_ctr(events)) == sorted(
        [(5, "mobile", 2, 0, None), (5, "Mobile", 0, 1, 0.0), (6, None, 0, 0, None), (None, "tablet", 1, 0, None)], key=repr
    )
    days = {(t, d.isoformat()): counts for t, d, *counts in rows(reports.daily_teaser_ctr(events))}
    assert days == {
        (5, "2022-03-01"): [2, 0, None], (5, "2022-03-02"): [0, 1, 0.0], (6, "2022-05-05"): [0, 0, None], (None, "2022-07-01"): [1, 0, None],
    }


def test_teasers_in_several_countries(spark, events):
    assert rows(reports.multi_country_teasers(reports.teaser_country_ctr(events))) == [(5, 2)]
    more = spark.createDataFrame([(9, None, "view", "2022-01-01", None, None), (9, 6, "view", "2022-01-01", None, "De")], schemas.USER_EVENTS)
    both = reports.multi_country_teasers(reports.teaser_country_ctr(events.unionByName(more)))
    assert rows(both) == sorted([(5, 2), (6, 2), (None, 2)], key=repr)


def test_event_defects(events):
    found = {r["defect"]: (r["rows"], r["share"]) for r in reports.user_event_defects(events).collect()}
    counts = {"null_user_id": 2, "null_teaser_id": 2, "bad_time": 1, "other_type": 1, "null_country": 1, "odd_country": 1, "repeated_row": 1}
    assert found == {defect: (n, n / 8) for defect, n in counts.items()}


OLD = dt.datetime(2024, 6, 1)
PRIOR_RESULTS = [("a", "old", OLD, 3, "{}", OLD, OLD, 1), ("quiet", "", None, None, "{}", OLD, OLD, 2)]
PRIOR_SNAPSHOTS = [(77, "a", 0, 10, 1, Decimal("0.1"), OLD, 1), (78, "quiet", 0, 0, 0, Decimal("0"), OLD, 2)]


@pytest.fixture(scope="module")
def prior(spark):
    return spark.createDataFrame(PRIOR_RESULTS, schemas.RESULTS), spark.createDataFrame(PRIOR_SNAPSHOTS, schemas.SNAPSHOTS)


@pytest.fixture(scope="module")
def decided(spark):
    """Deliveries 0 and 2 for test a (variants 0 and 1, then 1 and 2), delivery 1 for test b."""
    bodies = [
        b.message("a", ((0, 1, 100), (1, 2, 100)), msg_timestamp="2025-01-08 09:59:00"),
        b.message("b", ((5, 0, 0), (6, 0, 10))),
        b.message("a", ((1, 30, 200), (2, 8, 100)), msg_timestamp="2025-01-08 10:02:30"),
    ]
    return experiments.decided_records(b.single_records(spark, bodies))


def test_times_and_ids_after_merging(prior, decided):
    audit = state.audit_columns(*prior, state.result_rows(decided), state.snapshot_rows(decided))
    assert rows(audit) == sorted(
        [
            ("a", None, OLD, minute(2), 2), ("b", None, minute(1), minute(1), 1), ("quiet", None, OLD, OLD, 0),
            ("a", 0, OLD, minute(0), 1), ("a", 1, minute(0), minute(2), 2), ("a", 2, minute(2), minute(2), 1),
            ("b", 5, minute(1), minute(1), 1), ("b", 6, minute(1), minute(1), 1), ("quiet", 0, OLD, None, 0),
        ],
        key=repr,
    )
    ids = {(t, v): i for t, v, i in rows(state.snapshot_ids(prior[1], state.snapshot_rows(decided)))}
    assert (ids["a", 0], ids["quiet", 0]) == (77, 78) and len(set(ids.values())) == len(ids) == 6
    again = state.snapshot_ids(prior[1].limit(0), state.snapshot_rows(decided.filter("arrival_seq = 102").repartition(3)))
    assert {(t, v): i for t, v, i in rows(again)} == {key: ids[key] for key in (("a", 1), ("a", 2))}


def test_broken_constraints(spark):
    results = [("a", None, None, None, None, OLD, OLD, 1), ("a", "", None, None, None, None, OLD, 1), (None, "", None, None, None, OLD, OLD, 1)]
    snapshots = [
        (1, "a", 0, 1, 1, Decimal(1), OLD, 1), (1, "a", 0, 1, None, Decimal(1), OLD, 1), (2, "A", 0, 1, 1, Decimal(1), OLD, 1), (3, "A", 1, 1, 1, Decimal(1), OLD, 1),
    ]
    found = state.check_constraints(spark.createDataFrame(results, schemas.RESULTS), spark.createDataFrame(snapshots, schemas.SNAPSHOTS))
    r, s = "ab_test_results", "ab_test_variant_snapshots"
    assert rows(found) == sorted(
        [
            (r, "null_required", "test_name", 1), (r, "null_required", "created_at", 1), (r, "null_required", "test_id", 1), (r, "duplicate_key", "a", 2),
            (s, "null_required", "clicks", 1), (s, "duplicate_key", "1", 2), (s, "duplicate_key", "a|0", 2), (s, "orphan", "A", 2),
        ],
        key=repr,
    )


def test_deleted_tests_leave_both_tables(spark, prior):
    ids = spark.createDataFrame([("a",), ("Quiet",), (None,), ("a",)], "test_id string")
    results, snapshots = state.delete_tests(*prior, ids)
    assert rows(results) == PRIOR_RESULTS[1:] and rows(snapshots) == PRIOR_SNAPSHOTS[1:]
    assert [rows(t) for t in state.delete_tests(results, snapshots, ids)] == [PRIOR_RESULTS[1:], PRIOR_SNAPSHOTS[1:]]


def test_lift_and_overview(prior, decided):
    results, snapshots = jobs.merge_state(*prior, decided)
    lift = {r["test_id"]: tuple(r)[1:] for r in history.test_lift(results).collect()}
    assert lift == {"a": (2, 1, 0.15, 0.08, pytest.approx(0.15 / 0.08), 1), "b": (2, 5, 0.0, 0.0, None, None), "quiet": (0, None, None, 0.0, None, None)}
    overview = {r["test_id"]: tuple(r)[1:] for r in history.test_overview(results, snapshots).collect()}
    assert overview == {
        "a": (1, dt.datetime(2025, 1, 8, 10, 2, 30), minute(2), 3, 400, 39, 39 / 400), "b": (None, None, minute(1), 2, 10, 0, 0.0),
        "quiet": (None, None, OLD, 1, 0, 0, None),
    }


def test_results_as_of_a_moment(spark, prior):
    deliveries = b.single_records(spark, [b.message("a", ((0, 1, 9), (1, 9, 9))), b.message("a", ((0, 9, 9), (1, 1, 9)))])
    winners = []
    for cutoff in (0, 1, 2):
        found = jobs.results_as_of(prior[0], deliveries, b.BASE_TIME + dt.timedelta(minutes=cutoff))
        winners.append({r["test_id"]: r["winner_variant"] for r in found.collect()})
    assert winners == [{"a": 3, "quiet": None}, {"a": 1, "quiet": None}, {"a": 0, "quiet": None}]


def test_monitoring_of_deliveries(spark):
    good, other = b.message("a"), b.message("c")
    deliveries = b.deliveries(
        spark,
        [
            b.envelope(b.record(good, "m1"), b.record("bad", "m2"), b.record("bad", "m2")),
            b.envelope(b.record(other, "m1"), b.record(good, "M1"), {"Sns": {"MessageId": 5}}, b.record(good)),
            b.envelope(b.record("worse", "m3")),
        ],
    )
    assert rows(outcomes.error_code_summary(validation.assess_records(deliveries))) == [
        ("invalid_json", 3, 2, minute(0), minute(2), 3 / 8), ("malformed_record", 1, 1, minute(1), minute(1), 1 / 8),
    ]
    assert rows(outcomes.duplicate_deliveries(deliveries)) == [("m1", 2, 100, 101, False, "a"), ("m2", 2, 100, 100, True, None)]


def test_lag_quantiles(spark):
    lags = [n * n for n in range(300)]
    times = [(b.BASE_TIME - dt.timedelta(seconds=lag)).strftime("%Y-%m-%d %H:%M:%S") for lag in lags]
    one = b.deliveries(spark, [b.envelope(*[b.record(b.message(msg_timestamp=t)) for t in times], b.record(b.message()))])
    ((day, messages, p50, p95),) = rows(outcomes.approx_message_lag_quantiles(experiments.decided_records(one)))
    assert (day, messages) == (b.BASE_TIME.date(), 300)
    assert lags[146] <= p50 <= lags[153] and lags[281] <= p95 <= lags[288]


def test_stream_statuses_without_state(spark, scratch_dir):
    landing, location = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    given = b.deliveries(spark, ["{}", b.envelope(b.record(b.message("a")), b.record("bad")), b.envelope({})])
    given.repartition(3).write.parquet(landing)
    stream = streams.deliveries_stream(spark, landing)
    streams.start_delivery_stream(spark, stream, location, os.path.join(scratch_dir, "checkpoint"), keep_state=False).awaitTermination()
    found = {r["batch_id"]: (*tuple(r)[1:4], json.loads(r["body"])) for r in streams.read_outputs(spark, location, "batch_status", schemas.BATCH_STATUS).collect()}
    assert found == {
        "b0000": (0, 0, 200, []),
        "b0001": (2, 1, 207, [{"status": "success", "test_id": "a"}, {"status": "error", "error": "invalid_json"}]),
        "b0002": (1, 1, 500, [{"status": "error", "error": "malformed_record"}]),
    }
    assert not os.path.exists(os.path.join(location, "results"))
