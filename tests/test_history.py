"""History queries against brute-force Python over the same writes, for several chunk widths."""

from __future__ import annotations

from collections import defaultdict

import pytest

from clickstats.operators import experiments, history, state
from clickstats.sources import tables
from tests.conftest import table_folder


@pytest.fixture(scope="module")
def inputs(spark):
    folder = table_folder("odd")
    decided = experiments.decided_records(tables.read_deliveries(spark, folder)).checkpoint()
    return (
        tables.read_results(spark, folder),
        tables.read_snapshots(spark, folder),
        decided,
        state.snapshot_rows(decided).checkpoint(),
    )


def writes_by_test(prior, decided):
    """Per test: the prior row, then accepted records in record order."""
    writes = defaultdict(list)
    for r in prior:
        writes[r["test_id"]].append((None, None, r["arrival_seq"], r["evaluated_at"], r["winner_variant"]))
    for r in sorted(decided, key=lambda r: (r["arrival_seq"], r["record_pos"])):
        writes[r["test_id"]].append((r["batch_id"], r["record_pos"], r["arrival_seq"], r["msg_timestamp"], r["winner_variant"]))
    return writes


@pytest.mark.parametrize("width", [None, 1, 10**9])
def test_test_histories(spark, inputs, width):
    prior_df, _, decided_df, _ = inputs
    writes = writes_by_test(prior_df.collect(), decided_df.collect())
    late, changes, versions = set(), set(), set()
    for test_id, ws in writes.items():
        newest = None
        for n, (batch, pos, seq, ts, winner) in enumerate(ws):
            if batch is not None:
                if ts is not None and newest is not None and ts < newest:
                    late.add((batch, pos, test_id, int((newest - ts).total_seconds() // 1)))
                old = ws[n - 1][4] if n > 0 else None
                if old != winner:
                    changes.add((batch, pos, test_id, old, winner))
            if ts is not None:
                newest = ts if newest is None else max(newest, ts)
            nxt = ws[n + 1][2] if n + 1 < len(ws) else None
            versions.add((test_id, n + 1, winner, seq, nxt, n + 1 == len(ws)))
    got_late = {
        (r["batch_id"], r["record_pos"], r["test_id"], r["lag_seconds"])
        for r in history.late_messages(prior_df, decided_df, width).collect()
    }
    got_changes = {
        (r["batch_id"], r["record_pos"], r["test_id"], r["old_winner"], r["new_winner"])
        for r in history.winner_changes(prior_df, decided_df, width).collect()
    }
    got_versions = {
        (r["test_id"], r["version"], r["winner_variant"], r["valid_from_seq"], r["valid_to_seq"], r["is_current"])
        for r in history.result_versions(prior_df, decided_df, width).collect()
    }
    assert got_late == late and late
    assert got_changes == changes and changes
    assert got_versions == versions


@pytest.mark.parametrize("width", [None, 1])
def test_variant_histories(spark, inputs, width):
    _, prior_snaps_df, _, snaps_df = inputs
    per_variant = defaultdict(list)
    for r in prior_snaps_df.collect():
        per_variant[(r["test_id"], r["variant_id"])].append((None, None, r["arrival_seq"], r["impressions"], r["clicks"]))
    news = sorted(snaps_df.collect(), key=lambda r: (r["arrival_seq"], r["record_pos"]))
    history_rows = defaultdict(list)
    for r in news:
        per_variant[(r["test_id"], r["variant_id"])].append((r["batch_id"], r["record_pos"], r["arrival_seq"], r["impressions"], r["clicks"]))
        history_rows[(r["test_id"], r["variant_id"])].append(r)
    regressions = set()
    for key, ws in per_variant.items():
        for n, (batch, pos, _, views, clicks) in enumerate(ws):
            if batch is not None and n > 0 and (views < ws[n - 1][3] or clicks < ws[n - 1][4]):
                regressions.add((batch, pos, *key))
    got = {
        (r["batch_id"], r["record_pos"], r["test_id"], r["variant_id"])
        for r in history.counter_regressions(prior_snaps_df, snaps_df, width).collect()
    }
    assert got == regressions and regressions
    expected_history = set()
    for key, rows in history_rows.items():
        for n, r in enumerate(rows):
            dv = None if n == 0 else r["impressions"] - rows[n - 1]["impressions"]
            expected_history.add((*key, n + 1, r["batch_id"], r["record_pos"], dv))
    _, _, decided_df, _ = inputs
    got_history = {
        (r["test_id"], r["variant_id"], r["seq"], r["batch_id"], r["record_pos"], r["views_delta"])
        for r in history.variant_counter_history(decided_df, width).collect()
    }
    assert got_history == expected_history


def test_scans_do_not_pass_rows_through_the_driver(spark, inputs):
    plan = history.variant_counter_history(inputs[2], 10**9)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
