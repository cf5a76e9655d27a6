"""Upserts of the keyed state: the last arrival wins, first-seen times stay."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from clickstats.operators import experiments, history, state
from clickstats.plans import jobs
from tests import builders as b

# Made-up tests: a menu whose second message finds a winner, a banner with four variants, and a tied footer.
MENU, BANNER, FOOTER = "menu", "Banner 7", "footer "
MENU_OPEN = b.message(MENU, ((4, 12, 300), (7, 9, 250)), msg_timestamp="2025-03-01 12:00:00")
MENU_WON = b.message(MENU, ((4, 20, 500), (7, 45, 500), (9, 0, 0)), msg_timestamp="2025-03-01 18:30:00")
BANNER_WON = b.message(BANNER, ((1, 3, 40), (2, 6, 60), (3, 1, 100), (5, 2, 30)), msg_timestamp="2025-02-27 07:15:00")
FOOTER_TIED = b.message(FOOTER, ((0, 5, 50), (1, 5, 50)))


def merge(spark, bodies):
    decided = experiments.decided_records(b.single_records(spark, bodies))
    return jobs.merge_state(b.empty_results(spark), b.empty_snapshots(spark), decided)


def test_messages_of_several_tests(spark):
    results, snapshots = merge(spark, [BANNER_WON, MENU_OPEN, FOOTER_TIED, MENU_WON])
    res = {r["test_id"]: r for r in results.collect()}
    assert {test: r["winner_variant"] for test, r in res.items()} == {MENU: 7, BANNER: 2, FOOTER: None}
    # created_at is the first write, updated_at the latest.
    assert [res[MENU][c] - res[BANNER][c] for c in ("created_at", "updated_at")] == [timedelta(minutes=1), timedelta(minutes=3)]
    snaps = {(r["test_id"], r["variant_id"]): r for r in snapshots.collect()}
    assert {key: str(r["ctr"]) for key, r in snaps.items() if key[0] != BANNER} == {
        (MENU, 4): "0.040000", (MENU, 7): "0.090000", (MENU, 9): "0.000000", (FOOTER, 0): "0.100000", (FOOTER, 1): "0.100000",
    }
    assert len(snaps) == len({r["id"] for r in snaps.values()}) == 9


def test_late_message_overwrites_newer(spark):
    results, snapshots = merge(spark, [MENU_WON, MENU_OPEN])
    assert [r["winner_variant"] for r in results.collect()] == [None]
    # A variant that the late message leaves out keeps its row.
    assert {r["variant_id"]: r["impressions"] for r in snapshots.collect()} == {4: 300, 7: 250, 9: 0}


def test_first_seen_times_stay(spark):
    _, first_snaps = merge(spark, [BANNER_WON])
    later = b.message(BANNER, ((5, 9, 90), (2, 8, 80)), msg_timestamp="2025-02-28 07:15:00")
    _, snaps = merge(spark, [BANNER_WON, FOOTER_TIED, later])
    first = {r["variant_id"]: r["recorded_at"] for r in first_snaps.collect()}
    after = {r["variant_id"]: r for r in snaps.filter(F.col("test_id") == BANNER).collect()}
    assert {v: r["impressions"] for v, r in after.items()} == {1: 40, 2: 80, 3: 100, 5: 90}
    assert {v: r["recorded_at"] for v, r in after.items()} == first


def test_snapshot_ctr_rounds_half_even(spark):
    body = b.message(MENU, ((0, 1, 128), (1, 1, 640), (2, 0, 0)))
    rows = state.snapshot_rows(experiments.decided_records(b.single_records(spark, [body]))).orderBy(
        "variant_id"
    ).collect()
    assert [r["ctr"] for r in rows] == [Decimal("0.007812"), Decimal("0.001562"), Decimal("0.000000")]


def test_missing_content_and_time(spark):
    body = {k: v for k, v in MENU_OPEN.items() if k not in ("content_id", "msg_timestamp")}
    rows = state.result_rows(experiments.decided_records(b.single_records(spark, [body]))).collect()
    assert rows[0]["test_name"] == "" and rows[0]["evaluated_at"] is None


def test_rerun_and_split_give_same_state(spark):
    bodies = [MENU_OPEN, MENU_WON, FOOTER_TIED, MENU_OPEN]
    deliveries = b.single_records(spark, bodies)
    decided = experiments.decided_records(deliveries)
    whole = jobs.merge_state(b.empty_results(spark), b.empty_snapshots(spark), decided)
    first = decided.filter("arrival_seq < 102")
    second = decided.filter("arrival_seq >= 102")
    r1, s1 = jobs.merge_state(b.empty_results(spark), b.empty_snapshots(spark), first)
    r1, s1 = spark.createDataFrame(r1.collect(), r1.schema), spark.createDataFrame(s1.collect(), s1.schema)
    split = jobs.merge_state(r1, s1, second)
    again = jobs.merge_state(split[0], split[1], decided)
    def key(rows):
        return sorted(tuple(r) for r in rows)

    assert key(whole[0].collect()) == key(split[0].collect()) == key(again[0].collect())
    assert key(whole[1].collect()) == key(split[1].collect()) == key(again[1].collect())


def test_history_queries(spark):
    decided = experiments.decided_records(b.single_records(spark, [FOOTER_TIED, MENU_WON, MENU_OPEN, BANNER_WON]))
    prior = b.empty_results(spark)
    late = history.late_messages(prior, decided).collect()
    assert [(r["test_id"], r["lag_seconds"]) for r in late] == [(MENU, 6 * 3600 + 1800)]
    changes = history.winner_changes(prior, decided).orderBy("arrival_seq").collect()
    assert [(r["test_id"], r["old_winner"], r["new_winner"]) for r in changes] == [
        (MENU, None, 7), (MENU, 7, None), (BANNER, None, 2),
    ]
    versions = history.result_versions(prior, decided).filter(F.col("test_id") == MENU).orderBy("version").collect()
    assert [(r["version"], r["is_current"]) for r in versions] == [(1, False), (2, True)]
    assert versions[0]["valid_to_seq"] == versions[1]["valid_from_seq"]
    regress = history.counter_regressions(b.empty_snapshots(spark), state.snapshot_rows(decided)).collect()
    assert sorted((r["variant_id"], r["prev_views"], r["views"]) for r in regress) == [(4, 500, 300), (7, 500, 250)]
