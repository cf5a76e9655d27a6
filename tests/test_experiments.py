"""CTR and winner rule cases, including float boundaries and repeated ids."""

from __future__ import annotations

import random

import pytest

from clickstats.operators import experiments, validation
from tests import builders as b


def winners(spark, entry_lists):
    df = b.single_records(spark, [b.message(entries=e) for e in entry_lists])
    accepted = validation.accepted_records(df)
    rows = experiments.determine_winner(accepted).orderBy("batch_id").collect()
    assert len(rows) == len(entry_lists)
    return [r["winner_variant"] for r in rows]


def test_ctr_values(spark):
    body = b.message(entries=((7, 3, 12), (8, 0, 5), (9, 0, 0)))
    ctrs = experiments.compute_ctr(validation.accepted_records(b.single_records(spark, [body])))
    assert {r["ctr"] for r in ctrs.filter("variant_pos = 0").collect()} == {0.25}
    assert {r["ctr"] for r in ctrs.filter("variant_pos > 0").collect()} == {0.0}


def test_a_winner_leads_every_other_variant(spark):
    """A winner has clicks and leads all others by a fifth; without one, nobody does."""
    draw = random.Random(7)
    messages = []
    for _ in range(150):
        views = [draw.choice([0, 10, 100, 1000]) for _ in range(draw.randint(2, 5))]
        messages.append(tuple((k, draw.randint(0, v), v) for k, v in enumerate(views)))
    # Exactly a fifth ahead, and just below it.
    messages += [((0, 60, 500), (1, 50, 500)), ((0, 599, 5000), (1, 500, 5000))]
    found = winners(spark, messages)
    assert found[-2:] == [0, None]
    for entries, winner in zip(messages, found):
        rates = {k: clicks / views if views else 0.0 for k, clicks, views in entries}
        leaders = [k for k in rates if rates[k] > 0 and rates[k] >= 1.2 * max(rates[o] for o in rates if o != k)]
        assert leaders == ([] if winner is None else [winner])


def test_distinct_ids_keep_last_entry(spark):
    df = b.single_records(spark, [b.message(entries=((0, 90, 100), (1, 20, 100), (0, 10, 100)))])
    rows = experiments.variant_ctrs(validation.accepted_records(df)).orderBy("variant_id").collect()
    assert [(r["variant_id"], r["ctr"]) for r in rows] == [(0, 0.1), (1, 0.2)]


def test_threshold_must_exceed_one(spark):
    accepted = validation.accepted_records(b.single_records(spark, [b.message()]))
    with pytest.raises(ValueError):
        experiments.with_winner(accepted, 1.0)


def test_evaluate_messages(spark):
    df = b.single_records(spark, [b.message(entries=((0, 240, 1000), (1, 100, 1000))), "oops"])
    rows = experiments.evaluate_messages(df).orderBy("batch_id").collect()
    assert (rows[0]["accepted"], rows[0]["winner_variant"], rows[0]["error"]) == (True, 0, None)
    assert (rows[1]["accepted"], rows[1]["winner_variant"], rows[1]["error"], rows[1]["test_id"]) == (
        False,
        None,
        "invalid_json",
        None,
    )
