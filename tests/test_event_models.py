"""Cleaning, related teasers, thresholds and click prediction against plain Python, on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from clickstats.operators import cleaning, prediction, related, thresholds, validation
from clickstats.schemas import USER_EVENTS
from tests import builders as b


def test_cleaned_events(spark):
    ts = dt.datetime(2022, 5, 4, 10, 30)
    given = [
        (1, 5, "Click", "2022-05-04 10:30:00", "Mobile", "Deutschland"),
        (1, 5, " click ", "04.05.2022 10:30", "mobile\t", " de"),
        (1, 5, "click", "2022-05-04T12:30:00+02:00", "mobile", "DE"),
        (None, 5, "HOVER", "2022-05-04 10:30", "", "öSTERREICH"),
        (1, 5, "hÖver", " 2022-05-04 10:30:00", None, "Ger"),
        (1, 5, "click", "31.02.2022 10:30", "mobile", "DE"),
        (1, None, "click", "2022-05-04", "mobile", "DE"),
        (1, 5, " ", "2022-05-04", "mobile", "DE"),
        (1, 5, "click", None, "mobile", "DE"),
    ]
    repaired = cleaning.repaired_events(spark.createDataFrame(given, USER_EVENTS))
    assert sorted((tuple(r) for r in cleaning.distinct_events(repaired).collect()), key=repr) == sorted(
        [(1, 5, "click", ts, "mobile", "DE", 3), (None, 5, "hover", ts, None, "AT", 1), (1, 5, "hÖver", ts, None, None, 1)], key=repr
    )
    left = sorted((tuple(r) for r in cleaning.unusable_events(repaired).collect()), key=repr)
    assert left == sorted(given[5:], key=repr)


def test_related_teasers_equal_plain_python(spark):
    draw = random.Random(2)
    rows = [(draw.choice([*range(30), None]), draw.choice([*range(100, 125), None]), draw.choice(["click", "click", "view"])) for _ in range(700)]
    rows += [(1, teaser, "click") for teaser in range(100, 125)]
    readers = defaultdict(set)
    for user, teaser, kind in rows:
        if kind == "click" and None not in (user, teaser):
            readers[teaser].add(user)
    want = []
    for t, own in readers.items():
        shared = [(-len(own & them) / len(own | them), r, len(own & them)) for r, them in readers.items() if r != t and own & them]
        want += [(t, r, n, both, -s) for n, (s, r, both) in enumerate(sorted(shared)[:10], 1)]
    events = spark.createDataFrame([(*r, None, None, None) for r in rows], USER_EVENTS)
    assert sorted(tuple(r) for r in related.related_teasers(events).collect()) == sorted(want)


def test_thresholds(spark):
    bodies = [
        b.message("a", ((0, 11, 100), (1, 10, 100))), b.message("a", ((0, 30, 100), (1, 10, 100))), b.message("a", ((0, 5, 100), (1, 5, 100))),
        b.message("b", ((7, 13, 100), (8, 10, 100), (7, 12, 100))), b.message("b", ((7, 1, 100), (8, 10, 100))),
        b.message("c", ((1, 0, 100), (2, 0, 100))),
    ]
    found = thresholds.threshold_backtest(validation.accepted_records(b.single_records(spark, bodies)), (1.05, 1.2, 1.25, 4.0))
    assert sorted(tuple(r) for r in found.collect()) == [
        # Test a wins at once or with its second message and is tied for the lead at the end. With b's first
        # message 7 wins, up to a threshold of 1.2, and with its last one 8.
        (1.05, 3, 2, 1, 200.0), (1.2, 3, 2, 1, 200.0), (1.25, 3, 2, 2, 200.0), (4.0, 3, 1, 1, 200.0),
    ]


@pytest.mark.parametrize("by_device", [False, True])
def test_predicted_chances(spark, by_device):
    """Chances must not be worse than those of the teasers, and better where devices differ."""
    draw = random.Random(7)
    rows = []
    for _ in range(12_000):
        teaser, device = draw.randrange(8), draw.choice(["mobile", "desktop", None])
        chance = 0.05 + 0.04 * teaser + (0.3 if by_device and device == "mobile" else 0)
        day = dt.date(2022, 1, 1) + dt.timedelta(days=draw.randrange(365))
        rows.append((1, teaser, "click" if draw.random() < chance else "impression", str(day), device, draw.choice(["DE", "FR"])))
    rows.append((1, 99, "click", "2022-12-01", "new", None))
    got = prediction.predict_clicks(spark.createDataFrame(rows, USER_EVENTS)).collect()
    learnt, scored = ([r for r in rows if (r[3] >= "2022-10-01") == late] for late in (False, True))
    assert sum(r["events"] for r in got) == len(scored) and all(0 < r["p_click"] < 1 for r in got)
    share = sum(r[2] == "click" for r in learnt) / len(learnt)

    def teaser_chance(teaser):
        own = [r[2] == "click" for r in learnt if r[1] == teaser]
        return (sum(own) + 20 * share) / (len(own) + 20)

    def loss(chance):
        return -sum(r["clicks"] * math.log(chance(r)) + (r["events"] - r["clicks"]) * math.log(1 - chance(r)) for r in got) / len(scored)

    ratio = loss(lambda r: r["p_click"]) / loss(lambda r: teaser_chance(r["teaser_id"]))
    assert ratio < (0.97 if by_device else 1.005)


def test_messages_are_read_once_for_all_thresholds(spark):
    found = thresholds.threshold_backtest(validation.accepted_records(b.single_records(spark, [b.message()])))
    assert found._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
