"""Explanations, significance and archived envelopes, on messages made up for the tests."""

from __future__ import annotations

import json
import math
import os

import pytest

from clickstats import schemas
from clickstats.operators.explanations import explain_rejections
from clickstats.operators.significance import winner_significance
from clickstats.plans import jobs
from tests import builders


def body(*variants, **more):
    return {"test_id": "t", "content_id": "c", "variants": list(variants), **more}


GOOD = {"id": 0, "clicks": 1, "views": 2}
PREFIX = "Malformed SNS record – missing key: "
NO_INTEGER = "invalid literal for int() with base 10: "
CASES = [
    ("text", "malformed_record", PREFIX + "'Sns'"),
    ({}, "malformed_record", PREFIX + "'Sns'"),
    ({"Sns": "text"}, "malformed_record", PREFIX + "'Sns'"),
    ({"Sns": {}}, "malformed_record", PREFIX + "'Message'"),
    ("{'test_id': 1}", "invalid_json", "SNS message body is not valid JSON"),
    ({"variants": []}, "missing_test_id", "Missing required field: 'test_id'"),
    ({"test_id": None}, "missing_variants", "Missing required field: 'variants'"),
    (body(GOOD), "too_few_variants", "'variants' must be a list with at least two entries"),
    (body(GOOD, {"clicks": 1}), "missing_variant_id", "Variant at index 1 is missing 'id'"),
    (body({"id": "B é", "clicks": 1}, {}), "missing_counter", "Variant 'B é' is missing 'views' or 'clicks'"),
    (body(GOOD, {"id": 1, "views": " 7 ", "clicks": "12.5"}), "bad_counter", NO_INTEGER + "'12.5'"),
    (body(GOOD, {"id": 1, "views": "it's ", "clicks": "x"}), "bad_counter", NO_INTEGER + "'it's '"),
    (body(GOOD, {"id": 1, "views": "", "clicks": 1}), "bad_counter", NO_INTEGER + "''"),
    (body(GOOD, {"id": None, "views": -1, "clicks": -2}), "negative_counter", "Variant 'None' has negative views or clicks"),
    (body({"id": 17, "views": "1", "clicks": "2"}, {}), "clicks_exceed_views", "Variant '17' has more clicks than views"),
    (body({"id": True, "views": 1, "clicks": 2}, {}), "clicks_exceed_views", "Variant 'True' has more clicks than views"),
    (body(GOOD, {"id": 1, "views": [], "clicks": 2}), "wrong_type", "Internal error"),
    (body(GOOD, {**GOOD, "id": "x"}), "constraint_violation", "Database error"),
]


def test_every_rejection_has_its_sentence(spark):
    records = [c[0] if n < 4 else builders.record(c[0]) for n, c in enumerate(CASES)]
    deliveries = builders.deliveries(spark, [builders.envelope(*records, builders.record(body(GOOD, GOOD)))])
    got = {r["record_pos"]: (r["error"], r["message"]) for r in explain_rejections(deliveries).collect()}
    assert got == {n: case[1:] for n, case in enumerate(CASES)}


def snapshot(test, variant, views, clicks):
    return (None, test, variant, views, clicks, None, None, 1)


def test_significance_of_the_two_best_variants(spark):
    snapshots = [
        snapshot("clear", 3, 1000, 100), snapshot("clear", 1, 1000, 50), snapshot("clear", 2, 1000, 10), snapshot("clear", 4, 0, 0),
        snapshot("tie", 9, 200, 20), snapshot("tie", 8, 100, 10), snapshot("tie", 7, 100, 10),
        snapshot("none", 1, 10, 0), snapshot("none", 2, 10, 0),
        snapshot("all", 2, 10, 10), snapshot("all", 1, 20, 20),
        snapshot("Clear", 1, 5, 1), snapshot("Clear", 2, 0, 0),
    ]
    results = [("clear", 3), ("tie", None), ("none", 5), ("single", 1)]
    got = winner_significance(
        spark.createDataFrame(snapshots, schemas.SNAPSHOTS), spark.createDataFrame(results, "test_id string, winner_variant bigint")
    )
    p = 150 / 2000
    z = (0.1 - 0.05) / math.sqrt(p * (1 - p) * (1 / 1000 + 1 / 1000))
    assert {r["test_id"]: tuple(r)[1:] for r in got.collect()} == {
        "clear": (3, 1, pytest.approx(z), True, 3),
        "tie": (7, 8, 0.0, False, None),
        "none": (1, 2, None, False, 5),
        "all": (1, 2, None, False, None),
    }


def test_archived_envelopes(spark, scratch_dir):
    def message(test, clicks):
        return builders.record(builders.message(test, ((0, clicks, 1000), (1, 80, 1000))))

    files = {
        "2025010110.json": {"Records": [message("a", 100), "no record", message("b", 10)]},
        "2025010111.json": {"Records": [message("a", 20)]},
        "2025010112.json": {"Records": []},
    }
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    for name, envelope in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            json.dump(envelope, file, indent=2)
    with open(os.path.join(folder, "cut off.json"), "w", encoding="utf-8") as file:
        file.write('{"Records": [')
    decided, results, unreadable = jobs.evaluate_envelope_files(spark, folder, os.path.join(scratch_dir, "out"))
    assert sorted(tuple(r) for r in decided.collect()) == [
        ("2025010110.json", 0, True, "a", None, 0),
        ("2025010110.json", 1, False, None, "malformed_record", None),
        ("2025010110.json", 2, True, "b", None, 1),
        ("2025010111.json", 0, True, "a", None, 1),
    ]
    assert {r["test_id"]: r["winner_variant"] for r in results.collect()} == {"a": 1, "b": 1}
    assert [tuple(r) for r in unreadable.collect()] == [("cut off.json", 13)]
