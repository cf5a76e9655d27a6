"""Validation codes, their order, strict JSON and counter conversion."""

from __future__ import annotations

import json

import pytest

from clickstats.operators import validation
from tests import builders as b


def first_errors(spark, bodies):
    df = validation.assess_records(b.single_records(spark, bodies))
    rows = df.select("batch_id", "error", "error_index").orderBy("batch_id").collect()
    return [(r["error"], r["error_index"]) for r in rows]


def codes(spark, bodies):
    return [e for e, _ in first_errors(spark, bodies)]


def test_each_rule_has_its_code(spark):
    fine = ((3, 7, 70), (4, 0, 0))
    cases = {
        "negative_counter": b.message(entries=(*fine, (5, -1, 9))),
        "clicks_exceed_views": b.message(entries=(*fine, (5, 10, 9))),
        "too_few_variants": b.message(entries=fine[:1]),
        "missing_test_id": {"variants": b.variants(*fine)},
        "invalid_json": "{\"test_id\": ",
    }
    assert codes(spark, [*cases.values(), b.message(entries=fine)]) == [*cases, None]


def test_record_without_sns_is_malformed(spark):
    df = b.deliveries(
        spark,
        [
            b.envelope({"EventSource": "x"}),
            b.envelope({"Sns": {"Subject": "no message"}}),
            b.envelope({"Sns": "not an object"}),
            b.envelope(None),
            b.envelope(7),
            b.envelope({"sns": {"Message": "{}"}}),
            b.envelope({"Sns": {"Message": None}}),
            b.envelope({"Sns": {"Message": {"test_id": "x"}}}),
        ],
    )
    rows = validation.extract_message(df).orderBy("batch_id").collect()
    assert [r["error"] for r in rows] == [
        "malformed_record",
        "malformed_record",
        "malformed_record",
        "malformed_record",
        "malformed_record",
        "malformed_record",
        "wrong_type",
        "wrong_type",
    ]
    assert all(r["body"] is None for r in rows)


def test_envelopes_without_records_yield_nothing(spark):
    df = b.deliveries(
        spark,
        ['{"Records": []}', "{}", '{"Records": null}', '{"Records": {"a": 1}}', "[1, 2]", "not json",
         b.envelope(b.record(b.message()), None, 3)],
    )
    rows = validation.explode_records(df).collect()
    assert len(rows) == 3
    assert sorted(r["record_pos"] for r in rows) == [0, 1, 2]
    assert {r["batch_id"] for r in rows} == {"b0006"}


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"test_id": "a"}', True),
        ('  {"test_id": "a"}  ', True),
        ('{"test_id": "a"} trailing', False),
        ('{"test_id": "a"}]', False),
        ('{"test_id": "a"}}', False),
        ('{"test_id": "a"}, 2', False),
        ("{'test_id': 'a'}", False),
        ('{"v": NaN}', False),
        ('{"v": 1} // comment', False),
        ("", False),
        ('{"test_id": "a", "test_id": "b"}', True),
        ("[1, 2]", True),
        ("null", True),
    ],
)
def test_strict_json(spark, text, valid):
    df = b.deliveries(spark, [b.envelope(b.record(text))])
    rows = validation.decode_payload(df).collect()
    assert (rows[0]["error"] is None) == valid
    if valid:
        assert rows[0]["payload"] is not None


def test_repeated_key_keeps_last(spark):
    df = b.deliveries(spark, [b.envelope(b.record('{"test_id": "a", "test_id": "b", "variants": []}'))])
    payload = validation.decode_payload(df).collect()[0]["payload"]
    assert json.loads(payload)["test_id"] == "b"


def test_shape_rules(spark):
    bodies = [
        "null",
        "12",
        "true",
        '"text"',
        "[1, 2]",
        {"test_id": "a"},
        {"test_id": "a", "variants": None},
        {"test_id": "a", "variants": {"id": 1}},
        {"test_id": None, "variants": [{"id": 0, "views": "1", "clicks": "0"}, {"id": 1, "views": "1", "clicks": "0"}]},
    ]
    got = codes(spark, bodies)
    assert got == [
        "wrong_type",
        "wrong_type",
        "wrong_type",
        "missing_test_id",
        "missing_test_id",
        "missing_variants",
        "too_few_variants",
        "too_few_variants",
        "constraint_violation",
    ]


def raw_variants(*vs):
    return {"test_id": "t", "content_id": "c", "variants": list(vs)}


def test_variant_rules_in_order(spark):
    ok = {"id": 9, "views": "10", "clicks": "1"}
    bodies = [
        raw_variants({"id": 0, "views": "50", "clicks": "100"}, {"views": "1", "clicks": "0"}),
        raw_variants(ok, {"views": "1", "clicks": "0"}),
        raw_variants(ok, {"id": 1, "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": "abc", "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": "12.5", "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": 12.9, "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": None, "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": [1], "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": "10", "clicks": {"a": 1}}),
        raw_variants(ok, {"id": 1, "views": "", "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": "1e3", "clicks": "0"}),
        raw_variants(ok, {"id": 1, "views": " 7 ", "clicks": "-1"}),
        raw_variants(ok, None),
        raw_variants(ok, 5),
        raw_variants(ok, "text"),
        raw_variants(ok, {"id": 1, "views": "10", "clicks": "10"}),
        raw_variants(ok, {"id": 1, "views": str(2**70), "clicks": "0"}),
        raw_variants(ok, {"id": None, "views": "10", "clicks": "1"}),
        raw_variants(ok, {"id": "x", "views": "10", "clicks": "1"}),
    ]
    assert first_errors(spark, bodies) == [
        ("clicks_exceed_views", 0),
        ("missing_variant_id", 1),
        ("missing_counter", 1),
        ("bad_counter", 1),
        ("bad_counter", 1),
        (None, None),
        ("wrong_type", 1),
        ("wrong_type", 1),
        ("wrong_type", 1),
        ("bad_counter", 1),
        ("bad_counter", 1),
        ("negative_counter", 1),
        ("wrong_type", 1),
        ("wrong_type", 1),
        ("missing_variant_id", 1),
        (None, None),
        ("constraint_violation", None),
        ("constraint_violation", None),
        ("constraint_violation", None),
    ]


def test_counter_conversion(spark):
    body = raw_variants(
        {"id": "3", "views": 12.9, "clicks": -0.5},
        {"id": 4, "views": " 7 ", "clicks": True},
        {"id": 5, "views": "+8", "clicks": False},
        {"id": 6, "views": str(2**70), "clicks": "1_000"},
        7,
    )
    df = b.single_records(spark, [body])
    rows = validation.coerce_counters(df).orderBy("variant_pos").collect()
    assert [(r["variant_id"], r["views"], r["clicks"]) for r in rows] == [
        (3, 12, 0),
        (4, 7, 1),
        (5, 8, 0),
        (6, None, None),
        (None, None, None),
    ]


def test_storage_rules(spark):
    bodies = [
        b.message(),
        {k: v for k, v in b.message().items() if k != "content_id"},
        b.message(content_id=None),
        b.message(msg_timestamp="2025-01-08 10:09:13"),
        b.message(msg_timestamp="2025-01-08T10:09:13+01:00"),
        b.message(msg_timestamp="08.01.2025 10:09"),
        b.message(msg_timestamp="yesterday"),
        b.message(msg_timestamp=""),
        b.message(msg_timestamp="2025-02-30 10:00:00"),
    ]
    df = validation.assess_records(b.single_records(spark, bodies)).orderBy("batch_id").collect()
    assert [r["error"] for r in df] == [
        None,
        None,
        "constraint_violation",
        None,
        None,
        "constraint_violation",
        "constraint_violation",
        "constraint_violation",
        "constraint_violation",
    ]
    assert df[1]["content_id"] is None
    assert str(df[3]["msg_timestamp"]) == "2025-01-08 10:09:13"
    assert str(df[4]["msg_timestamp"]) == "2025-01-08 09:09:13"


def test_every_record_is_accepted_or_rejected(spark):
    bodies = [b.message(), "bad", b.message(entries=((0, 1, 1),)), b.message()]
    df = b.single_records(spark, bodies)
    accepted = validation.validate_messages(df).count()
    rejected = validation.rejected_messages(df).collect()
    assert accepted + len(rejected) == 4
    assert {r["error"] for r in rejected} == {"invalid_json", "too_few_variants"}
    bad = [r for r in rejected if r["error"] == "too_few_variants"][0]
    assert bad["test_id"] == "t:::headline:::1" and bad["body"] is not None
