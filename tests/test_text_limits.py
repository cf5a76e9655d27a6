"""Long fields, long fractions and trailing line breaks are read for what they are."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickstats.functions import jsonvalues
from clickstats.functions.timeparse import parse_event_time
from clickstats.operators import validation
from clickstats.plans import queries
from tests import builders as b
from tests.conftest import table_folder


def test_event_times(spark):
    texts = ["2022-03-01 10:00:00." + "1" * 50 + "+02:00", "2022-03-01\n", "2022-03-01\r", "2022-03-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False, False, True]


def test_fractions_are_cut_off(spark):
    # Views of 5.9999999 count as 5, which 6 clicks exceed; clicks of -0.9999999 count as 0.
    other = {"id": 1, "views": 10, "clicks": 1}
    bodies = [
        {"test_id": "t", "content_id": "c", "variants": [{"id": 0, "views": views, "clicks": clicks}, other]}
        for views, clicks in [(5.9999999, 6), (5, -0.9999999)]
    ]
    rows = validation.assess_records(b.single_records(spark, bodies)).orderBy("batch_id").collect()
    assert [r["error"] for r in rows] == ["clicks_exceed_views", None]


def test_streams_read_tables_of_many_files(spark, scratch_dir):
    source = table_folder("sf0.001")
    for name in ("deliveries", "ab_test_results", "ab_test_variant_snapshots", "user_events"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert sorted(queries.stream_record_status(spark, scratch_dir).collect(), key=str) == sorted(queries.record_status(spark, source).collect(), key=str)
    assert sorted(queries.stream_teaser_ctr(spark, scratch_dir).collect(), key=str) == sorted(queries.teaser_ctr(spark, source).collect(), key=str)


def test_envelope_beyond_the_size_of_one_variant(spark):
    # A made-up delivery of 140 MB: 1,400 records that are each small enough.
    record = F.concat(F.lit('{"Sns":{"Message":"'), F.repeat(F.lit("x"), 100_000), F.lit('"}}'))
    envelope = F.concat(F.lit('{"Records":['), F.array_join(F.array_repeat(record, 1400), ","), F.lit("]}"))
    delivery = spark.range(1).select(
        F.lit("b").alias("batch_id"), F.col("id").alias("arrival_seq"), F.current_timestamp().alias("received_at"), envelope.alias("envelope")
    )
    found = validation.explode_records(delivery).agg(F.count("*"), F.max("record_pos"), F.min(F.length("record"))).first()
    assert tuple(found) == (1400, 1399, 100_000 + len('{"Sns":{"Message":""}}'))


def test_records_read_one_by_one_are_the_same(spark, monkeypatch):
    # Deliberately broken JSON among sound texts, all made up.
    texts = [
        '{"Records":[{"a":1.50},"x",null,[1],{"a":1,"a":2},true,12345678901234567890123]}',
        '{"Records":[1]} x', '{"Records":[1]},{"Records":[2]}', '{"Records":[1]}]', '{"Records":[1]}}', '{"Records":[NaN]}',
        "{'Records':[1]}", '{"Records":{"a":1}}', '{"Records":null}', '{"Records":[1],"Records":[2,3]}', '{"Records":[1', "{}", "", "3", None,
    ]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")

    def read():
        values = F.transform(jsonvalues.listed_values(F.col("text"), "Records"), lambda value: F.to_json(value))
        return [r[0] for r in rows.select(values).collect()]

    whole = read()
    monkeypatch.setattr(jsonvalues, "LONG_TEXT", -1)
    monkeypatch.setattr(jsonvalues, "parse_strict_json", lambda text: F.try_parse_json(F.lit(None).cast("string")))
    assert read() == whole and len(whole[0]) == 7
