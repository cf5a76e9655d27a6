"""Attribution, multi-line exports and the event table, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from clickstats.operators import attribution, cleaning, reports
from clickstats.schemas import EXPORT_LINES, USER_EVENTS
from clickstats.sources import event_table, tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_events(count=1500):
    """Few readers, teasers and times, so that ties and repeats are common; some rows do not count."""
    draw = random.Random(4)
    kinds = ["impression", "click", "click ", "Click", "view", None]
    events = []
    for _ in range(count):
        time = dt.datetime(2022, 1, 1) + dt.timedelta(minutes=draw.randrange(300))
        text = draw.choice([str(time), time.isoformat() + ".250Z", str(time), "soon", None])
        user, teaser = draw.choice([1, 1, 1, 2, 3, None]), draw.choice([10, 10, 11, 12, None])
        events.append((user, teaser, draw.choices(kinds, [6, 5, 1, 1, 1, 1])[0], text, "mobile", "DE"))
    return events + [(9, 13, "impression", "2022-01-01 00:00:00", None, None), (9, 14, "click", "2020-01-01", None, None)]


def seconds(text):
    if text is None or text == "soon":
        return None
    return dt.datetime.fromisoformat(text.removesuffix("Z")).replace(tzinfo=dt.timezone.utc).timestamp()


def test_attribution_equals_plain_python(spark):
    events = made_up_events()
    want = {}
    for user, teaser, kind, text, *_ in events:
        at = seconds(text)
        if kind != "click" or None in (user, teaser, at):
            continue
        before = [seconds(e[3]) for e in events if e[:3] == (user, teaser, "impression") and seconds(e[3]) is not None]
        before = [x for x in before if x <= at]
        want.setdefault(teaser, []).append(at - max(before) if before else None)
    got = {r["teaser_id"]: r for r in attribution.click_attribution(spark.createDataFrame(events, USER_EVENTS)).collect()}
    assert got.keys() == want.keys() and 14 in got
    for teaser, waits in want.items():
        seen = [w for w in waits if w is not None]
        assert (got[teaser]["clicks"], got[teaser]["unseen_clicks"]) == (len(waits), len(waits) - len(seen))
        assert got[teaser]["avg_seconds"] == (pytest.approx(sum(seen) / len(seen)) if seen else None)


FILES = {
    "a.csv": '﻿user_id;comment;teaser_id;event_type;timestamp\r\n1;"two\nlines; ""quoted""";7;click;t1\r\n2;plain;8;view;t2\r\n',
    "b.csv": 'teaser_id;event_type;comment;user_id\n9;"cli\n\nck";"\n";3\n;;;\n10;impression;"' + "long line\n" * 60 + 'end";4\n11;click;"""";5',
    "c.csv": "user_id;teaser_id\n",
}
EVENTS = [
    (1, 7, 'two\nlines; "quoted"', "click", "t1"),
    (2, 8, "plain", "view", "t2"),
    (3, 9, "\n", "cli\n\nck", None),
    (None, None, None, None, None),
    (4, 10, "long line\n" * 60 + "end", "impression", None),
    (5, 11, '"', "click", None),
]


def export_lines(spark, files):
    header = "teaser_id;event_type;timestamp;user_id"
    lines = [(name, n, line) for name, body in files.items() for n, line in enumerate([header, *body], 1)]
    return spark.createDataFrame(lines, EXPORT_LINES)


def test_loading_files_again_replaces_their_rows(spark, scratch_dir):
    first = {
        "a": ["1;click;2022-01-01 10:00:00;1", "1;click;2022-01-01 10:00:00;1", "2;view;2022-01-02;1"],
        "b": ["1;impression;2022-01-01T23:30:00-02:00;1", "x;Click;never;1"],
    }
    one_run, several = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "several")
    event_table.ingest(spark, export_lines(spark, first), one_run)
    for names in ("b", "a", "ab"):
        event_table.ingest(spark, export_lines(spark, {n: first[n] for n in names}), several)
    table = event_table.read_events(spark, one_run)
    assert rows(table) == rows(event_table.read_events(spark, several)) and table.count() == 5
    assert {r["event_day"]: tuple(r)[1:] for r in event_table.daily_contents(table).collect()} == {
        None: (1, 1, 0, 0),
        dt.date(2022, 1, 1): (1, 2, 2, 0),
        dt.date(2022, 1, 2): (2, 2, 0, 1),
    }

    # A changed file takes its old rows away from every day, also if it has none left.
    event_table.ingest(spark, export_lines(spark, {"a": ["5;click;2022-01-03;1"], "b": []}), several)
    left = event_table.read_events(spark, several).select("file_name", "teaser_id", "event_day")
    assert rows(left) == [("a", 5, dt.date(2022, 1, 3))]


def test_load_that_was_not_finished_does_not_count(spark, scratch_dir):
    event_table.ingest(spark, export_lines(spark, {"a": ["1;click;2022-01-01;1"]}), scratch_dir)
    before = rows(event_table.read_events(spark, scratch_dir))
    stray = event_table.read_events(spark, scratch_dir)
    stray.write.partitionBy("event_day").parquet(os.path.join(scratch_dir, "events", "load=t9-unfinished"))
    assert rows(event_table.read_events(spark, scratch_dir)) == before


def test_a_larger_event_table_is_grouped_in_more_parts(spark, scratch_dir):
    events = spark.createDataFrame(made_up_events(), USER_EVENTS)
    parts = []
    for files in (1, 6):
        events.repartition(files).write.parquet(f"{scratch_dir}/{files}/user_events.parquet")
        parts.append(tables.parts_to_group(tables.read_user_events(spark, f"{scratch_dir}/{files}")))
    assert parts[0] < parts[1]


def test_defects_do_not_depend_on_the_number_of_parts(spark):
    events = spark.createDataFrame(made_up_events(), USER_EVENTS)
    dealt = reports.user_event_defects(events, 23)
    assert ", 23), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().toString()
    assert rows(dealt) == rows(reports.user_event_defects(events))


def test_distinct_events_are_grouped_in_the_given_parts(spark):
    repaired = cleaning.repaired_events(spark.createDataFrame(made_up_events(), USER_EVENTS))
    dealt = cleaning.distinct_events(repaired, 23)
    assert dealt.rdd.getNumPartitions() == 23
    assert rows(dealt) == rows(cleaning.distinct_events(repaired))
