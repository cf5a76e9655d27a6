"""Small hand-built inputs for tests. All ids, texts and counts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from clickstats import schemas

BASE_TIME = dt.datetime(2025, 1, 8, 10, 0, 0, tzinfo=dt.timezone.utc)


def variants(*entries):
    """Variants from (id, clicks, views) triples, counters as strings like the wire format."""
    return [{"id": i, "clicks": str(c), "views": str(v)} for i, c, v in entries]


def message(test_id="t:::headline:::1", entries=((0, 100, 1000), (1, 80, 1000)), **extra):
    body = {"test_id": test_id, "content_id": "c1", "variants": variants(*entries)}
    body.update(extra)
    return body


def record(body, message_id=None):
    """A notification record whose Sns.Message is ``body`` (JSON-encoded unless already text)."""
    text = body if isinstance(body, str) else json.dumps(body)
    sns = {"Type": "Notification", "Message": text}
    if message_id is not None:
        sns["MessageId"] = message_id
    return {"EventSource": "notify:topic", "Sns": sns}


def envelope(*records):
    return json.dumps({"Records": list(records)})


def deliveries(spark, envelopes, start_seq=100):
    """A deliveries table: one row per envelope text, in arrival order."""
    rows = [
        (f"b{n:04d}", start_seq + n, BASE_TIME + dt.timedelta(minutes=n), text)
        for n, text in enumerate(envelopes)
    ]
    return spark.createDataFrame(rows, schemas.DELIVERIES)


def single_records(spark, bodies):
    """One delivery per message body."""
    return deliveries(spark, [envelope(record(b)) for b in bodies])


def empty_results(spark):
    return spark.createDataFrame([], schemas.RESULTS)


def empty_snapshots(spark):
    return spark.createDataFrame([], schemas.SNAPSHOTS)
