"""Repair of the event log: spelling variants, repeated events and unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.timeparse import parse_event_time
from clickstats.operators.rows import keep_rows, settle

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
EVENT_KEY = ["user_id", "teaser_id", "event_type", "event_ts", "device_type", "country"]

# Country names that stand for codes.
COUNTRY_NAMES = {"Deutschland": "DE", "Österreich": "AT"}
GERMAN_TIME = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z"


def _trimmed(text: str) -> Column:
    """A text column without white space around it, empty as null."""
    value = F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.when(value != "", value)


def _code(country: Column, names: dict[str, str]) -> Column:
    code = F.translate(country, CAPITALS.lower(), CAPITALS)
    for name, known in names.items():
        code = F.when(F.lower(country) == name.lower(), known).otherwise(code)
    return F.when(code.rlike(r"^[A-Z]{2}\z"), code)


def repaired_events(events: DataFrame, country_names: dict[str, str] | None = None) -> DataFrame:
    """Every event in one spelling (the ``EVENT_KEY`` columns) beside its ``original`` values.

    Kinds of events and devices are in lower case and countries are two capital
    letters or null. Times also count in the form ``DD.MM.YYYY HH:MM``.
    """
    texts = ["event_type", "event_time", "device_type", "country"]
    # One step after the other, so that each text is trimmed once.
    trimmed = events.select(F.struct(*events.columns).alias("original"), "user_id", "teaser_id", *[_trimmed(t).alias(t) for t in texts])
    day, month, year, clock = (F.substring("event_time", *part) for part in ((1, 2), (4, 2), (7, 4), (11, 6)))
    iso = F.when(F.col("event_time").rlike(GERMAN_TIME), F.concat(year, F.lit("-"), month, F.lit("-"), day, clock))
    timed = trimmed.withColumn("event_time", F.coalesce(iso, "event_time"))
    kind, device = (F.translate(name, CAPITALS, CAPITALS.lower()) for name in ("event_type", "device_type"))
    return settle(
        timed.select(
            "original",
            "user_id",
            "teaser_id",
            kind.alias("event_type"),
            parse_event_time(F.col("event_time")).alias("event_ts"),
            device.alias("device_type"),
            _code(F.col("country"), COUNTRY_NAMES if country_names is None else country_names).alias("country"),
        )
    )


def _usable() -> Column:
    return F.col("teaser_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_ts").isNotNull()


def distinct_events(repaired: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per usable event with the number of rows it stands for.

    ``parts`` is the number of parts to group in (default: Spark's). Few events
    repeat, so with it they are dealt out before they are counted, and no task
    holds more than one part.
    """
    usable = repaired.filter(_usable()).select(*EVENT_KEY)
    if parts is not None:
        usable = usable.repartition(parts, *EVENT_KEY)
    return usable.groupBy(*EVENT_KEY).agg(F.count("*").alias("copies"))


def unusable_events(repaired: DataFrame) -> DataFrame:
    """Original rows without a teaser, a kind or a time that can be read."""
    return keep_rows(repaired, ~_usable()).select("original.*")
