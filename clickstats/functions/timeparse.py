"""Strict parsing of event and message times into UTC timestamps.

Spark's own string-to-timestamp cast is lenient (it accepts ``2022`` and
``2022-3-1``) and rejects a few forms we need (``2022-03-01 10:00Z``), so the
text is first matched against the accepted forms, rebuilt in one canonical
ISO form with an explicit zone, and only then cast. An explicit zone makes the
result independent of the session time zone: zoneless text means UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times: 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM' or 'YYYY-MM-DD[ T]HH:MM:SS[.fraction]',
# each optionally followed by 'Z' or '+HH:MM' / '-HH:MM'.
EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:( \d{2}:\d{2})|[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Message times: 'YYYY-MM-DD[ T]HH:MM:SS[.fraction]', optionally followed by a zone.
MESSAGE_TIME = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"

MICROS_PER_DAY = 86_400_000_000


def _zone(text: Column) -> Column:
    return F.when((text == "") | (text == "Z"), F.lit("+00:00")).otherwise(text)


def _zone_length(rest: Column) -> Column:
    """Characters of a trailing 'Z' or '+HH:MM' / '-HH:MM' in an already validated text."""
    signed = (F.length(rest) >= 6) & F.substring(rest, -6, 1).isin("+", "-")
    return F.when(rest.endswith("Z"), 1).when(signed, 6).otherwise(0)


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of an event time text in an accepted form, else NULL.

    One regular-expression match validates the form; the canonical text is
    then cut out with plain string functions, which cost far less per row.
    """
    rest = F.substr(text, F.lit(11))
    zone_length = _zone_length(rest)
    clock = F.substring(rest, 2, F.length(rest) - 1 - zone_length)
    full_clock = (
        F.when(F.length(clock) == 0, F.lit("00:00:00"))
        .when(F.length(clock) == 5, F.concat(clock, F.lit(":00")))
        .otherwise(clock)
    )
    zone = F.when(zone_length == 6, F.substring(rest, -6, 6)).otherwise(F.lit("+00:00"))
    canonical = F.concat(F.substring(text, 1, 10), F.lit("T"), full_clock, zone)
    return F.when(text.rlike(EVENT_TIME), canonical.try_cast("timestamp"))


def parse_message_time(text: Column) -> Column:
    """UTC timestamp of a message time text ('YYYY-MM-DD[ T]HH:MM:SS[.f][zone]'), else NULL."""
    canonical = F.concat(
        F.regexp_extract(text, MESSAGE_TIME, 1),
        F.lit("T"),
        F.regexp_extract(text, MESSAGE_TIME, 2),
        _zone(F.regexp_extract(text, MESSAGE_TIME, 3)),
    )
    return F.when(text.rlike(MESSAGE_TIME), canonical.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)


def in_utc_year(ts: Column, year: int) -> Column:
    """Half-open range test on the instant, so the bounds reach the scan as literals."""
    return (ts >= F.lit(year_start(year))) & (ts < F.lit(year_start(year + 1)))


def event_text_may_fall_in_year(text: Column, year: int) -> Column:
    """Cheap string-range test implied by ``in_utc_year(parse_event_time(text))``.

    Every accepted form starts with its local date, and a zone offset moves the
    instant by less than a day, so the text of an event in ``year`` sorts
    between the last day of the year before and the second day of the year
    after. Parquet can skip row groups on this range.
    """
    return (text >= F.lit(f"{year - 1:04d}-12-31")) & (text < F.lit(f"{year + 1:04d}-01-02"))
