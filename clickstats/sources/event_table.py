"""One event table for all export files, partitioned by day, in which files can be loaded again.

Every load writes its rows to a folder of its own and then notes which files it
brought. Readers take the rows of noted loads only, and of a file that came
several times only the latest load's. Loading a file again thus replaces its
rows in every day at once, without touching other files' rows, and a load that
fails changes nothing::

    events/load=<id>/event_day=<day>/   rows
    loads/load=<id>/                    names of the files that the load brought
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.functions.timeparse import parse_event_time, utc_date
from clickstats.sources.exports import load_user_events

EVENTS = (
    "file_name string, line_no bigint, user_id bigint, teaser_id bigint, event_type string, event_time string, "
    "device_type string, country string"
)


def ingest(spark: SparkSession, export_lines: DataFrame, location: str) -> str:
    """Load all files in ``export_lines``, replacing what they brought before; returns the load's id.

    A file must come whole: lines that a later load leaves out are gone.
    """
    # Ids sort by time, so the greatest is the latest.
    load = f"t{time.time_ns():020d}-{uuid.uuid4().hex}"
    events = load_user_events(export_lines).withColumn("event_day", utc_date(parse_event_time(F.col("event_time"))))
    # Files of a day are of even size, whatever share of the rows the day has.
    events.hint("rebalance", "event_day").write.partitionBy("event_day").parquet(f"{location}/events/load={load}")
    export_lines.select("file_name").distinct().write.parquet(f"{location}/loads/load={load}")
    return load


def read_events(spark: SparkSession, location: str) -> DataFrame:
    """The table's current rows with their ``event_day`` (null where the time is not valid)."""
    loads = spark.read.schema("file_name string, load string").parquet(f"{location}/loads")
    latest = loads.groupBy("file_name").agg(F.max("load").alias("latest"))
    replaced = loads.join(latest, "file_name").filter(F.col("load") < F.col("latest")).select("file_name", "load")
    events = spark.read.schema(f"{EVENTS}, load string, event_day date").parquet(f"{location}/events")
    # Both sides are small: one row for each load, and one for each file that was loaded again.
    current = events.join(loads.select("load").distinct(), "load", "left_semi").join(replaced, ["file_name", "load"], "left_anti")
    return current.drop("load")


def daily_contents(events: DataFrame) -> DataFrame:
    """Files, rows, clicks and impressions of each day."""
    return events.groupBy("event_day").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("rows"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
    )
