"""Processing outcomes: a status per record and per delivery, and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstats.functions.jsonvalues import member, parse_strict_json, text_of
from clickstats.functions.timeparse import utc_date
from clickstats.operators.validation import _records


def record_status(assessed: DataFrame) -> DataFrame:
    """success with the test id, or error with the first error code, per record.

    ``assessed`` is the output of assess_records.
    """
    return assessed.select(
        "batch_id",
        "record_pos",
        F.when(F.col("accepted"), F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("accepted"), F.col("test_id")).alias("test_id"),
        F.when(~F.col("accepted"), F.col("error")).alias("error"),
    )


def batch_status(deliveries: DataFrame, statuses: DataFrame) -> DataFrame:
    """One outcome per delivery, empty deliveries included.

    200 when no record failed, 207 when some did, 500 when all did; the body
    is a JSON array of the record statuses in record order. Deliveries and
    statuses are unioned and reduced in one shuffle on batch_id; a delivery
    holds few records, so its list is small.
    """
    element = F.when(
        F.col("status") == "success",
        F.to_json(F.struct(F.col("status"), F.col("test_id"))),
    ).otherwise(F.to_json(F.struct(F.col("status"), F.col("error"))))
    per_record = statuses.select(
        "batch_id",
        F.struct(F.col("record_pos"), element.alias("json"), (F.col("status") == "error").alias("failed")).alias("r"),
    )
    empty = deliveries.select("batch_id", F.lit(None).cast(per_record.schema["r"].dataType).alias("r"))
    grouped = per_record.unionByName(empty).groupBy("batch_id").agg(
        F.count("r").alias("processed"),
        F.count_if(F.col("r.failed")).alias("errors"),
        F.sort_array(F.collect_list("r")).alias("rs"),
    )
    return grouped.select(
        "batch_id",
        "processed",
        "errors",
        F.when(F.col("errors") == 0, 200)
        .when(F.col("errors") < F.col("processed"), 207)
        .otherwise(500)
        .cast("int")
        .alias("status_code"),
        F.concat(F.lit("["), F.array_join(F.transform("rs", lambda r: r["json"]), ", "), F.lit("]")).alias("body"),
    )


def error_code_summary(assessed: DataFrame) -> DataFrame:
    """Rejected records per error code, the deliveries and time span they touch, and their share."""
    per_code = assessed.groupBy("error").agg(
        F.count("*").alias("records"),
        F.count_distinct("batch_id").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    # The aggregate has one row per code plus the accepted group: a tiny frame,
    # so a window over all of it is bounded.
    everything = Window.partitionBy()
    return per_code.select(
        "error",
        "records",
        "deliveries",
        "first_received",
        "last_received",
        (F.col("records") / F.sum("records").over(everything)).alias("share"),
    ).filter(F.col("error").isNotNull())


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Notification ids the broker delivered more than once, with their arrival span."""
    records = _records(deliveries)
    body = text_of(member(F.col("record_v"), "$.Sns.Message"))
    payload = parse_strict_json(body)
    copies = records.select(
        text_of(member(F.col("record_v"), "$.Sns.MessageId")).alias("message_id"),
        "arrival_seq",
        "record_pos",
        body.alias("body"),
        text_of(member(payload, "$.test_id")).alias("test_id"),
    ).filter(F.col("message_id").isNotNull())
    grouped = copies.groupBy("message_id").agg(
        F.count("*").alias("copies"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
        F.count("body").alias("bodies"),
        F.min("body").alias("min_body"),
        F.max("body").alias("max_body"),
        F.min_by("test_id", F.struct("arrival_seq", "record_pos")).alias("test_id"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "message_id",
        "copies",
        "first_arrival_seq",
        "last_arrival_seq",
        (
            (F.col("bodies") == 0)
            | ((F.col("bodies") == F.col("copies")) & (F.col("min_body") == F.col("max_body")))
        ).alias("same_body"),
        "test_id",
    )


def approx_message_lag_quantiles(decided: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of delivery lag per UTC day.

    ``percentile_approx`` keeps a mergeable sketch per day, so days shuffle
    sketches, not lags; ``accuracy`` 10,000 keeps the rank error near 1e-4.
    """
    lags = decided.filter(F.col("msg_timestamp").isNotNull()).select(
        utc_date(F.col("received_at")).alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("msg_timestamp")) / F.lit(1_000_000.0)).alias("lag"),
    )
    return lags.groupBy("day").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("q"),
    ).select("day", "messages", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p95_lag"))

