"""Validation of notification records, in the fixed order of the checks.

A delivery's envelope holds a ``Records`` list. Each record must carry a JSON
text at ``Sns.Message``; that text must be one strict JSON object with a
``test_id`` and a list of at least two ``variants``, and each variant must
have an ``id`` and non-negative integer ``views`` and ``clicks`` with clicks
not above views. A record that passes is accepted unless a storage rule fails
(null ids, unparseable time, counters beyond 64 bits). Only the first failure
is reported, as one of these codes, in this order of the stages:

    malformed_record, wrong_type, invalid_json, missing_test_id,
    missing_variants, too_few_variants, then per variant in list order
    wrong_type, missing_variant_id, missing_counter, bad_counter,
    negative_counter, clicks_exceed_views, and last constraint_violation.

All checks are expressions over Spark variants evaluated in one narrow
projection: no shuffle, no Python, and a bad record never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.jsonvalues import (
    integer_digits,
    integer_reading,
    is_number_kind,
    json_kind,
    listed_values,
    member,
    parse_strict_json,
)
from clickstats.functions.timeparse import parse_message_time
from clickstats.operators.rows import keep_rows

RECORD_ORDER = ["arrival_seq", "record_pos"]


def _records(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each envelope's Records list, as a variant.

    ``keep`` names further delivery columns to carry along.
    """
    records = listed_values(F.col("envelope"), "Records")
    return deliveries.select(
        "batch_id",
        "arrival_seq",
        "received_at",
        *keep,
        F.posexplode(records).alias("record_pos", "record_v"),
    ).withColumn("record_pos", F.col("record_pos").cast("int"))


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Unnest every envelope into one row per record, with its 0-based position."""
    return _records(deliveries).select(
        "batch_id", "record_pos", "arrival_seq", F.to_json("record_v").alias("record")
    )


def _unstorable(kind: Column) -> Column:
    return kind.isin("VOID", "ARRAY", "OBJECT")


def _scalar_kind(kind: Column) -> Column:
    return (kind == "VOID") | (kind == "BOOLEAN") | is_number_kind(kind)


# Per-variant checks run as staged transforms: each stage stores what it
# computed in the element's struct, so later rules read fields instead of
# re-evaluating variant lookups inside the (interpreted) lambda.


def _variant_members(v: Column, pos: Column) -> Column:
    return F.struct(
        pos.cast("int").alias("pos"),
        json_kind(v).alias("kind"),
        member(v, "$.id").alias("id_v"),
        member(v, "$.views").alias("views_v"),
        member(v, "$.clicks").alias("clicks_v"),
    )


def _variant_kinds(m: Column) -> Column:
    return F.struct(
        m["pos"].alias("pos"),
        m["kind"].alias("kind"),
        m["id_v"].alias("id_v"),
        m["views_v"].alias("views_v"),
        m["clicks_v"].alias("clicks_v"),
        json_kind(m["id_v"]).alias("id_kind"),
        json_kind(m["views_v"]).alias("views_kind"),
        json_kind(m["clicks_v"]).alias("clicks_kind"),
    )


def _variant_digits(k: Column) -> Column:
    return F.struct(
        *[k[f] for f in ("pos", "kind", "id_v", "views_v", "clicks_v", "id_kind", "views_kind", "clicks_kind")],
        integer_digits(k["id_v"], k["id_kind"]).alias("id_digits"),
        integer_digits(k["views_v"], k["views_kind"]).alias("views_digits"),
        integer_digits(k["clicks_v"], k["clicks_kind"]).alias("clicks_digits"),
    )


def _variant_numbers(d: Column) -> Column:
    return F.struct(
        d["pos"].alias("pos"),
        d["kind"].alias("kind"),
        d["id_v"].isNotNull().alias("has_id"),
        (d["views_v"].isNotNull() & d["clicks_v"].isNotNull()).alias("has_counters"),
        d["views_kind"].alias("views_kind"),
        d["clicks_kind"].alias("clicks_kind"),
        integer_reading(d["id_v"], d["id_kind"], d["id_digits"]).alias("id"),
        integer_reading(d["views_v"], d["views_kind"], d["views_digits"]).alias("views"),
        integer_reading(d["clicks_v"], d["clicks_kind"], d["clicks_digits"]).alias("clicks"),
    )


def _variant_verdict(n: Column) -> Column:
    """Rules for one variant, all of them before the next variant's."""
    views, clicks = n["views"], n["clicks"]
    negative = F.coalesce(views["exact"] < 0, views["approx"] < 0) | F.coalesce(
        clicks["exact"] < 0, clicks["approx"] < 0
    )
    exceeds = F.when(
        views["exact"].isNotNull() & clicks["exact"].isNotNull(), clicks["exact"] > views["exact"]
    ).otherwise(clicks["approx"] > views["approx"])
    error = (
        F.when(_scalar_kind(n["kind"]), F.lit("wrong_type"))
        .when(~n["has_id"], F.lit("missing_variant_id"))
        .when(~n["has_counters"], F.lit("missing_counter"))
        .when(_unstorable(n["views_kind"]), F.lit("wrong_type"))
        .when(~views["readable"], F.lit("bad_counter"))
        .when(_unstorable(n["clicks_kind"]), F.lit("wrong_type"))
        .when(~clicks["readable"], F.lit("bad_counter"))
        .when(negative, F.lit("negative_counter"))
        .when(exceeds, F.lit("clicks_exceed_views"))
    )
    return F.struct(
        error.alias("error"),
        n["pos"].alias("pos"),
        n["id"]["long"].alias("id"),
        views["long"].alias("views"),
        clicks["long"].alias("clicks"),
    )


def variant_checks(variant_list: Column) -> Column:
    """struct(error, pos, id, views, clicks) per variant entry, in list order."""
    staged = F.transform(variant_list, _variant_members)
    for stage in (_variant_kinds, _variant_digits, _variant_numbers, _variant_verdict):
        staged = F.transform(staged, stage)
    return staged


def assess_records(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with the outcome of every stage.

    Each step is its own projection that names what it computed, and later
    steps read those columns, so a variant lookup or JSON parse runs once per
    record. Columns: batch_id, record_pos, arrival_seq, received_at, the
    ``keep`` columns, record_v, body, extract_error, payload, decode_error,
    shape_error, checks, variant_error, error_index, storage_error, error,
    accepted, test_id, test_id_text, content_id, content_id_present,
    variants, msg_timestamp, raw_payload.
    """
    base = ["batch_id", "record_pos", "arrival_seq", "received_at", *keep]
    df = _records(deliveries, keep)

    # Stage 1: the notification body at Sns.Message.
    df = df.select(
        *base,
        "record_v",
        json_kind(F.col("record_v")).alias("record_kind"),
        json_kind(member(F.col("record_v"), "$.Sns")).alias("sns_kind"),
        member(F.col("record_v"), "$.Sns.Message").alias("message_v"),
    )
    df = df.select(
        *base,
        "record_v",
        "message_v",
        F.when(
            (F.col("record_kind") != "OBJECT")
            | F.coalesce(F.col("sns_kind") != "OBJECT", F.lit(True))
            | F.col("message_v").isNull(),
            F.lit("malformed_record"),
        )
        .when(json_kind(F.col("message_v")) != "STRING", F.lit("wrong_type"))
        .alias("extract_error"),
    )
    df = df.select(
        *base,
        "record_v",
        "extract_error",
        F.when(F.col("extract_error").isNull(), F.try_variant_get(F.col("message_v"), "$", "string")).alias("body"),
    )

    return assess_bodies(df, [*base, "record_v"])


def assess_bodies(df: DataFrame, keep: list[str]) -> DataFrame:
    """Message bodies with the outcome of every stage after finding them.

    ``df`` has ``body``, ``extract_error`` (why there is no body) and the
    ``keep`` columns, which come first in the result (see assess_records).
    """
    # Stage 2: the body must be exactly one strict JSON value.
    df = df.select(*keep, "extract_error", "body", parse_strict_json(F.col("body")).alias("payload"))
    df = df.select(
        "*",
        F.when(F.col("body").isNotNull() & F.col("payload").isNull(), F.lit("invalid_json")).alias("decode_error"),
        json_kind(F.col("payload")).alias("payload_kind"),
        member(F.col("payload"), "$.test_id").alias("test_id_v"),
        member(F.col("payload"), "$.content_id").alias("content_v"),
        member(F.col("payload"), "$.msg_timestamp").alias("time_v"),
        member(F.col("payload"), "$.variants").isNotNull().alias("has_variants"),
        F.try_variant_get(F.col("payload"), "$.variants", "array<variant>").alias("variant_list"),
    )

    # Stage 3: the payload's shape. Only key presence counts.
    df = df.select(
        "*",
        F.when(F.col("payload").isNull(), F.lit(None).cast("string"))
        .when(_scalar_kind(F.col("payload_kind")), F.lit("wrong_type"))
        .when(F.col("test_id_v").isNull(), F.lit("missing_test_id"))
        .when(~F.col("has_variants"), F.lit("missing_variants"))
        .when(F.coalesce(F.size("variant_list") < 2, F.lit(True)), F.lit("too_few_variants"))
        .alias("shape_error"),
        json_kind(F.col("test_id_v")).alias("test_id_kind"),
        json_kind(F.col("content_v")).alias("content_kind"),
        json_kind(F.col("time_v")).alias("time_kind"),
    )

    # Stage 4: each variant in list order; the first failure counts.
    shape_ok = F.col("payload").isNotNull() & F.col("shape_error").isNull()
    df = df.select("*", F.when(shape_ok, variant_checks(F.col("variant_list"))).alias("checks"))
    df = df.select(
        "*", F.get(F.filter("checks", lambda c: c["error"].isNotNull()), 0).alias("first_bad")
    ).select(
        "*",
        F.col("first_bad.error").alias("variant_error"),
        F.col("first_bad.pos").alias("error_index"),
        F.when(F.col("test_id_kind") == "STRING", F.try_variant_get(F.col("test_id_v"), "$", "string")).alias(
            "test_id_text"
        ),
        F.when(~_unstorable(F.col("test_id_kind")), F.try_variant_get(F.col("test_id_v"), "$", "string")).alias(
            "stored_test_id"
        ),
        F.col("content_v").isNotNull().alias("content_id_present"),
        F.when(~_unstorable(F.col("content_kind")), F.try_variant_get(F.col("content_v"), "$", "string")).alias(
            "content_id"
        ),
        F.when(F.col("time_kind") == "STRING", F.try_variant_get(F.col("time_v"), "$", "string")).alias("time_text"),
    )

    # Stage 5: rules the stored rows impose.
    df = df.select("*", parse_message_time(F.col("time_text")).alias("msg_timestamp"))
    time_ok = (
        F.col("time_v").isNull() | (F.col("time_kind") == "VOID") | F.col("msg_timestamp").isNotNull()
    )
    counters_ok = F.forall(
        "checks", lambda c: c["id"].isNotNull() & c["views"].isNotNull() & c["clicks"].isNotNull()
    )
    df = df.select(
        "*",
        F.when(
            F.col("stored_test_id").isNull()
            | (F.col("content_id_present") & F.col("content_id").isNull())
            | ~counters_ok
            | ~time_ok,
            F.lit("constraint_violation"),
        ).alias("storage_error"),
    )
    df = df.select(
        "*",
        F.coalesce("extract_error", "decode_error", "shape_error", "variant_error", "storage_error").alias("error"),
    ).select("*", F.col("error").isNull().alias("accepted"))
    return df.select(
        *keep,
        "body",
        "extract_error",
        "payload",
        "decode_error",
        "shape_error",
        "checks",
        "variant_error",
        "error_index",
        "storage_error",
        "error",
        "accepted",
        F.when(F.col("accepted"), F.col("stored_test_id")).alias("test_id"),
        "test_id_text",
        "content_id",
        "content_id_present",
        F.when(
            F.col("accepted"),
            F.transform(
                "checks",
                lambda c: F.struct(c["id"].alias("id"), c["views"].alias("views"), c["clicks"].alias("clicks")),
            ),
        ).alias("variants"),
        "msg_timestamp",
        F.when(F.col("accepted"), F.to_json("payload")).alias("raw_payload"),
    )


def extract_message(deliveries: DataFrame) -> DataFrame:
    """The body text at Sns.Message of every record, or why it is missing."""
    return assess_records(deliveries).select(
        "batch_id", "record_pos", "body", F.col("extract_error").alias("error")
    )


def decode_payload(deliveries: DataFrame) -> DataFrame:
    """Strict JSON decoding of each body that was found."""
    return (
        keep_rows(assess_records(deliveries), F.col("extract_error").isNull())
        .select(
            "batch_id",
            "record_pos",
            F.to_json("payload").alias("payload"),
            F.col("decode_error").alias("error"),
        )
    )


def check_payload_shape(deliveries: DataFrame) -> DataFrame:
    """Shape errors of each decoded payload: test id present, at least two variants."""
    return keep_rows(
        assess_records(deliveries), F.col("extract_error").isNull() & F.col("decode_error").isNull()
    ).select("batch_id", "record_pos", F.col("shape_error").alias("error"))


def _shape_ok(df: DataFrame) -> DataFrame:
    return keep_rows(
        df, F.col("extract_error").isNull() & F.col("decode_error").isNull() & F.col("shape_error").isNull()
    )


def coerce_counters(deliveries: DataFrame) -> DataFrame:
    """One row per variant entry with its id and counters as 64-bit integers."""
    return _shape_ok(assess_records(deliveries)).select(
        "batch_id", "record_pos", F.inline("checks")
    ).select(
        "batch_id",
        "record_pos",
        F.col("pos").alias("variant_pos"),
        F.col("id").alias("variant_id"),
        "views",
        "clicks",
    )


def check_variants(deliveries: DataFrame) -> DataFrame:
    """The first failing variant rule of each well-shaped payload, and its position."""
    return _shape_ok(assess_records(deliveries)).select(
        "batch_id", "record_pos", F.col("variant_error").alias("error"), "error_index"
    )


VALIDATED_COLUMNS = [
    "batch_id",
    "record_pos",
    "arrival_seq",
    "test_id",
    "content_id",
    "variants",
    "msg_timestamp",
    "raw_payload",
]


def accepted_records(deliveries: DataFrame) -> DataFrame:
    """Accepted records in typed form, plus the delivery's received_at."""
    assessed = assess_records(deliveries).select(*VALIDATED_COLUMNS, "received_at", "content_id_present", "accepted")
    return keep_rows(assessed, F.col("accepted")).drop("accepted")


def validate_messages(deliveries: DataFrame) -> DataFrame:
    """The accepted messages in typed form: variants keep list order and repeated ids."""
    return accepted_records(deliveries).select(*VALIDATED_COLUMNS)


def rejected_messages(deliveries: DataFrame) -> DataFrame:
    """Quarantine rows: every record not accepted, with its first error code."""
    assessed = assess_records(deliveries).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "error",
        F.col("test_id_text").alias("test_id"),
        "body",
        "accepted",
    )
    return keep_rows(assessed, ~F.col("accepted")).drop("accepted")
