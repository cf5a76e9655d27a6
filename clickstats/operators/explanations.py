"""Rejections in words, for the sender of a message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.jsonvalues import integer_digits, json_kind, member
from clickstats.operators.rows import keep_rows
from clickstats.operators.validation import assess_records


def _shown(value: Column) -> Column:
    """A JSON value as senders see it in messages: strings bare, null, true and false as None, True and False."""
    kind, text = json_kind(value), F.to_json(value)
    return (
        F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .when(kind == "VOID", "None")
        .when(kind == "BOOLEAN", F.initcap(text))
        .otherwise(text)
    )


def explain_rejections(deliveries: DataFrame) -> DataFrame:
    """Every rejected record with its error code and a sentence that names the field, position or variant at fault."""
    rejected = keep_rows(
        assess_records(deliveries).select("batch_id", "record_pos", "record_v", "payload", "error", "error_index", "accepted"),
        ~F.col("accepted"),
    )
    # The offending variant is looked up again here, so that accepted records carry nothing for it.
    variants = F.try_variant_get(F.col("payload"), "$.variants", "array<variant>")
    faulty = rejected.select(
        "batch_id",
        "record_pos",
        "error",
        "error_index",
        json_kind(member(F.col("record_v"), "$.Sns")).alias("sns"),
        F.get(variants, F.col("error_index")).alias("variant"),
    ).select(
        "*", *[member(F.col("variant"), f"$.{name}").alias(name) for name in ("id", "views", "clicks")]
    )
    missing = F.when(F.coalesce(F.col("sns") == "OBJECT", F.lit(False)), "Message").otherwise("Sns")
    views_unreadable = F.coalesce(integer_digits(F.col("views"), json_kind(F.col("views"))) == "", F.lit(False))
    counter = F.try_variant_get(F.when(views_unreadable, F.col("views")).otherwise(F.col("clicks")), "$", "string")

    def variant(fault: str) -> Column:
        return F.concat(F.lit("Variant '"), _shown(F.col("id")), F.lit(f"' {fault}"))

    sentences = {
        "malformed_record": F.concat(F.lit("Malformed SNS record – missing key: '"), missing, F.lit("'")),
        "invalid_json": F.lit("SNS message body is not valid JSON"),
        "missing_test_id": F.lit("Missing required field: 'test_id'"),
        "missing_variants": F.lit("Missing required field: 'variants'"),
        "too_few_variants": F.lit("'variants' must be a list with at least two entries"),
        "missing_variant_id": F.concat(F.lit("Variant at index "), F.col("error_index").cast("string"), F.lit(" is missing 'id'")),
        "missing_counter": variant("is missing 'views' or 'clicks'"),
        "bad_counter": F.concat(F.lit("invalid literal for int() with base 10: '"), counter, F.lit("'")),
        "negative_counter": variant("has negative views or clicks"),
        "clicks_exceed_views": variant("has more clicks than views"),
        "wrong_type": F.lit("Internal error"),
        "constraint_violation": F.lit("Database error"),
    }
    message = F.coalesce(*[F.when(F.col("error") == code, text) for code, text in sentences.items()])
    return faulty.select("batch_id", "record_pos", "error", message.alias("message"))
