"""Clicks matched to the impression that the reader saw before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstats.functions.timeparse import parse_event_time
from clickstats.operators.rows import keep_rows


def click_attribution(events: DataFrame) -> DataFrame:
    """Clicks per teaser, how many had no impression before them, and the mean seconds from impression to click.

    A click belongs to the latest impression of the same reader and teaser at
    or before its time. Rows without reader, teaser or a valid time are left out.

    Clicks are not joined with impressions. Events of one moment become one
    row with the number of clicks, and a running maximum over a reader's
    moments with a teaser carries the impression time forward. Hot teasers are
    thus dealt out by reader and hot readers by teaser. What one task gets of a
    pair has at most one narrow row for each distinct time, however often
    events repeat.
    """
    kinds = events.filter(F.col("event_type").isin("click", "impression") & F.col("user_id").isNotNull() & F.col("teaser_id").isNotNull())
    timed = kinds.select(
        "user_id", "teaser_id", (F.col("event_type") == "click").alias("is_click"), F.unix_micros(parse_event_time(F.col("event_time"))).alias("at")
    )
    moments = (
        keep_rows(timed, F.col("at").isNotNull())
        .groupBy("user_id", "teaser_id", "at")
        .agg(F.count_if("is_click").alias("clicks"), F.max(F.when(~F.col("is_click"), F.col("at"))).alias("seen"))
    )
    so_far = Window.partitionBy("user_id", "teaser_id").orderBy("at")
    clicks = moments.select("teaser_id", "at", "clicks", F.max("seen").over(so_far).alias("seen")).filter("clicks > 0")
    # Whole microseconds in decimals: sums are exact in any order and cannot overflow.
    waited = (F.col("at") - F.col("seen")).cast("decimal(19,0)") * F.col("clicks").cast("decimal(19,0)")
    matched = F.sum(F.when(F.col("seen").isNotNull(), F.col("clicks")))
    return clicks.groupBy("teaser_id").agg(
        F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("seen").isNull(), F.col("clicks"))), F.lit(0)).cast("bigint").alias("unseen_clicks"),
        (F.sum(waited).cast("double") / matched / F.lit(1e6)).alias("avg_seconds"),
    )
