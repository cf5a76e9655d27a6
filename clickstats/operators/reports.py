"""Teaser reports over click and impression events.

Report A (teaser_ctr): clicks, impressions and CTR per teaser for one year.
Report B (country_ctr_gap): each teaser's two countries with most clicks,
their CTRs and the signed percentage gap between them.

Event types count only when exactly 'click' or 'impression'; other types add
nothing but still form their group. Times parse strictly (see timeparse),
and a string-range test on the raw text reaches the Parquet scan so row
groups outside the year are skipped before any parsing. Counting is a
partial-then-final hash aggregate, so a hot teaser costs one partial row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstats.functions.ctr import percent_gap, report_ctr
from clickstats.operators.rows import keep_rows
from clickstats.functions.timeparse import (
    event_text_may_fall_in_year,
    in_utc_year,
    parse_event_time,
    utc_date,
    utc_year,
)

REPORT_YEAR = 2022
TOP_COUNTRIES = 2
MIN_COUNTRIES = 2
EVENT_COLUMNS = ["user_id", "teaser_id", "event_type", "event_time", "device_type", "country"]


def filter_year(events: DataFrame, year: int = REPORT_YEAR, columns: list[str] | None = None) -> DataFrame:
    """Event rows of one UTC calendar year, with the parsed time as event_ts.

    ``columns`` names the event columns to keep (default: all). The row
    selection below packs every kept column, so naming only the needed ones
    lets the scan skip the rest.
    """
    if columns is not None:
        events = events.select(*dict.fromkeys([*columns, "event_time"]))
    candidates = events.filter(event_text_may_fall_in_year(F.col("event_time"), year)).withColumn(
        "event_ts", parse_event_time(F.col("event_time"))
    )
    # The cheap text range reaches the scan; the parsed time is computed once
    # and tested above the projection that computes it.
    return keep_rows(candidates, in_utc_year(F.col("event_ts"), year))


def _clicks() -> Column:
    return F.count_if(F.col("event_type") == "click").alias("clicks")


def _impressions() -> Column:
    return F.count_if(F.col("event_type") == "impression").alias("impressions")


def event_counts(events: DataFrame) -> DataFrame:
    """Clicks, impressions, other events and all events per teaser, all years."""
    counted = events.groupBy("teaser_id").agg(_clicks(), _impressions(), F.count("*").alias("events"))
    return counted.select(
        "teaser_id",
        "clicks",
        "impressions",
        (F.col("events") - F.col("clicks") - F.col("impressions")).alias("other_events"),
        "events",
    )


def _with_ctr(counted: DataFrame) -> DataFrame:
    return counted.withColumn("ctr", report_ctr(F.col("clicks"), F.col("impressions")))


def grouped_ctr(events_in_year: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Clicks, impressions and 2-place CTR per group of already filtered events."""
    return _with_ctr(events_in_year.groupBy(*keys).agg(_clicks(), _impressions()))


def teaser_ctr(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Report A: clicks, impressions and CTR per teaser, ordered by teaser (null first)."""
    return grouped_ctr(filter_year(events, year, ["teaser_id", "event_type"]), ["teaser_id"]).orderBy(F.asc_nulls_first("teaser_id"))


def yearly_teaser_ctr(events: DataFrame) -> DataFrame:
    """Report A for every year at once, per teaser and UTC year."""
    # Unparseable times form a null year per teaser, dropped after counting,
    # so each time is parsed once.
    years = utc_year(parse_event_time(F.col("event_time"))).alias("year")
    return (
        grouped_ctr(events, ["teaser_id", years])
        .filter(F.col("year").isNotNull())
        .select("teaser_id", F.col("year").cast("int").alias("year"), "clicks", "impressions", "ctr")
    )


def teaser_device_ctr(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Clicks, impressions and CTR per teaser and exact device type for one year."""
    return grouped_ctr(filter_year(events, year, ["teaser_id", "device_type", "event_type"]), ["teaser_id", "device_type"])


def daily_teaser_ctr(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Clicks, impressions and CTR per teaser and UTC day for one year."""
    return grouped_ctr(
        filter_year(events, year, ["teaser_id", "event_type"]), ["teaser_id", utc_date(F.col("event_ts")).alias("day")]
    ).select("teaser_id", "day", "clicks", "impressions", "ctr")


def teaser_country_ctr(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Clicks, impressions and CTR per teaser and exact country text for one year."""
    return grouped_ctr(filter_year(events, year, ["teaser_id", "country", "event_type"]), ["teaser_id", "country"])


def _country_rank_window() -> Window:
    return Window.partitionBy("teaser_id").orderBy(
        F.desc("clicks"), F.asc_nulls_first("country")
    )


def rank_countries(stats: DataFrame) -> DataFrame:
    """Number each teaser's countries by clicks, highest first; ties by country, null first."""
    return stats.withColumn("rnk", F.row_number().over(_country_rank_window()).cast("int"))


def multi_country_teasers(stats: DataFrame, min_groups: int = MIN_COUNTRIES) -> DataFrame:
    """Teasers with at least ``min_groups`` country groups in the year."""
    return (
        stats.groupBy("teaser_id")
        .agg(F.count("*").alias("countries"))
        .filter(F.col("countries") >= min_groups)
    )


def top_countries(stats: DataFrame, k: int = TOP_COUNTRIES, min_groups: int = MIN_COUNTRIES) -> DataFrame:
    """The k highest-ranked countries of every non-null teaser with at least ``min_groups`` countries.

    The rank filter lets Spark cut each teaser to k rows before the window
    (WindowGroupLimit); the group count rides along in the same window
    partition, so there is no join back.
    """
    ranked = rank_countries(stats).filter(F.col("rnk") <= k)
    by_teaser = Window.partitionBy("teaser_id")
    # With rnk <= k rows only, "at least min_groups countries" is "has rank min_groups".
    if min_groups > k:
        raise ValueError("min_groups above k needs the full group count")
    return (
        ranked.filter(F.col("teaser_id").isNotNull())
        .withColumn("_deepest", F.max("rnk").over(by_teaser))
        .filter(F.col("_deepest") >= min_groups)
        .drop("_deepest")
    )


def pivot_top_countries(top: DataFrame) -> DataFrame:
    """Turn ranks 1 and 2 into columns, one row per teaser."""
    return top.groupBy("teaser_id").agg(
        F.max_by("country", F.when(F.col("rnk") == 1, 1)).alias("top_country_1"),
        F.max_by("ctr", F.when(F.col("rnk") == 1, 1)).alias("ctr_country_1"),
        F.max_by("country", F.when(F.col("rnk") == 2, 1)).alias("top_country_2"),
        F.max_by("ctr", F.when(F.col("rnk") == 2, 1)).alias("ctr_country_2"),
    )


def country_ctr_gap(events: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Report B: top two countries by clicks per teaser, their CTRs and the percentage gap."""
    pivot = pivot_top_countries(top_countries(teaser_country_ctr(events, year)))
    return pivot.select(
        "teaser_id",
        "top_country_1",
        "ctr_country_1",
        "top_country_2",
        "ctr_country_2",
        percent_gap(F.col("ctr_country_1"), F.col("ctr_country_2")).alias("ctr_diff"),
    ).orderBy(F.asc_nulls_first("teaser_id"))


def approx_unique_users_per_teaser(events: DataFrame, year: int = REPORT_YEAR, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and impressions next to approximate reach (distinct readers with an impression).

    HyperLogLog++ sketches merge map-side, so reach of a hot teaser never
    collects its readers in one place.
    """
    in_year = filter_year(events, year, ["teaser_id", "event_type", "user_id"]).filter(F.col("teaser_id").isNotNull())
    return in_year.groupBy("teaser_id").agg(
        _clicks(),
        _impressions(),
        F.approx_count_distinct(F.when(F.col("event_type") == "impression", F.col("user_id")), rsd)
        .cast("double")
        .alias("reach"),
    )


def user_event_defects(events: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows per kind of defect that silently changes the reports, with their share.

    Rows are grouped on all columns first; every defect depends only on the
    row's values, so the defect counts are sums over those groups, in one
    shuffle. ``parts`` is the number of parts to group in (default: Spark's).
    Few rows repeat, so with it they are dealt out before they are grouped, and
    no task holds more than one part.
    """
    if parts is not None:
        events = events.repartition(parts, *EVENT_COLUMNS)
    groups = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("n"))
    parsed = parse_event_time(F.col("event_time"))
    defects = {
        "null_user_id": F.col("user_id").isNull(),
        "null_teaser_id": F.col("teaser_id").isNull(),
        "bad_time": parsed.isNull(),
        "other_type": ~F.coalesce(F.col("event_type").isin("click", "impression"), F.lit(False)),
        "null_country": F.col("country").isNull(),
        "odd_country": F.col("country").isNotNull() & ~F.col("country").rlike(r"^[A-Z]{2}\z"),
    }
    sums = [F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name) for name, cond in defects.items()]
    totals = groups.agg(
        F.sum("n").alias("total"),
        F.sum(F.col("n") - 1).alias("repeated_row"),
        *sums,
    )
    names = list(defects) + ["repeated_row"]
    stacked = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return totals.selectExpr("total", f"stack({len(names)}, {stacked}) AS (defect, rows)").select(
        "defect",
        "rows",
        F.when(F.col("total") > 0, F.col("rows") / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
    )
