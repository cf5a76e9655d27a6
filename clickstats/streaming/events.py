"""Streaming teaser reports: Report A and Report B kept current as events arrive.

Counting is a stateful streaming aggregation (the state store keeps one row
per group and the checkpoint its offsets), so a restart resumes without
counting any row twice. No watermark: rows arriving long after their event
time still count. Each micro-batch publishes the full current report as a new
committed version, through ``foreachBatch`` in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstats import schemas
from clickstats.functions.ctr import report_ctr
from clickstats.operators import reports
from clickstats.sources import state_store
from clickstats.streaming import epochs


def events_stream(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int = 1,
    pattern: str = "*.parquet",
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of events landing in ``folder``, as a stream with the declared schema.

    ``bytes_per_trigger`` bounds a micro-batch by size instead of by files.
    """
    reader = spark.readStream.schema(schemas.USER_EVENTS).option("pathGlobFilter", pattern)
    return epochs.bounded(reader, files_per_trigger, bytes_per_trigger).parquet(folder)


def _counts(stream: DataFrame, keys: list[str], year: int) -> DataFrame:
    return (
        reports.filter_year(stream, year, [*keys, "event_type"])
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("event_type") == "click").alias("clicks"),
            F.count_if(F.col("event_type") == "impression").alias("impressions"),
        )
    )


def _publish(spark: SparkSession, location: str, report: DataFrame, epoch_id: int) -> None:
    state_store.save_tables(spark, location, {"report": report}, tag=f"epoch={epoch_id}")


def _start(spark, counts: DataFrame, location: str, checkpoint: str, shape, available_now: bool) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: _publish(spark, location, shape(batch), epoch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_teaser_ctr_stream(
    spark: SparkSession, stream: DataFrame, location: str, checkpoint: str, year: int = reports.REPORT_YEAR,
    available_now: bool = True,
) -> StreamingQuery:
    """Report A kept current: clicks, impressions and CTR per teaser."""

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            "teaser_id", "clicks", "impressions", report_ctr(F.col("clicks"), F.col("impressions")).alias("ctr")
        )

    return _start(spark, _counts(stream, ["teaser_id"], year), location, checkpoint, shape, available_now)


def start_country_gap_stream(
    spark: SparkSession, stream: DataFrame, location: str, checkpoint: str, year: int = reports.REPORT_YEAR,
    available_now: bool = True,
) -> StreamingQuery:
    """Report B kept current; ranking runs on each batch's complete per-country counts."""

    def shape(batch: DataFrame) -> DataFrame:
        stats = batch.withColumn("ctr", report_ctr(F.col("clicks"), F.col("impressions")))
        pivot = reports.pivot_top_countries(reports.top_countries(stats))
        return pivot.select(
            "teaser_id",
            "top_country_1",
            "ctr_country_1",
            "top_country_2",
            "ctr_country_2",
            reports.percent_gap(F.col("ctr_country_1"), F.col("ctr_country_2")).alias("ctr_diff"),
        )

    return _start(spark, _counts(stream, ["teaser_id", "country"], year), location, checkpoint, shape, available_now)


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return state_store.read_table(spark, location, "report")
