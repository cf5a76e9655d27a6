"""Evaluation of a message topic whose values are plain message bodies.

Topic rows have the columns that Spark's message sources give: key, value,
timestamp and offset. Offsets order the messages of a test; in a topic with
several partitions, a test's messages must therefore share one, as they do when
the test is the key. The key itself is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstats.operators.experiments import WINNER_THRESHOLD, with_winner
from clickstats.operators.rows import keep_rows
from clickstats.operators.validation import assess_bodies
from clickstats.streaming import epochs

TOPIC = "key string, value string, timestamp timestamp, offset bigint"
REJECTED = "offset bigint, timestamp timestamp, error string, value string"
RESULTS = [
    "test_id string", "test_name string", "evaluated_at timestamp", "winner_variant bigint", "created_at timestamp", "updated_at timestamp",
]


def evaluate_topic(messages: DataFrame, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """Every topic row with its verdict and winner. A null value is rejected like a body that is JSON null."""
    bodies = messages.select(
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("body"),
        F.when(F.col("value").isNull(), "wrong_type").alias("extract_error"),
    )
    return with_winner(assess_bodies(bodies, ["offset", "timestamp"]), threshold).select(
        "offset",
        "timestamp",
        F.col("body").alias("value"),
        "accepted",
        "error",
        "test_id",
        F.coalesce("content_id", F.lit("")).alias("test_name"),
        F.col("msg_timestamp").alias("evaluated_at"),
        "winner_variant",
    )


def _latest_results(location: str) -> epochs.KeyedState:
    """Results by test with the offsets of the first and the last message they come from."""
    written = ["last_offset", "test_name", "evaluated_at", "winner_variant", "updated_at"]

    def latest(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("test_id").agg(
            F.max_by(F.struct(*written), "last_offset").alias("last"), F.min(F.struct("first_offset", "created_at")).alias("first")
        )
        return merged.select("test_id", "last.*", "first.*")

    schema = ", ".join([*RESULTS, "first_offset bigint", "last_offset bigint"])
    return epochs.KeyedState(location, "results", schema, latest)


def start_topic_stream(
    spark: SparkSession, messages: DataFrame, location: str, processing_time: str | None = None, threshold: float = WINNER_THRESHOLD
) -> StreamingQuery:
    """Keep the latest result of every test and write each rejected message once with its error."""
    state = _latest_results(location)

    def apply(batch: DataFrame, epoch: int) -> None:
        log = epochs.write_epoch(evaluate_topic(batch, threshold), location, "log", epoch)
        rejected = log.filter(~F.col("accepted")).select("offset", "timestamp", "error", "value")
        epochs.write_epoch(rejected, location, "rejected", epoch)
        changes = log.filter("accepted").select(
            "test_id",
            "test_name",
            "evaluated_at",
            "winner_variant",
            F.col("timestamp").alias("created_at"),
            F.col("timestamp").alias("updated_at"),
            F.col("offset").alias("first_offset"),
            F.col("offset").alias("last_offset"),
        )
        state.change(epoch, changes)

    return epochs.start(messages, location, apply, processing_time)


def read_topic_results(spark: SparkSession, location: str) -> DataFrame:
    """The latest result of every test, with the times of its first and latest message."""
    return _latest_results(location).current(spark).select(*[column.split()[0] for column in RESULTS])


def read_rejected(spark: SparkSession, location: str) -> DataFrame:
    return epochs.read_epochs(spark, location, "rejected", REJECTED)
