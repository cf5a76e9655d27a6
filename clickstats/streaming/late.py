"""A streaming alarm for messages that overwrite a newer message of their test.

Deliveries must come in arrival order; within a micro-batch, order does not
matter. The stream keeps the newest message time of every test, for good: a
message is judged however late it is. Each micro-batch looks up only the tests
it brings, and within it the messages of one test are scanned in chunks, so a
test with very many messages is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstats.operators import history, validation
from clickstats.streaming import epochs

LATE = (
    "batch_id string, record_pos int, arrival_seq bigint, test_id string, "
    "msg_timestamp timestamp, newest_before timestamp, lag_seconds bigint"
)


def _newest_times(location: str) -> epochs.KeyedState:
    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("test_id").agg(F.max("newest").alias("newest"))

    return epochs.KeyedState(location, "newest", "test_id string, newest timestamp", newest)


def start_late_message_stream(
    spark: SparkSession, deliveries: DataFrame, location: str, prior_results: DataFrame, processing_time: str | None = None
) -> StreamingQuery:
    """Flag late messages of a stream of deliveries, starting from the results stored before it.

    ``prior_results`` counts with the stream's first micro-batch only. A restart
    with the same ``location`` goes on where the stream stopped.
    """
    state = _newest_times(location)

    def apply(batch: DataFrame, epoch: int) -> None:
        accepted = validation.accepted_records(batch).select(
            "batch_id", "record_pos", "arrival_seq", "test_id", "msg_timestamp", F.lit(None).cast("bigint").alias("winner_variant")
        )
        # Stored first, as both the late rows and the new state come from them.
        accepted = epochs.write_epoch(accepted, location, "accepted", epoch)
        known = state.before(spark, epoch)
        if epoch == 0:
            known = prior_results.select("test_id", F.col("evaluated_at").alias("newest")).filter("newest is not null")
        earlier = known.join(accepted.select("test_id").distinct(), "test_id", "left_semi").select(
            "test_id",
            F.col("newest").alias("evaluated_at"),
            F.lit(-1).cast("bigint").alias("arrival_seq"),
            F.lit(None).cast("bigint").alias("winner_variant"),
        )
        # A test changed by several epochs has several rows; the scan needs one.
        earlier = earlier.groupBy("test_id", "arrival_seq", "winner_variant").agg(F.max("evaluated_at").alias("evaluated_at"))
        epochs.write_epoch(history.late_messages(earlier, accepted), location, "late", epoch)
        changes = accepted.select("test_id", F.col("msg_timestamp").alias("newest")).filter("newest is not null")
        state.change(epoch, changes.unionByName(known) if epoch == 0 else changes)

    return epochs.start(deliveries, location, apply, processing_time)


def read_late_messages(spark: SparkSession, location: str) -> DataFrame:
    """All late messages found so far."""
    return epochs.read_epochs(spark, location, "late", LATE)
