"""Streaming evaluation of deliveries.

Each micro-batch goes through ``foreachBatch``: its records are evaluated and
written once to an append-only log under the epoch's id, then the record and
delivery statuses and the quarantine are written, and last the changes to both
state tables are committed together. Statuses are thus on storage before the
state change they report. A micro-batch writes as much state as it changes,
and every few epochs the changes gathered so far are put together.

Exactly once: every output of an epoch is written with overwrite under the
epoch's own folder, and an epoch whose changes are committed does not commit
again, so a micro-batch replayed after a failure has no second effect. The
last arrival wins by arrival_seq and record position, so any split into
micro-batches gives the same final tables. There is no watermark: late
messages apply like any other.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickstats import schemas
from clickstats.operators import outcomes
from clickstats.operators.experiments import WINNER_THRESHOLD
from clickstats.plans import jobs
from clickstats.sources import shared_state
from clickstats.streaming import epochs

# Epochs between two times of putting state changes together.
EPOCHS_TO_COMPACT = 16


def deliveries_stream(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = 1,
    pattern: str = "*.parquet",
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files of deliveries landing in ``folder``, as a stream with the declared schema.

    ``pattern`` selects the file names to read; ``files_per_trigger`` bounds
    the size of a micro-batch (None: all files there are). ``bytes_per_trigger``
    bounds it by size instead, so that many small files share a micro-batch.
    """
    reader = spark.readStream.schema(schemas.DELIVERIES).option("pathGlobFilter", pattern)
    return epochs.bounded(reader, files_per_trigger, bytes_per_trigger).parquet(folder)


def seed_state(spark: SparkSession, location: str, prior_results: DataFrame, prior_snapshots: DataFrame) -> None:
    """Start from stored tables, unless the stream did so before."""
    shared_state.seed(spark, location, prior_results, prior_snapshots)


def read_state(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The result and the snapshot table after the latest finished micro-batch."""
    return shared_state.read_state(spark, location)


def apply_micro_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch_id: int,
    location: str,
    threshold: float = WINNER_THRESHOLD,
    keep_state: bool = True,
) -> None:
    """All effects of one micro-batch of deliveries, idempotent per epoch."""
    tag = f"epoch={epoch_id}"
    log_path = f"{location}/log/{tag}"
    jobs.evaluate_records(batch, threshold).write.mode("overwrite").parquet(log_path)
    log = spark.read.parquet(log_path)
    statuses = outcomes.record_status(log)
    statuses.write.mode("overwrite").parquet(f"{location}/record_status/{tag}")
    outcomes.batch_status(batch.select("batch_id"), statuses).write.mode("overwrite").parquet(
        f"{location}/batch_status/{tag}"
    )
    jobs.rejected_from_log(log).write.mode("overwrite").parquet(f"{location}/rejected/{tag}")
    if keep_state:
        shared_state.commit(spark, location, tag, jobs.accepted_from_log(log))
        if epoch_id % EPOCHS_TO_COMPACT == EPOCHS_TO_COMPACT - 1:
            shared_state.compact(spark, location, most=EPOCHS_TO_COMPACT // 2)


def start_delivery_stream(
    spark: SparkSession,
    stream: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    threshold: float = WINNER_THRESHOLD,
    keep_state: bool = True,
) -> StreamingQuery:
    """Start the evaluation stream; stored tables it should start from must be seeded first.

    Without ``keep_state`` it writes statuses and rejected records only.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch_id: apply_micro_batch(spark, batch, epoch_id, location, threshold, keep_state)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_outputs(spark: SparkSession, location: str, name: str, schema: str) -> DataFrame:
    """All epochs' rows of one per-record output (record_status, batch_status, rejected, log)."""
    columns = [field.split()[0] for field in schema.split(", ")]
    try:
        return spark.read.parquet(f"{location}/{name}").select(*columns)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
