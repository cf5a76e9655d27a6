"""Tables that a stream writes as one folder per micro-batch, and keyed state among them.

Every output of a micro-batch goes to its epoch's own folder and is overwritten
if the micro-batch runs again. An epoch is marked as done once all of its
outputs are stored, and readers see done epochs only.

Keyed state is kept as changes: each epoch stores the keys it touched, and
every ``merge_every`` epochs one folder holds all keys. Writing thus costs as
much as the micro-batch changes, not as much as there are keys, and reading
opens a bounded number of folders. A micro-batch reads state of earlier epochs
only, so running it again gives the same rows.

Epochs are numbered by the stream's checkpoint, so both belong together: the
checkpoint lies in ``_checkpoint`` below the same location.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery


# Every micro-batch has costs that do not depend on its size, so a backlog of small files is taken in few of them.
BYTES_PER_TRIGGER = 1 << 30


def bounded(reader: DataStreamReader, files: int | None, size: int | None) -> DataStreamReader:
    """A reader of files whose micro-batches hold up to ``size`` bytes or, without that, up to ``files`` files."""
    if size is not None:
        return reader.option("maxBytesPerTrigger", size)
    return reader if files is None else reader.option("maxFilesPerTrigger", files)


def epoch_path(location: str, name: str, epoch: int) -> str:
    return f"{location}/{name}/epoch={epoch}"


def write_epoch(rows: DataFrame, location: str, name: str, epoch: int) -> DataFrame:
    """Store ``rows`` as the epoch's part of ``name`` and return them as stored."""
    path = epoch_path(location, name, epoch)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def mark_done(spark: SparkSession, location: str, epoch: int) -> None:
    write_epoch(spark.range(1).coalesce(1), location, "done", epoch)


def last_done(spark: SparkSession, location: str) -> int | None:
    """The latest epoch whose outputs are all stored, or None before the first."""
    try:
        done = spark.read.schema("id bigint, epoch int").parquet(f"{location}/done")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return done.agg(F.max("epoch")).first()[0]


def read_epochs(spark: SparkSession, location: str, name: str, schema: str) -> DataFrame:
    """All rows of ``name`` from done epochs."""
    last = last_done(spark, location)
    if last is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, epoch int").parquet(f"{location}/{name}")
    return rows.filter(F.col("epoch") <= last).drop("epoch")


@dataclass(frozen=True)
class KeyedState:
    """Rows by key that micro-batches change. ``merge`` reduces rows to one per key, in any order of merging."""

    location: str
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = 16

    def before(self, spark: SparkSession, epoch: int) -> DataFrame:
        """State rows of earlier epochs: a key has one for each epoch that changed it since the last merge."""
        if epoch == 0:
            return spark.createDataFrame([], self.schema)
        merged = (epoch - 1) // self.merge_every * self.merge_every
        paths = [epoch_path(self.location, self.name, n) for n in range(merged, epoch)]
        return spark.read.schema(self.schema).parquet(*paths)

    def change(self, epoch: int, changes: DataFrame) -> None:
        """Store an epoch's changes, together with all earlier state where it is this epoch's turn."""
        if epoch % self.merge_every == 0:
            changes = self.before(changes.sparkSession, epoch).unionByName(changes)
        write_epoch(self.merge(changes), self.location, self.name, epoch)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key as of the last done epoch."""
        last = last_done(spark, self.location)
        return self.merge(self.before(spark, 0 if last is None else last + 1))


def start(
    stream: DataFrame, location: str, apply: Callable[[DataFrame, int], None], processing_time: str | None = None
) -> StreamingQuery:
    """Run ``apply`` on every micro-batch, once per epoch as far as outputs go.

    Without ``processing_time`` the stream ends when it has taken what is there.
    """

    def whole(batch: DataFrame, epoch: int) -> None:
        apply(batch, epoch)
        mark_done(stream.sparkSession, location, epoch)

    writer = stream.writeStream.option("checkpointLocation", f"{location}/_checkpoint").foreachBatch(whole)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
