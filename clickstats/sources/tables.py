"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """``<folder>/<name>.parquet``, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than the cluster has.

    Validation is CPU-heavy per row while the raw input is small on disk, so
    a single large file would otherwise be parsed by one task. Inputs that
    already arrive in enough splits (many files, many row groups) are left
    as they are, with no shuffle.

    ``keys`` names the columns to hash (default: all). Naming only columns
    every query reads keeps the others prunable from the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Hashing the row's own values places it the same way on every retry,
    # without the local sort a round-robin split needs for that.
    return df.repartition(cores, *[F.col(f"`{c}`") for c in (keys or df.columns)])


# An event takes some 8 bytes in a file but over 100 in memory, so a split is too much for one task to group.
PARTS_PER_SPLIT = 4


def parts_to_group(scan: DataFrame) -> int:
    """In how many parts to group a table's rows, so that the table grows in parts and not in rows per part."""
    return PARTS_PER_SPLIT * scan.rdd.getNumPartitions()


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    # arrival_seq tells deliveries apart, so a hot batch still spreads.
    return spread(read_table(spark, folder, "deliveries", schemas.DELIVERIES), ["batch_id", "arrival_seq"])


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ab_test_results", schemas.RESULTS)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ab_test_variant_snapshots", schemas.SNAPSHOTS)


def read_user_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_events", schemas.USER_EVENTS)


def read_user_events_spread(spark: SparkSession, folder: str) -> DataFrame:
    # Every report reads these three; a hot teaser still spreads by its times.
    return spread(read_user_events(spark, folder), ["teaser_id", "event_time", "event_type"])


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines", schemas.EXPORT_LINES)
