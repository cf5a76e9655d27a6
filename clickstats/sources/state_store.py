"""Versioned storage of the two state tables, published together or not at all.

Plain Parquet has no transactions, MERGE or primary keys, so each save writes
both tables in full under a new version number and only then appends that
number to a small commit log. Readers take the newest committed version, so
they see the previous pair or the new pair, never a mix; a save that fails
before its commit leaves the previous version current and readable.

Every save has folders of its own. If two of them commit the same version, the
earlier commit counts and the later save raises ``CompetingCommit``, so that
its caller can merge again. Runs that are meant to overlap should write to
``shared_state`` instead, where none has to wait or repeat its work.

Layout under a location::

    results/<save>/          result table of one save
    snapshots/<save>/        snapshot table of the same save
    _commits/save=<save>/    its version, time, row counts and tag

Everything goes through Spark's readers and writers, so the location may be
any file system the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats import schemas

COMMITS_SCHEMA = "version bigint, committed_at timestamp, results_rows bigint, snapshot_rows bigint, tag string"


class CompetingCommit(RuntimeError):
    """Another writer committed the same version first."""


def _path(location: str, part: str, save: str | None = None) -> str:
    base = f"{location.rstrip('/')}/{part}"
    return base if save is None else f"{base}/{save}"


def commits(spark: SparkSession, location: str) -> DataFrame | None:
    """The commit log, or None when nothing was ever committed here."""
    try:
        return spark.read.schema(f"{COMMITS_SCHEMA}, save string").parquet(_path(location, "_commits"))
    except AnalysisException as problem:
        # Any other error must not pass for an empty log: the next save would start at version 0 again.
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, location: str) -> int | None:
    log = commits(spark, location)
    if log is None:
        return None
    latest = log.agg(F.max("version")).first()[0]
    return None if latest is None else int(latest)


def _save_of(spark: SparkSession, location: str, version: int | None) -> str:
    """The save that a version (default: the newest) is read from."""
    log = commits(spark, location)
    if log is not None:
        wanted = log if version is None else log.filter(F.col("version") == version)
        first = wanted.orderBy(F.desc("version"), "committed_at", "save").first()
        if first is not None:
            return first["save"]
    raise FileNotFoundError(f"no committed state at {location}")


def read_state(
    spark: SparkSession, location: str, version: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The result and snapshot tables of one committed version (default: the newest)."""
    save = _save_of(spark, location, version)
    results = spark.read.schema(schemas.RESULTS).parquet(_path(location, "results", save))
    snapshots = spark.read.schema(schemas.SNAPSHOTS).parquet(_path(location, "snapshots", save))
    return results, snapshots


def save_tables(spark: SparkSession, location: str, tables: dict[str, DataFrame], tag: str = "") -> int:
    """Write every table as part ``name`` of one new version and commit it; returns the version."""
    previous = current_version(spark, location)
    version = 0 if previous is None else previous + 1
    save = uuid.uuid4().hex
    counts = {}
    for name, table in tables.items():
        path = _path(location, name, save)
        table.write.parquet(path)
        # Row counts come from the files just written, so the commit vouches for them.
        counts[name] = spark.read.parquet(path).count()
    commit = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc), counts.get("results"), counts.get("snapshots"), tag)],
        COMMITS_SCHEMA,
    )
    commit.coalesce(1).write.parquet(_path(location, "_commits", f"save={save}"))
    if _save_of(spark, location, version) != save:
        raise CompetingCommit(f"version {version} at {location} was committed by another writer; read it and merge again")
    return version


def read_table(spark: SparkSession, location: str, name: str, version: int | None = None) -> DataFrame:
    """Part ``name`` of one committed version (default: the newest)."""
    return spark.read.parquet(_path(location, name, _save_of(spark, location, version)))


def committed_tags(spark: SparkSession, location: str) -> DataFrame | None:
    log = commits(spark, location)
    return None if log is None else log.select("tag")


def save_state(
    spark: SparkSession, location: str, results: DataFrame, snapshots: DataFrame, tag: str = ""
) -> int:
    """Write both state tables as one new version and commit it; returns the version number.

    Rows are sorted within files by key so Parquet statistics let readers
    skip row groups when they look up tests.
    """
    return save_tables(
        spark,
        location,
        {
            "results": results.select(*schemas.RESULT_COLUMNS).sortWithinPartitions("test_id"),
            "snapshots": snapshots.select(*schemas.SNAPSHOT_COLUMNS).sortWithinPartitions("test_id", "variant_id"),
        },
        tag,
    )


def ensure_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create both tables empty when no state exists; return the stored result table.

    Idempotent: when a committed version exists nothing is written.
    """
    if current_version(spark, location) is None:
        empty_results = spark.createDataFrame([], schemas.RESULTS)
        empty_snapshots = spark.createDataFrame([], schemas.SNAPSHOTS)
        save_state(spark, location, empty_results, empty_snapshots, tag="created")
    return read_state(spark, location)[0]
