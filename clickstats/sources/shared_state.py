"""State tables that several runs can write at the same time.

A run does not rewrite the tables. It adds what it changed, one row per key
with its place in the order of writes, and readers take the last write of each
key. That does not depend on who commits first, and adding the same deliveries
twice changes nothing, so runs need not wait for each other or be repeated.

Changes are split into buckets by test id. Once a bucket has gathered many of
them, ``compact`` replaces them by one; files of other buckets stay as they
are. Every attempt to write has folders of its own, and one small file in
``commits`` makes its changes to both tables visible together::

    results/<attempt>/bucket=<n>/     changes to the result table
    snapshots/<attempt>/bucket=<n>/   changes to the snapshot table
    commits/attempt=<attempt>/        the buckets written, and what they replace
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats import schemas
from clickstats.operators import state

BUCKETS = 16
COMMIT = "run string, name string, bucket int, replaces array<string>"

# How changes of each table are reduced to one row per key, and turned into the table's rows.
TABLES = {
    "results": (state.last_result_writes, state.results_of),
    "snapshots": (state.last_snapshot_writes, state.snapshots_of),
}


def _commits(spark: SparkSession, location: str) -> DataFrame:
    schema = f"{COMMIT}, attempt string"
    try:
        return spark.read.schema(schema).parquet(f"{location}/commits")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_committed(spark: SparkSession, location: str, run: str) -> bool:
    return not _commits(spark, location).filter(F.col("run") == run).isEmpty()


def _current(spark: SparkSession, location: str) -> dict[tuple[str, int], list[str]]:
    """The attempts that count, by table and bucket: a few for each bucket."""
    commits = _commits(spark, location).filter("bucket is not null")
    replaced = commits.select("name", "bucket", F.explode("replaces").alias("attempt"))
    found = defaultdict(list)
    for row in commits.join(replaced, ["name", "bucket", "attempt"], "left_anti").collect():
        found[row["name"], row["bucket"]].append(row["attempt"])
    return found


def _changes(spark: SparkSession, location: str, name: str, current: dict[tuple[str, int], list[str]]) -> DataFrame | None:
    paths = [f"{location}/{name}/{a}/bucket={b}" for (n, b), attempts in current.items() if n == name for a in attempts]
    return spark.read.parquet(*paths) if paths else None


def _commit(
    spark: SparkSession, location: str, run: str, changes: dict[str, DataFrame], replaces: dict[tuple[str, int], list[str]]
) -> None:
    attempt = uuid.uuid4().hex
    # A run without changes still counts as committed.
    rows = [(run, None, None, None)]
    for name, writes in changes.items():
        path = f"{location}/{name}/{attempt}"
        last = TABLES[name][0](writes).withColumn("bucket", F.pmod(F.hash("test_id"), F.lit(BUCKETS)))
        last.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        written = spark.read.schema("test_id string, bucket int").parquet(path).select("bucket").distinct().collect()
        rows += [(run, name, row["bucket"], replaces.get((name, row["bucket"]), [])) for row in written]
    # One file, so that it is there as a whole or not at all.
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.parquet(f"{location}/commits/attempt={attempt}")


def seed(spark: SparkSession, location: str, results: DataFrame, snapshots: DataFrame) -> None:
    """Start from stored tables, whose rows come before every delivery. Seeding again changes nothing."""
    if not is_committed(spark, location, "stored"):
        writes = {"results": state.stored_result_writes(results), "snapshots": state.stored_snapshot_writes(snapshots)}
        _commit(spark, location, "stored", writes, {})


def commit(spark: SparkSession, location: str, run: str, decided: DataFrame) -> None:
    """Add what the accepted records in ``decided`` change in both tables, unless ``run`` did so already.

    ``decided`` is read once for each table, so it should be stored.
    """
    if not is_committed(spark, location, run):
        results = state.new_result_writes(state.result_rows(decided))
        snapshots = state.new_snapshot_writes(state.snapshot_rows(decided))
        _commit(spark, location, run, {"results": results, "snapshots": snapshots}, {})


def read_state(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """The result and the snapshot table as of the same commits."""
    current = _current(spark, location)
    tables = []
    for (name, (reduce, rows_of)), schema in zip(TABLES.items(), (schemas.RESULTS, schemas.SNAPSHOTS)):
        changes = _changes(spark, location, name, current)
        tables.append(spark.createDataFrame([], schema) if changes is None else rows_of(reduce(changes)))
    return tables[0], tables[1]


def compact(spark: SparkSession, location: str, most: int = 16) -> None:
    """Put the changes of every bucket that has more than ``most`` of them into one.

    Runs may commit meanwhile: what they add is not replaced. Two compactions
    at the same time cost space, but do not change what readers see.
    """
    crowded = {key: attempts for key, attempts in _current(spark, location).items() if len(attempts) > most}
    if crowded:
        changes = {name: _changes(spark, location, name, crowded) for name in TABLES}
        _commit(spark, location, "compaction", {n: c for n, c in changes.items() if c is not None}, crowded)
