"""Batch jobs over deliveries and prior state.

The central job, ``evaluate_deliveries``, writes every evaluated record once
to an append-only log and derives all of its outputs from that log: the
statuses, the quarantine and the merged state. Reading the log back cuts the
lineage, so a lost executor recomputes from stored files, not from the raw
envelopes, and the JSON is parsed once per record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstats.functions.jsonvalues import parse_strict_json
from clickstats.operators import outcomes, state
from clickstats.operators.experiments import WINNER_THRESHOLD, with_winner
from clickstats.operators.rows import keep_rows
from clickstats.operators.validation import assess_records
from clickstats.sources import exports, shared_state, state_store

# Columns of the evaluated-record log: enough for every downstream output.
LOG_COLUMNS = [
    "batch_id",
    "record_pos",
    "arrival_seq",
    "received_at",
    "accepted",
    "error",
    "test_id",
    "test_id_text",
    "content_id",
    "variants",
    "msg_timestamp",
    "raw_payload",
    "body",
    "winner_variant",
]


def evaluate_records(
    deliveries: DataFrame, threshold: float = WINNER_THRESHOLD, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every record with its verdict and, if accepted, its winner: the log's rows.

    ``keep`` names further delivery columns to carry into the log.
    """
    return with_winner(assess_records(deliveries, keep), threshold).select(*LOG_COLUMNS, *keep)


def accepted_from_log(log: DataFrame) -> DataFrame:
    """Accepted rows of a log, whether stored or still being computed (see keep_rows)."""
    return keep_rows(log, F.col("accepted"))


def rejected_from_log(log: DataFrame) -> DataFrame:
    return keep_rows(log, ~F.col("accepted")).select(
        "batch_id", "record_pos", "arrival_seq", "error", F.col("test_id_text").alias("test_id"), "body"
    )


def merge_state(
    prior_results: DataFrame, prior_snapshots: DataFrame, decided: DataFrame, prior_first: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Both state tables after applying the accepted records in ``decided``.

    Micro-batches pass ``prior_first=False`` so stored rows keep their place
    in arrival order (see state.write_order).
    """
    return (
        state.upsert_results(prior_results, state.result_rows(decided), prior_first),
        state.upsert_snapshots(prior_snapshots, state.snapshot_rows(decided), prior_first),
    )


@dataclass(frozen=True)
class RunOutputs:
    """Where one evaluation run left its outputs."""

    location: str
    version: int
    tag: str

    def part(self, name: str) -> str:
        return f"{self.location}/{name}/run={self.tag}"


def write_log(log: DataFrame, path: str) -> None:
    log.write.mode("overwrite").parquet(path)


def evaluate_deliveries(
    spark: SparkSession,
    deliveries: DataFrame,
    location: str,
    prior_results: DataFrame | None = None,
    prior_snapshots: DataFrame | None = None,
    tag: str = "0",
    threshold: float = WINNER_THRESHOLD,
) -> RunOutputs:
    """Validate and decide every record, merge into both state tables and write all statuses.

    The prior state is the newest committed version at ``location`` unless
    given. Writes, under ``location``: the record log, record and batch
    statuses and the quarantine for run ``tag``, then both state tables as one
    new version. Rerunning a tag overwrites its own outputs, so a retried run
    leaves one copy of each.
    """
    stored = prior_results is None or prior_snapshots is None
    if stored:
        state_store.ensure_tables(spark, location)
        prior_results, prior_snapshots = state_store.read_state(spark, location)
    log = write_outcomes(spark, deliveries, RunOutputs(location, -1, tag), threshold)

    # Stored state may hold later deliveries than these; it then stays as it is.
    results, snapshots = merge_state(prior_results, prior_snapshots, accepted_from_log(log), prior_first=not stored)
    version = state_store.save_state(spark, location, results, snapshots, tag=tag)
    return RunOutputs(location, version, tag)


def write_outcomes(
    spark: SparkSession, deliveries: DataFrame, outputs: RunOutputs, threshold: float = WINNER_THRESHOLD
) -> DataFrame:
    """Write a run's record log, statuses and quarantine; returns the log as stored."""
    write_log(evaluate_records(deliveries, threshold), outputs.part("log"))
    log = spark.read.parquet(outputs.part("log"))

    statuses = outcomes.record_status(log)
    statuses.write.mode("overwrite").parquet(outputs.part("record_status"))
    outcomes.batch_status(deliveries.select("batch_id"), statuses).write.mode("overwrite").parquet(
        outputs.part("batch_status")
    )
    rejected_from_log(log).write.mode("overwrite").parquet(outputs.part("rejected"))
    return log


def evaluate_share(
    spark: SparkSession, deliveries: DataFrame, location: str, run: str, threshold: float = WINNER_THRESHOLD
) -> None:
    """One of several runs that evaluate deliveries into the same state, at the same time and in any order.

    Deliveries may come in several runs. A run that was committed before is
    not done again.
    """
    if not shared_state.is_committed(spark, location, run):
        log = write_outcomes(spark, deliveries, RunOutputs(location, -1, run), threshold)
        shared_state.commit(spark, location, run, accepted_from_log(log))


def evaluate_envelope_files(
    spark: SparkSession, folder: str, location: str, threshold: float = WINNER_THRESHOLD
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide all records of archived deliveries: files that hold one JSON envelope each.

    Writes and returns the decided records by file and position, the latest
    result per test (by file name, then position), and the files that gave no
    records because they cannot be read as an envelope.
    """
    # The name is a part of a URI; a plus sign in it stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = spark.read.text(folder, wholetext=True).select(
        name.alias("batch_id"),
        F.lit(0).cast("bigint").alias("arrival_seq"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("envelope"),
    )
    write_log(evaluate_records(files, threshold), f"{location}/log")
    log = spark.read.parquet(f"{location}/log").withColumnRenamed("batch_id", "file_name")

    values = ["test_name", "evaluated_at", "winner_variant", "raw_payload"]
    rows = state.result_rows(accepted_from_log(log).withColumnRenamed("file_name", "batch_id"))
    latest = rows.groupBy("test_id").agg(F.max_by(F.struct(*values), F.struct("batch_id", "record_pos")).alias("last"))
    latest.select("test_id", "last.*").write.parquet(f"{location}/results")

    # Few files have no records, so only those are parsed again.
    silent = files.join(log.select(F.col("file_name").alias("batch_id")).distinct(), "batch_id", "left_anti")
    unreadable = silent.filter(parse_strict_json(F.col("envelope")).isNull())
    unreadable.select(F.col("batch_id").alias("file_name"), F.octet_length("envelope").alias("bytes")).write.parquet(
        f"{location}/unreadable"
    )
    decided = log.select("file_name", "record_pos", "accepted", "test_id", "error", "winner_variant")
    return decided, spark.read.parquet(f"{location}/results"), spark.read.parquet(f"{location}/unreadable")


def csv_report(export_lines: DataFrame, location: str, report: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """A report over CSV exports, and how many rows and files it was loaded from, both as stored.

    Reports have one row per teaser and come ordered by teaser.
    """
    spark = export_lines.sparkSession
    report(exports.load_user_events(export_lines)).write.parquet(f"{location}/report")
    exports.ingest_row_count(export_lines).write.parquet(f"{location}/loaded")
    stored = spark.read.parquet(f"{location}/report").orderBy(F.asc_nulls_first("teaser_id"))
    return stored, spark.read.parquet(f"{location}/loaded")


def delivery_rounds(
    deliveries: DataFrame, location: str, rounds: int = 10, partitions: int | None = None
) -> DataFrame:
    """Adds ``round`` (1..rounds) from each delivery's rank by arrival_seq.

    The ranks come from ranges of arrival_seq, stored once at ``location``:
    ranges computed twice can have different bounds. Only the size of each
    range and the first arrival_seq of each round reach Spark's driver; the
    deliveries themselves are then compared with those and never shuffled.
    Deliveries with the same arrival_seq are in the same round, those without
    one in the first. ``partitions`` defaults to the session's shuffle
    partitions, so ranges grow in number with the cluster.
    """
    spark = deliveries.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = deliveries.select("arrival_seq").repartitionByRange(partitions, "arrival_seq")
    ranged.withColumn("part", F.spark_partition_id()).write.mode("overwrite").parquet(location)
    order = spark.read.parquet(location)

    sizes = sorted(order.groupBy("part").count().collect())
    total = sum(size for _, size in sizes)
    # Round r + 1 starts at the first rank with rounds * rank >= r * total.
    ranks = [-(-r * total // rounds) for r in range(1, rounds)]
    places, before = [], 0
    for part, size in sizes:
        places += [(part, rank - before + 1) for rank in ranks if before <= rank < before + size]
        before += size
    if not places:
        return deliveries.withColumn("round", F.lit(1))
    within = Window.partitionBy("part").orderBy("arrival_seq")
    wanted = F.struct("part", "place").isin([F.struct(F.lit(part), F.lit(place)) for part, place in set(places)])
    numbered = order.filter(F.col("part").isin([part for part, _ in places])).withColumn("place", F.row_number().over(within))
    found = {(row["part"], row["place"]): row["arrival_seq"] for row in numbered.filter(wanted).collect()}
    starts = [found[place] for place in places]
    passed = [F.coalesce((F.col("arrival_seq") >= start).cast("int"), F.lit(0)) for start in starts if start is not None]
    return deliveries.withColumn("round", sum(passed, F.lit(1)))


def incremental_upsert(
    spark: SparkSession,
    deliveries: DataFrame,
    prior_results: DataFrame,
    prior_snapshots: DataFrame,
    location: str,
    rounds: int = 10,
    threshold: float = WINNER_THRESHOLD,
) -> DataFrame:
    """Apply the deliveries in ``rounds`` consecutive rounds, each merging into the last.

    The records are evaluated once into a log partitioned by round; each round
    reads only its partition and the previous round's stored tables, and
    writes its own version. Returns per round: tests, touched tests, tests
    with a winner and snapshot rows after the round.
    """
    log_path = f"{location}/log"
    with_round = evaluate_records(
        delivery_rounds(deliveries, f"{location}/arrival_order", rounds), threshold, keep=("round",)
    )
    with_round.write.mode("overwrite").partitionBy("round").parquet(log_path)

    state_store.save_state(spark, location, prior_results, prior_snapshots, tag="round=0")
    summaries = []
    for r in range(1, rounds + 1):
        results, snapshots = state_store.read_state(spark, location)
        batch = spark.read.parquet(log_path).filter(F.col("round") == r)
        new_results, new_snapshots = merge_state(results, snapshots, accepted_from_log(batch))
        version = state_store.save_state(spark, location, new_results, new_snapshots, tag=f"round={r}")
        stored_results, stored_snapshots = state_store.read_state(spark, location, version)
        touched = accepted_from_log(batch).select(F.col("test_id").alias("t"), F.lit(None).cast("long").alias("w"))
        counts = (
            stored_results.select(F.lit(None).cast("string").alias("t"), F.col("winner_variant").alias("w"))
            .unionByName(touched)
            .agg(
                F.count_if(F.col("t").isNull()).alias("tests"),
                F.count_distinct("t").alias("touched"),
                F.count("w").alias("with_winner"),
            )
        )
        summaries.append(
            counts.select(
                F.lit(r).cast("int").alias("round"),
                "tests",
                "touched",
                "with_winner",
                F.lit(stored_snapshots.count()).cast("bigint").alias("snapshots"),
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def results_as_of(prior_results: DataFrame, deliveries: DataFrame, cutoff, threshold: float = WINNER_THRESHOLD) -> DataFrame:
    """The result table as it stood at ``cutoff``: only deliveries received before it apply."""
    before = deliveries.filter(F.col("received_at") < F.lit(cutoff))
    decided = accepted_from_log(evaluate_records(before, threshold))
    return state.upsert_results(prior_results, state.result_rows(decided))
