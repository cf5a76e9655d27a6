"""Keyed state: the latest result per test and the latest counters per variant.

Both tables are upserts where the last arrival wins, whatever the message's
own time. Without MERGE on plain Parquet they are pure functions: the prior
table and the new rows are unioned and reduced per key with ``max_by`` over an
ordering struct (prior rows first, then records by arrival_seq and position).
The reduction is one shuffle on the key with map-side partial aggregation, so
a hot test sends one partial row per map task, not all its messages. Write
times come from the delivery's received_at, so reruns give equal tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.functions.ctr import snapshot_ctr
from clickstats.operators.experiments import with_distinct_variants
from clickstats.schemas import RESULT_COLUMNS, SNAPSHOT_COLUMNS


def write_order(is_new: bool, record_pos: Column, prior_first: bool = True) -> Column:
    """Ordering of writes.

    With ``prior_first`` the stored rows come before every new row, then
    arrival_seq and record_pos decide. Without it arrival_seq decides first,
    and a stored row only precedes new rows of the same arrival_seq, so a
    replayed micro-batch or a delivery repeated across batches is placed by
    its arrival. Both agree when every stored arrival_seq is below the new
    ones. First-write times (created_at, recorded_at) always keep stored rows
    first: a stored row's time is that of its first write.
    """
    phase = F.lit(1 if is_new else 0).alias("phase")
    seq = F.col("arrival_seq").alias("arrival_seq")
    pos = record_pos.cast("int").alias("record_pos")
    return F.struct(phase, seq, pos) if prior_first else F.struct(seq, phase, pos)


def result_rows(decided: DataFrame) -> DataFrame:
    """The result row each accepted record would store for its test."""
    return decided.select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "received_at",
        "test_id",
        F.coalesce(F.col("content_id"), F.lit("")).alias("test_name"),
        F.col("msg_timestamp").alias("evaluated_at"),
        "winner_variant",
        "raw_payload",
    )


RESULT_VALUES = ["test_name", "evaluated_at", "winner_variant", "raw_payload"]


def stored_result_writes(prior: DataFrame, prior_first: bool = True) -> DataFrame:
    """Rows of the result table as writes: values with their place in the order of writes (see write_order)."""
    return prior.select(
        "test_id",
        write_order(False, F.lit(-1), prior_first).alias("ord"),
        *RESULT_VALUES,
        F.col("updated_at").alias("write_time"),
        "arrival_seq",
        write_order(False, F.lit(-1)).alias("first_ord"),
        F.col("created_at").alias("first_time"),
    )


def new_result_writes(rows: DataFrame, prior_first: bool = True) -> DataFrame:
    """Rows of result_rows as writes."""
    return rows.select(
        "test_id",
        write_order(True, F.col("record_pos"), prior_first).alias("ord"),
        *RESULT_VALUES,
        F.col("received_at").alias("write_time"),
        "arrival_seq",
        write_order(True, F.col("record_pos")).alias("first_ord"),
        F.col("received_at").alias("first_time"),
    )


def last_result_writes(writes: DataFrame) -> DataFrame:
    """One write per test: the last one's values and the first one's time.

    The result are writes again, so writes may be reduced in parts and in any order.
    """
    merged = writes.groupBy("test_id").agg(
        F.max_by(F.struct("ord", *RESULT_VALUES, "write_time", "arrival_seq"), "ord").alias("last"),
        F.min_by(F.struct("first_ord", "first_time"), "first_ord").alias("first"),
    )
    return merged.select("test_id", "last.*", "first.*")


def results_of(writes: DataFrame) -> DataFrame:
    """The result table's rows from one write per test."""
    times = {"created_at": F.col("first_time"), "updated_at": F.col("write_time")}
    return writes.withColumns(times).select(*RESULT_COLUMNS)


def upsert_results(prior: DataFrame, rows: DataFrame, prior_first: bool = True) -> DataFrame:
    """Insert or overwrite by test_id; the latest write wins as a whole row.

    created_at keeps the first write's time, updated_at takes the latest.
    ``rows`` has the columns of result_rows; see write_order for ``prior_first``.
    """
    writes = stored_result_writes(prior, prior_first).unionByName(new_result_writes(rows, prior_first))
    return results_of(last_result_writes(writes))


def snapshot_rows(decided: DataFrame) -> DataFrame:
    """One counter row per accepted record and distinct variant id, CTR rounded half-even at 6 places."""
    return with_distinct_variants(decided).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "received_at",
        "test_id",
        F.explode("distinct").alias("d"),
    ).select(
        "batch_id",
        "record_pos",
        "arrival_seq",
        "received_at",
        "test_id",
        F.col("d.id").alias("variant_id"),
        F.col("d.views").alias("impressions"),
        F.col("d.clicks").alias("clicks"),
        snapshot_ctr(F.col("d.views"), F.col("d.clicks")).alias("ctr"),
    )


def stable_snapshot_id(test_id: Column, variant_id: Column) -> Column:
    """A non-negative 60-bit id that depends only on the natural key.

    The first 15 hex digits of SHA-256 over the length-prefixed key, so two
    keys cannot share a text; reruns, partitionings and later merges agree.
    """
    key = F.concat_ws(":", F.length(test_id).cast("string"), test_id, variant_id.cast("string"))
    return F.conv(F.substring(F.sha2(key, 256), 1, 15), 16, 10).cast("bigint")


SNAPSHOT_VALUES = ["impressions", "clicks", "ctr", "arrival_seq"]


def stored_snapshot_writes(prior: DataFrame, prior_first: bool = True) -> DataFrame:
    """Rows of the snapshot table as writes (see stored_result_writes)."""
    return prior.select(
        "test_id",
        "variant_id",
        write_order(False, F.lit(-1), prior_first).alias("ord"),
        *SNAPSHOT_VALUES,
        write_order(False, F.lit(-1)).alias("first_ord"),
        F.col("recorded_at").alias("first_time"),
        F.col("id").alias("prior_id"),
    )


def new_snapshot_writes(rows: DataFrame, prior_first: bool = True) -> DataFrame:
    """Rows of snapshot_rows as writes."""
    return rows.select(
        "test_id",
        "variant_id",
        write_order(True, F.col("record_pos"), prior_first).alias("ord"),
        *SNAPSHOT_VALUES,
        write_order(True, F.col("record_pos")).alias("first_ord"),
        F.col("received_at").alias("first_time"),
        F.lit(None).cast("bigint").alias("prior_id"),
    )


def last_snapshot_writes(writes: DataFrame) -> DataFrame:
    """One write per test and variant (see last_result_writes); a stored id stays."""
    merged = writes.groupBy("test_id", "variant_id").agg(
        F.max_by(F.struct("ord", *SNAPSHOT_VALUES), "ord").alias("last"),
        F.min_by(F.struct("first_ord", "first_time"), "first_ord").alias("first"),
        F.max("prior_id").alias("prior_id"),
    )
    return merged.select("test_id", "variant_id", "last.*", "first.*", "prior_id")


def snapshots_of(writes: DataFrame) -> DataFrame:
    """The snapshot table's rows from one write per test and variant."""
    own_id = F.coalesce("prior_id", stable_snapshot_id(F.col("test_id"), F.col("variant_id")))
    return writes.withColumns({"id": own_id, "recorded_at": F.col("first_time")}).select(*SNAPSHOT_COLUMNS)


def upsert_snapshots(prior: DataFrame, rows: DataFrame, prior_first: bool = True) -> DataFrame:
    """Insert or overwrite counters by (test_id, variant_id); rows are never removed.

    recorded_at means first seen and never changes; a prior id is kept and a
    new key gets its stable hash id. ``rows`` has the columns of snapshot_rows;
    see write_order for ``prior_first``.
    """
    writes = stored_snapshot_writes(prior, prior_first).unionByName(new_snapshot_writes(rows, prior_first))
    return snapshots_of(last_snapshot_writes(writes))


def snapshot_ids(prior: DataFrame, rows: DataFrame) -> DataFrame:
    """The id of every snapshot key after the merge: prior ids kept, new keys hashed."""
    keys = prior.select("test_id", "variant_id", F.col("id").alias("prior_id")).unionByName(
        rows.select("test_id", "variant_id", F.lit(None).cast("bigint").alias("prior_id"))
    )
    return (
        keys.groupBy("test_id", "variant_id")
        .agg(F.max("prior_id").alias("prior_id"))
        .select(
            "test_id",
            "variant_id",
            F.coalesce(F.col("prior_id"), stable_snapshot_id(F.col("test_id"), F.col("variant_id"))).alias("id"),
        )
    )


def _first_last(keys: list[str], prior: DataFrame, prior_first: str, prior_last: str | None, new: DataFrame) -> DataFrame:
    """Per key: the prior first/last times and the first/last new write by write order."""
    none_ts = F.lit(None).cast("timestamp")
    before = prior.select(
        *keys,
        F.col(prior_first).alias("prior_first"),
        (F.col(prior_last) if prior_last else none_ts).alias("prior_last"),
        F.lit(None).cast("struct<arrival_seq:bigint,record_pos:int>").alias("ord"),
        none_ts.alias("write_time"),
    )
    after = new.select(
        *keys,
        none_ts.alias("prior_first"),
        none_ts.alias("prior_last"),
        F.struct("arrival_seq", F.col("record_pos").cast("int").alias("record_pos")).alias("ord"),
        F.col("received_at").alias("write_time"),
    )
    return (
        before.unionByName(after)
        .groupBy(*keys)
        .agg(
            F.max("prior_first").alias("prior_first"),
            F.max("prior_last").alias("prior_last"),
            F.min_by("write_time", "ord").alias("new_first"),
            F.max_by("write_time", "ord").alias("new_last"),
            F.count("ord").alias("writes"),
        )
    )


def audit_columns(
    prior_results: DataFrame, prior_snapshots: DataFrame, results_rows: DataFrame, snap_rows: DataFrame
) -> DataFrame:
    """First-write and latest-write times, and the number of new writes, per test and per variant.

    ``results_rows`` and ``snap_rows`` have the columns of result_rows and
    snapshot_rows; a record touches a variant once however often it repeats it.
    """
    tests = _first_last(["test_id"], prior_results, "created_at", "updated_at", results_rows).select(
        "test_id",
        F.lit(None).cast("bigint").alias("variant_id"),
        F.coalesce("prior_first", "new_first").alias("first_write"),
        F.coalesce("new_last", "prior_last").alias("last_write"),
        "writes",
    )
    variants = _first_last(["test_id", "variant_id"], prior_snapshots, "recorded_at", None, snap_rows).select(
        "test_id",
        "variant_id",
        F.coalesce("prior_first", "new_first").alias("first_write"),
        F.col("new_last").alias("last_write"),
        "writes",
    )
    return tests.unionByName(variants)


REQUIRED_COLUMNS = {
    "ab_test_results": ["test_id", "test_name", "created_at", "updated_at"],
    "ab_test_variant_snapshots": ["id", "test_id", "variant_id", "impressions", "clicks", "ctr", "recorded_at"],
}


def _null_required(table: DataFrame, name: str) -> DataFrame:
    columns = REQUIRED_COLUMNS[name]
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (key_value, rows)").select(
        F.lit(name).alias("table_name"),
        F.lit("null_required").alias("rule"),
        "key_value",
        F.col("rows").cast("bigint").alias("rows"),
    ).filter(F.col("rows") > 0)


def _duplicates(table: DataFrame, name: str, key: Column) -> DataFrame:
    return (
        table.select(key.alias("key_value"))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"), "key_value", "rows")
    )


def check_constraints(results: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows of the state tables that break their not-null, key or reference rules."""
    orphans = (
        snapshots.filter(F.col("test_id").isNotNull())
        .join(results.select("test_id").filter(F.col("test_id").isNotNull()), "test_id", "left_anti")
        .groupBy("test_id")
        .agg(F.count("*").alias("rows"))
        .select(
            F.lit("ab_test_variant_snapshots").alias("table_name"),
            F.lit("orphan").alias("rule"),
            F.col("test_id").alias("key_value"),
            "rows",
        )
    )
    pair = F.when(
        F.col("test_id").isNotNull() & F.col("variant_id").isNotNull(),
        F.concat_ws("|", F.col("test_id"), F.col("variant_id").cast("string")),
    )
    return (
        _null_required(results, "ab_test_results")
        .unionByName(_null_required(snapshots, "ab_test_variant_snapshots"))
        .unionByName(_duplicates(results, "ab_test_results", F.col("test_id")))
        .unionByName(_duplicates(snapshots, "ab_test_variant_snapshots", F.col("id").cast("string")))
        .unionByName(_duplicates(snapshots, "ab_test_variant_snapshots", pair))
        .unionByName(orphans)
    )


def delete_tests(results: DataFrame, snapshots: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the given tests from the result table and all their snapshot rows.

    ``ids`` has one column ``test_id``; matching is exact. Anti joins keep the
    work distributed however many ids there are.
    """
    doomed = ids.select("test_id").filter(F.col("test_id").isNotNull()).distinct()
    return (
        results.join(doomed, "test_id", "left_anti").select(*RESULT_COLUMNS),
        snapshots.join(doomed, "test_id", "left_anti").select(*SNAPSHOT_COLUMNS),
    )
