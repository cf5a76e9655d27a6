"""Exact copies of texts, found by merging sorted runs of digests up a tree.

Every input partition is a run of (digest, smallest id, count), sorted by
digest. Rounds of exchanges bring the runs of ``fan_in`` partitions together
and merge them, keeping one entry per text. A text that fills a third of the
table is one entry per run after the first merge, so no round gathers it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm.storage import documents, free_name, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
TEXT_KEY = ["digest", "length", "check"]
RUN = "digest string, length bigint, check bigint, run bigint, id bigint, row bigint, size bigint"


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds the key of each row's text: SHA-256, byte length and a second hash.

    White-space runs count as one space and null as empty. Two texts are held
    to be equal only if all three agree.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ")
    return docs.select(F.col(id_column).alias("id"), plain.alias("plain")).select(
        "id",
        F.sha2("plain", 256).alias("digest"),
        F.octet_length("plain").cast("bigint").alias("length"),
        F.xxhash64("plain").alias("check"),
    )


def _merge_runs(batches):
    """One entry per text from rows sorted by text, then by id: the first row, with all sizes added."""
    held = None
    for batch in batches:
        table = pa.table(dict(zip(batch.schema.names, batch.columns)))
        if held is not None:
            table = pa.concat_tables([held, table])
        # Rows of one text follow each other, so groups keep the order of first appearance.
        merged = table.group_by([*TEXT_KEY, "run"], use_threads=False).aggregate(
            [("id", "first"), ("row", "first"), ("size", "sum")]
        )
        merged = merged.rename_columns(
            {"id_first": "id", "row_first": "row", "size_sum": "size"}
        ).select(["digest", "length", "check", "run", "id", "row", "size"])
        # The last text may go on in the next batch.
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield from held.to_batches()


def smallest_of_each_text(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """(digest, length, check, id, row, size) per text; ``rows`` has id, row, run and the text key."""
    order = [*TEXT_KEY, "run", F.col("id").asc_nulls_last(), "row"]
    runs = rows.select(*TEXT_KEY, "run", "id", "row", F.lit(1).cast("bigint").alias("size"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge_runs, RUN)
    left = rows.agg(F.max("run")).first()[0] or 0
    while True:
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))
        runs = runs.repartition(*TEXT_KEY, "run").sortWithinPartitions(*order).mapInArrow(_merge_runs, RUN)
        left //= fan_in
        if not left:
            return runs.drop("run")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256 (and length, check).

    Of equal texts the row with the smallest id stays (a null id comes last).
    Where rows repeat with their id, exactly one of them stays. An empty table
    gives an empty result; further columns of ``docs`` are ignored.
    """
    rows = text_digests(docs, id_column, text_column)
    # Row numbers and runs depend on how the scan was split: store them once.
    rows = stored(
        rows.withColumns(
            {"row": F.monotonically_increasing_id(), "run": F.spark_partition_id().cast("bigint")}
        ),
        "text-digests",
    )
    winners = smallest_of_each_text(rows, fan_in).select(
        *TEXT_KEY, F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("size").alias("group_size")
    )
    return rows.join(winners, TEXT_KEY).select(
        "id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "length",
        "check",
    )


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    key = [free_name(docs, name) for name in ("own_id", "digest", "length", "check")]
    kept = exact_copies(docs, id_column, text_column).filter("kept")
    kept = kept.select(*[F.col(c).alias(k) for c, k in zip(["id", "text_sha256", "length", "check"], key)])
    plain = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ")
    values = [F.col(id_column), F.sha2(plain, 256), F.octet_length(plain).cast("bigint"), F.xxhash64(plain)]
    marked = docs.withColumns(dict(zip(key, values)))
    same = [marked[c].eqNullSafe(kept[c]) for c in key]
    condition = same[0] & same[1] & same[2] & same[3]
    # Repeated rows share id and text: the second step leaves one of them.
    return marked.join(kept, condition, "left_semi").dropDuplicates(key).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the one kept for its text, the number of equal texts, and the text's digest."""
    found = exact_copies(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
