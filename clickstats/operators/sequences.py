"""Ordered scans within a key that stay balanced when one key is huge.

The history queries need, per key (a test, or a test and variant) and in
write order: a row number, the previous and next row, and the running
maximum of earlier values. A window partitioned by the key alone would send
every row of a hot key to one task. Instead, rows are cut into chunks of
consecutive arrival order (``chunk``, derived from arrival_seq), and:

1. a window per (key, chunk) computes the local results;
2. one summary row per (key, chunk) holds its row count, its first and last
   row and its maximum;
3. a window per key over those summaries (few rows per key) carries counts,
   last rows and maxima across chunks;
4. the local rows join their chunk's carry on (key, chunk), so a hot key is
   spread over as many join keys as it has chunks.

The input is checkpointed first, so it is computed once for both branches.

Prior-state rows come before every delivery and form chunk -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstats.session import checkpoint_root

# Number of arrival-order chunks the full arrival_seq range is cut into.
DEFAULT_CHUNKS = 4096


def chunk_width(rows: DataFrame, chunks: int = DEFAULT_CHUNKS) -> int:
    """Width in arrival_seq of one chunk, from the range of the new rows (one scalar to the driver)."""
    bounds = rows.agg(F.min("arrival_seq").alias("lo"), F.max("arrival_seq").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return 1
    return max(1, (int(bounds["hi"]) - int(bounds["lo"])) // chunks + 1)


def with_chunk(writes: DataFrame, width: int) -> DataFrame:
    """Adds ``chunk``: -1 for prior rows (``is_record`` false), else arrival_seq div width."""
    return writes.withColumn(
        "chunk",
        F.when(F.col("is_record"), F.floor(F.col("arrival_seq") / F.lit(width))).otherwise(F.lit(-1)).cast("long"),
    )


def ordered_scan(
    writes: DataFrame,
    keys: list[str],
    order: str,
    carried: list[str],
    running_max: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Adds per-key sequence columns in ``order`` to ``writes``.

    ``writes`` has the key columns, ``order`` (an orderable column, unique
    within a key), ``is_record`` and arrival_seq. Adds:

    * ``seq``: 1, 2, 3, ... per key;
    * ``prev`` / ``next``: struct of the ``carried`` columns of the previous /
      next row of the key, NULL at the ends;
    * ``max_before`` (when ``running_max`` is set): the greatest non-null
      ``running_max`` value among earlier rows of the key.
    """
    # The local rows feed both the chunk summaries and the join back. Cutting
    # the lineage here (a reliable checkpoint of these narrow rows in the
    # shared checkpoint folder) keeps whatever produced them from running
    # once per branch.
    checkpoint_root(writes.sparkSession)
    writes = writes.checkpoint()
    if width is None:
        width = chunk_width(writes.filter(F.col("is_record")))
    rows = with_chunk(writes, width)
    part = [*keys, "chunk"]
    local = Window.partitionBy(*part).orderBy(order)
    payload = F.struct(*[F.col(c) for c in carried])
    rows = rows.withColumn("_payload", payload).select(
        "*",
        F.row_number().over(local).alias("_local_seq"),
        F.lag("_payload").over(local).alias("_local_prev"),
        F.lead("_payload").over(local).alias("_local_next"),
        *(
            [F.max(running_max).over(local.rowsBetween(Window.unboundedPreceding, -1)).alias("_local_max")]
            if running_max
            else []
        ),
    )
    summary = rows.groupBy(*part).agg(
        F.count("*").alias("_n"),
        F.min_by("_payload", order).alias("_first"),
        F.max_by("_payload", order).alias("_last"),
        *([F.max(running_max).alias("_chunk_max")] if running_max else []),
    )
    across = Window.partitionBy(*keys).orderBy("chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_chunk_last"),
        F.lead("_first").over(across).alias("_next_chunk_first"),
        *([F.max("_chunk_max").over(earlier).alias("_max_earlier_chunks")] if running_max else []),
    )
    # Spark takes rows unnested from messages for much smaller than they are, and
    # would send one side through its driver to every task. A merge join does not.
    joined = rows.join(carry.hint("merge"), part, "inner")
    out = joined.select(
        *[c for c in writes.columns],
        (F.col("_offset") + F.col("_local_seq")).cast("int").alias("seq"),
        F.coalesce("_local_prev", "_prev_chunk_last").alias("prev"),
        F.coalesce("_local_next", "_next_chunk_first").alias("next"),
        *(
            [F.greatest(F.col("_local_max"), F.col("_max_earlier_chunks")).alias("max_before")]
            if running_max
            else []
        ),
    )
    return out


