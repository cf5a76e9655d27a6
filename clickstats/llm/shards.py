"""Documents in shards of a few megabytes, and questions that shards put to groups of tasks.

A shard is one row: its texts behind each other, with their offsets and ids.
Work on words or bytes then passes packed arrays between tasks, not rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.session import work_location

SHARD_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max


def record_batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def shards(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents stored as (shard, ids, has_id, offsets, bytes), laid out so that joins on ``shard`` move no text."""
    spark = docs.sparkSession
    ta.small_batches(spark)
    kinds = {"shard": pa.int64(), "ids": pa.binary(), "has_id": pa.binary(), "offsets": pa.binary(), "bytes": pa.binary()}

    def run(batches) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def shard():
            nonlocal number, held, size
            ids = np.concatenate([h[0] for h in held])
            lengths = np.concatenate([h[2] for h in held])
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            row = (number, ids, np.concatenate([h[1] for h in held]), offsets, np.concatenate([h[3] for h in held]))
            number, held, size = number + 1, [], 0
            return record_batch(kinds, [(row[0], *(x.tobytes() for x in row[1:]))])

        for batch in batches:
            raw, offsets = ta.text_bytes(batch["text"])
            ids = batch["id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            known = batch["id"].is_valid().to_numpy(zero_copy_only=False)
            for low, high in ta.text_slices(offsets, SHARD_BYTES // 2):
                held.append((ids[low:high], known[low:high], np.diff(offsets[low : high + 1]), raw[offsets[low] : offsets[high]]))
                size += len(held[-1][3])
                if size >= SHARD_BYTES // 2:
                    yield shard()
        if held:
            yield shard()

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    packed = rows.mapInArrow(run, "shard bigint, ids binary, has_id binary, offsets binary, bytes binary")
    name = f"document_shards_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed.write.bucketBy(parts, "shard").option("compression", "zstd").option("path", work_location(spark, "document-shards")).saveAsTable(name)
    table = spark.table(name)
    # Only the catalog's entry goes; the plan above keeps the layout, and the files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def pack(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values before their second ones: small counts shrink to little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: np.dtype, count: int) -> np.ndarray:
    kind = np.dtype(kind)
    planes = np.frombuffer(pa.decompress(packed, count * kind.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, count).T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Rising unsigned numbers by the steps between them, which are smaller."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, kind: np.dtype, count: int) -> np.ndarray:
    return np.cumsum(unpack(packed, kind, count), dtype=kind)


def by_group(batches) -> Iterator[list[dict]]:
    """Rows of one group at a time; they come sorted by group."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["grp"] != held[0]["grp"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held
