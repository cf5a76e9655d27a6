"""Passages that repeat across documents, found with suffix arrays and removed.

Documents are stored in shards of a few megabytes. Every run of ``LENGTH``
bytes is filed under the smallest hash of the shorter runs in it, its anchor.
Equal runs have equal anchors, so only runs whose anchor occurs twice need a
closer look. A shard's suffix array brings its equal runs together. What comes
first in its shard is then looked up, by binary search, among the sorted runs
of all shards.

A byte goes if a run over it also starts in a document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.shards import by_group, pack_sorted, record_batch, shards, unpack_sorted
from clickstats.llm.storage import documents, stored

LENGTH = 50
# Hashed runs of 19 bytes: each run of 50 bytes holds 32 of them.
ANCHOR = 19
GROUP_BYTES = 16 << 20


class Shard:
    """The documents of a shard and the anchors of their runs."""

    def __init__(self, ids: bytes, offsets: bytes, text: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.offsets = np.frombuffer(offsets, np.int64)
        self.text = np.frombuffer(text, np.uint8)

    def find_anchors(self, groups: int) -> None:
        """Stretches of neighbouring runs with one anchor: ``low``, ``high``, and ``kind``, their row in the sorted ``keys``."""
        lowest = ta.window_hashes(self.text, ANCHOR)
        for step in (1, 2, 4, 8, 16):
            lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        within = np.ones(len(lowest), dtype=bool)
        ends = self.offsets[1:]
        for back in range(1, LENGTH):
            # Runs that would reach into the next document.
            at = ends - back
            at = at[(at >= self.offsets[:-1]) & (at < len(within))]
            within[at] = False
        change = np.ones(len(lowest), dtype=bool)
        change[1:] = (lowest[1:] != lowest[:-1]) | (within[1:] != within[:-1])
        begins = self.offsets[:-1]
        change[begins[begins < len(change)]] = True
        low = np.flatnonzero(change)
        high = np.append(low[1:], len(lowest)) if len(low) else low
        real = within[low]
        self.low, self.high = low[real], high[real]
        anchors = ta.mix(lowest[self.low] + np.uint64(1))
        # The group in the upper half, 32 bits that tell its anchors apart in the lower one.
        keys = (anchors % np.uint64(groups)) << np.uint64(32) | anchors >> np.uint64(32)
        self.keys, self.kind, self.count = np.unique(keys, return_inverse=True, return_counts=True)

    def by_group(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``rows`` of the sorted keys, group by group."""
        group = (self.keys[rows] >> np.uint64(32)).astype(np.int64)
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                yield int(group[part[0]]), rows[part]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie within ``length`` places from a start on."""
    begun = np.bincount(starts, minlength=size)
    begun[length:] -= begun[:-length].copy()
    return np.cumsum(begun)[:size] > 0


def suffix_groups(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers that are equal for equal runs of ``LENGTH`` bytes, in the order of the suffix array.

    Ranks by the first 8 bytes are refined to 16 and 32 by those of the suffix
    that many bytes on. Suffixes that are alone in their rank are finished.
    Neighbours have 50 bytes in common if the ranks of their first and of
    their last 32 bytes agree.
    """
    padded = np.concatenate([text, np.zeros(72, np.uint8)])
    places = np.flatnonzero(covered(starts, LENGTH - 7, len(text)))
    key = np.zeros(len(places), dtype=np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[places + k]
    # 0 stands for a suffix that is like no other.
    rank = np.zeros(len(padded), dtype=np.uint64)
    for step in (8, 16, 0):
        _, inverse, count = np.unique(key, return_inverse=True, return_counts=True)
        shared = count[inverse] > 1
        rank[places] = np.where(shared, inverse + 1, 0)
        places = places[shared]
        if step:
            key = rank[places] << np.uint64(32) | rank[places + step]
            shared = rank[places + step] > 0
            rank[places[~shared]] = 0
            key, places = key[shared], places[shared]
    last = rank[starts] << np.uint64(32) | rank[starts + LENGTH - 32]
    alone = (rank[starts] == 0) | (rank[starts + LENGTH - 32] == 0)
    _, group = np.unique(last, return_inverse=True)
    group[alone] = len(starts) + np.flatnonzero(alone)
    return group


def first_in_group(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of each row's group."""
    order = np.lexsort((ids, group))
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = group[order[1:]] != group[order[:-1]]
    out = np.empty_like(ids)
    out[order] = ids[order][begins][np.cumsum(begins) - 1]
    return out


def _stretches(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All places from each ``low`` up to each ``high``."""
    lengths = high - low
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(low - before, lengths)


def pack_places(places: np.ndarray) -> bytes:
    """Sorted places as stretches of neighbours: all first ones, then where each stretch ends."""
    if not len(places):
        return b""
    cuts = np.flatnonzero(np.diff(places.astype(np.int64)) != 1)
    low, high = places[np.concatenate([[0], cuts + 1])], places[np.append(cuts, len(places) - 1)] + 1
    return np.concatenate([low, high]).astype(np.uint32).tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, np.uint32).astype(np.int64).reshape(2, -1)
    return _stretches(low, high)


def repeated_runs(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places where a run starts that a smaller id also has: (shard, places) within shards, and across them."""
    total = table.agg(F.sum(F.length("bytes"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    listed = {"grp": pa.int64(), "shard": pa.int64(), "size": pa.int64(), "keys": pa.binary()}
    marked = {"grp": pa.int64(), "shard": pa.int64(), "keys": pa.binary()}

    def list_keys(batches):
        for batch in batches:
            for number, ids, offsets, text in zip(*(batch[c].to_pylist() for c in ("shard", "ids", "offsets", "bytes"))):
                shard = Shard(ids, offsets, text)
                shard.find_anchors(groups)
                rows = [
                    (group, number, len(part), pack_sorted((shard.keys[part] & np.uint64(0xFFFFFFFF)).astype(np.uint32)))
                    for group, part in shard.by_group(np.arange(len(shard.keys)))
                ]
                yield record_batch(listed, rows)

    def mark_shared(batches):
        for rows in by_group(batches):
            keys = np.concatenate([unpack_sorted(r["keys"], np.uint32, r["size"]) for r in rows])
            _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
            ends = np.cumsum([r["size"] for r in rows])
            marks = np.split(count[inverse] > 1, ends[:-1])
            yield record_batch(marked, [(r["grp"], r["shard"], np.packbits(m).tobytes()) for r, m in zip(rows, marks)])

    def gathered(rows: DataFrame, function, schema: str) -> DataFrame:
        return rows.repartition("grp").sortWithinPartitions("grp", "shard").mapInArrow(function, schema)

    shard_columns = table.select("shard", "ids", "offsets", "bytes")
    keys = shard_columns.mapInArrow(list_keys, "grp bigint, shard bigint, size bigint, keys binary")
    marks = gathered(keys, mark_shared, "grp bigint, shard bigint, keys binary")
    marks = marks.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("grp", "keys"))).alias("marks"))

    found = {"grp": pa.int64(), "shard": pa.int64(), "places": pa.binary(), "lengths": pa.binary(), "ids": pa.binary(), "bytes": pa.binary()}

    def search_shard(batches):
        """Group -1: places settled within the shard. Other groups: the shard's first runs, to be looked up."""
        for batch in batches:
            columns = ("shard", "ids", "offsets", "bytes", "marks")
            for number, ids, offsets, text, shared in zip(*(batch[c].to_pylist() for c in columns)):
                shard = Shard(ids, offsets, text)
                shard.find_anchors(groups)
                elsewhere = np.zeros(len(shard.keys), dtype=bool)
                bits = {m["grp"]: np.unpackbits(np.frombuffer(m["keys"], np.uint8)).astype(bool) for m in shared or []}
                for group, part in shard.by_group(np.arange(len(shard.keys))):
                    elsewhere[part] = bits[group][: len(part)]
                low, high, kind = shard.low, shard.high, shard.kind
                open_runs = np.ones(len(low), dtype=bool)
                rows = []
                twice = np.flatnonzero((shard.count > 1)[kind])
                if len(twice):
                    places = _stretches(low[twice], high[twice])
                    owner = shard.ids[np.searchsorted(shard.offsets, places, "right") - 1]
                    settled = owner > first_in_group(suffix_groups(shard.text, places), owner)
                    rows.append((-1, number, pack_places(places[settled]), b"", b"", b""))
                    begins = np.cumsum(high[twice] - low[twice]) - (high[twice] - low[twice])
                    open_runs[twice] = np.logical_or.reduceat(~settled, begins)
                # Stretches that another shard may know too, with a run that is not settled yet.
                ask = np.flatnonzero(open_runs & elsewhere[kind])
                ask = ask[np.argsort(kind[ask], kind="stable")]
                where = (shard.keys[kind[ask]] >> np.uint64(32)).astype(np.int64)
                for part in np.split(np.arange(len(ask)), np.flatnonzero(np.diff(where)) + 1):
                    if len(part):
                        a, b = low[ask[part]], high[ask[part]]
                        own = shard.ids[np.searchsorted(shard.offsets, a, "right") - 1]
                        data = shard.text[_stretches(a, b + LENGTH - 1)]
                        lengths = (b - a).astype(np.uint32)
                        row = (x.tobytes() for x in (a.astype(np.uint32), lengths, own))
                        rows.append((int(where[part[0]]), number, *row, pa.compress(data.tobytes(), "zstd", asbytes=True)))
                yield record_batch(found, rows)

    def look_up(batches):
        for rows in by_group(batches):
            runs = []
            for r in rows:
                lengths = np.frombuffer(r["lengths"], np.uint32).astype(np.int64)
                begins = np.cumsum(lengths + LENGTH - 1) - (lengths + LENGTH - 1)
                data = pa.decompress(r["bytes"], int((lengths + LENGTH - 1).sum()), "zstd")
                hashes = ta.window_hashes(np.frombuffer(data, np.uint8), LENGTH)[_stretches(begins, begins + lengths)]
                places = np.frombuffer(r["places"], np.uint32).astype(np.int64)
                ids = np.repeat(np.frombuffer(r["ids"], np.int64), lengths)
                places = _stretches(places, places + lengths).astype(np.uint32)
                order = np.argsort(hashes)
                runs.append((hashes[order], ids[order], places[order]))
            everything = np.concatenate([x[0] for x in runs])
            ids = np.concatenate([x[1] for x in runs])
            order = np.argsort(everything)
            merged = everything[order]
            begins = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
            least = np.minimum.reduceat(ids[order], begins)
            merged = merged[begins]
            out = []
            for r, (hashes, own, places) in zip(rows, runs):
                known = places[least[np.searchsorted(merged, hashes)] < own]
                if len(known):
                    out.append((r["shard"], pack_places(np.sort(known))))
            yield record_batch({"shard": pa.int64(), "places": pa.binary()}, out)

    searched = stored(
        shard_columns.join(marks.hint("shuffle_hash"), "shard", "left").mapInArrow(
            search_shard, "grp bigint, shard bigint, places binary, lengths binary, ids binary, bytes binary"
        ),
        "shard-runs",
    )
    across = gathered(searched.filter("grp >= 0"), look_up, "shard bigint, places binary")
    return searched.filter("grp = -1").select("shard", "places"), across


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left).

    Texts are UTF-8 bytes, null counts as empty, and no run reaches from one
    document into another. Rows with one id do not remove each other's bytes.
    A null id counts as the largest. An empty table gives an empty result.
    """
    table = shards(docs, id_column, text_column)
    within, across = repeated_runs(table)
    runs = within.union(across).groupBy("shard").agg(F.collect_list("places").alias("places"))

    def cut(batches):
        for batch in batches:
            columns = ("ids", "has_id", "offsets", "bytes", "places")
            for ids, has_id, offsets, text, places in zip(*(batch[c].to_pylist() for c in columns)):
                offsets = np.frombuffer(offsets, np.int64)
                text = np.frombuffer(text, np.uint8)
                starts = np.concatenate([np.zeros(0, np.int64), *map(unpack_places, places or [])])
                gone = covered(starts, LENGTH, len(text))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = offsets[:-1][offsets[:-1] < len(text)]
                begins[edges] = gone[edges]
                sums = np.zeros((2, len(text) + 1), dtype=np.int64)
                np.cumsum(gone, out=sums[0, 1:])
                np.cumsum(begins, out=sums[1, 1:])
                left = text[~gone].tobytes()
                kept_at = offsets - sums[0][offsets]
                kept = [left[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist())]
                yield pa.record_batch(
                    [
                        pa.array(np.frombuffer(ids, np.int64), mask=~np.frombuffer(has_id, bool)),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(sums[0][offsets])),
                        pa.array(np.diff(sums[1][offsets])),
                        pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                        pa.array(kept, pa.binary()),
                    ],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    whole = table.join(runs.hint("shuffle_hash"), "shard", "left")
    return whole.mapInArrow(
        cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of documents with smaller ids."""
    return repeated_passages(documents(spark, folder)).drop("kept").withColumnRenamed("id", "doc_id")
