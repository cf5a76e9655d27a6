"""Packing token sequences of documents into as few rows of fixed length as possible.

Only the number of pieces of each length matters for the packing, so the whole
problem is a table with one count per length, whatever the corpus size. Bin
completion works on that table: a row is filled around the largest length left
and used as often as the counts allow. The first plan takes the filling with the
least waste each time. If it has more rows than a lower bound, some further plans
treat large pieces apart from the rest, and a search over the other fillings
looks for plans with fewer rows than the best of them. Tasks then place each piece by
its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.storage import documents, stored

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, place bigint"
END_ID = 1


class WordTokenizer:
    """Token ids of texts, with a table of words encoded before.

    For vocabularies whose tokens never span white space and whose word
    splitting drops it: the ids of a text are then those of its words. Once
    the table holds ``most_words``, only words met again since they came stay.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        # By ascending hash: whether a word was met again, and where its ids are. The ids are in order of arrival.
        self.known = np.zeros(0, np.uint64)
        self.again = np.zeros(0, bool)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep words met again, or nothing if they alone fill half the table."""
        kept = np.flatnonzero(self.again)
        if 2 * len(kept) > self.most_words:
            kept = kept[:0]
        self.lengths = self.lengths[kept]
        self.ids, offsets = gather(self.ids, self.starts[kept], self.lengths)
        self.starts = offsets[:-1]
        self.known = self.known[kept]
        self.again = np.zeros(len(kept), bool)

    def _learn(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the words at these places of ``raw``, given by ascending hash."""
        ids, lengths = [self.ids], []
        for at in range(0, len(hashes), 1000):
            # What the tokenizer returns for a word is far larger than its ids.
            spans = zip(starts[at : at + 1000].tolist(), ends[at : at + 1000].tolist())
            words = [raw[a:b].tobytes().decode() for a, b in spans]
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        added = np.concatenate(lengths)
        first = len(self.ids) + np.cumsum(added) - added
        self.ids = np.concatenate(ids)
        places = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, places, hashes)
        self.again = np.insert(self.again, places, False)
        self.starts = np.insert(self.starts, places, first)
        self.lengths = np.insert(self.lengths, places, added)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``END_ID``, and the offset of each text's first id."""
        starts, ends, first = ta.word_bounds(raw, offsets, ta.SPACED)
        hashes = ta.span_hashes(raw, starts, ends)
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most_words:
            self._forget()
        places = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = places < len(self.known)
        new[inside] = self.known[places[inside]] != distinct[inside]
        self.again[places[~new]] = True
        if new.any():
            self._learn(distinct[new], raw, starts[sample[new]], ends[sample[new]])
        rows = np.searchsorted(self.known, distinct)[inverse]
        ids, word_starts = gather(self.ids, self.starts[rows], self.lengths[rows])
        closes = word_starts[first[1:]]
        ids = np.insert(ids, closes, END_ID)
        return ids, np.concatenate([[0], closes + np.arange(1, len(offsets))])


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find the words of earlier ones."""
    # A task has one core. Threads for the others would each keep memory of their own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[start:start + length]`` behind each other, and their offsets."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return values[at], offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Every document's token ids cut into pieces of at most ``capacity``, stored without the ids.

    ``place`` numbers the pieces of one length within the task that made them.
    """
    ta.small_batches(docs.sparkSession)

    def run(batches) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            raw, offsets = ta.text_bytes(batch["text"])
            names = batch["doc_id"].to_pylist()
            for low, high in ta.text_slices(offsets):
                part = offsets[low : high + 1]
                ids, first = tokenizer.encode(raw[part[0] : part[-1]], part - part[0])
                data, rows = memoryview(ids.astype("<u4").tobytes()), []
                for k in range(high - low):
                    begin, stop = int(first[k]), int(first[k + 1])
                    for piece, at in enumerate(range(begin, stop, capacity)):
                        end = min(at + capacity, stop)
                        crc = zlib.crc32(data[4 * at : 4 * end])
                        rows.append((names[low + k], piece, at - begin, end - at, crc, task, int(seen[end - at])))
                        seen[end - at] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 5])]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return stored(docs.select("doc_id", "text").mapInArrow(run, PIECES), "token-pieces")


def best_filling(room: int, counts: np.ndarray, lengths: list[int], most_steps: int = 400) -> list[int]:
    """Lengths that fill ``room`` with the least waste, found by branch and bound.

    The best-fit filling (always the largest length that fits) is the first
    incumbent. Branches take lengths in falling order, so a filling comes before
    those it dominates and none is tried twice. A branch is pruned if all pieces
    left for it together still waste as much as the incumbent. ``most_steps``
    ends the search, with the incumbent, where no filling is exact.
    """
    best: list[int] = []
    waste = room
    steps = 0
    mass = np.cumsum(counts[lengths] * np.array(lengths, dtype=np.int64)).tolist()

    def extend(left: int, at: int, chosen: list[int]) -> bool:
        """True once the search is over."""
        nonlocal best, waste, steps
        if left < waste:
            best, waste = chosen, left
        at = min(at, bisect.bisect_right(lengths, left) - 1)
        while waste and at >= 0 and left - mass[at] < waste:
            length = lengths[at]
            for amount in range(min(int(counts[length]), left // length), 0, -1):
                steps += 1
                if extend(left - amount * length, at - 1, chosen + [length] * amount) or steps > most_steps:
                    return True
            at -= 1
        return not waste

    extend(room, len(lengths) - 1, [])
    return best


def first_plan(counts: np.ndarray, capacity: int, cut: int | None = None) -> list[tuple[list[int], int]]:
    """A plan that takes the filling with the least waste each time and never goes back.

    With a ``cut``, pieces above it are put with the largest that fit, whatever
    they waste. That leaves small pieces to the others: where three fit, the
    smallest goes beside the largest, so that the third can be large as well.
    """
    counts = counts.copy()
    lengths = np.flatnonzero(counts).tolist()
    plan = []
    while lengths:
        fixed = [lengths[-1]]
        counts[fixed[0]] -= 1
        above = cut is not None and fixed[0] > cut
        smallest = next((length for length in lengths if counts[length]), capacity)
        if cut is not None and not above and 2 * smallest <= capacity - fixed[0]:
            fixed.append(smallest)
            counts[smallest] -= 1
        filling = fixed + best_filling(capacity - sum(fixed), counts, lengths, most_steps=0 if above else 400)
        np.add.at(counts, fixed, 1)
        used, times = np.unique(filling, return_counts=True)
        repeat = int((counts[used] // times).min())
        counts[used] -= repeat * times
        plan.append((filling, repeat))
        for length in used[counts[used] == 0].tolist():
            del lengths[bisect.bisect_left(lengths, length)]
    return plan


def rows_of(plan: list[tuple[list[int], int]]) -> int:
    return sum(times for _, times in plan)


def least_rows(counts: np.ndarray, capacity: int) -> int:
    """Rows that any plan needs: pieces over half a row never share one, and leave room for small ones only."""
    half = capacity // 2
    number, mass = np.cumsum(counts), np.cumsum(counts * np.arange(len(counts)))
    small = np.arange(half + 1)
    middle = number[capacity - small] - number[half]
    room = middle * capacity - (mass[capacity - small] - mass[half])
    rest = mass[half] - np.where(small > 0, mass[small - 1], 0)
    return int((number[-1] - number[half] + np.maximum(0, -((room - rest) // capacity))).max())


class Clock:
    """Steps left to a search."""

    def __init__(self, steps: int):
        self.left = steps

    def tick(self, steps: int = 1) -> bool:
        self.left -= steps
        return self.left >= 0


def fillings(counts: np.ndarray, capacity: int, spare: int, clock: Clock) -> Iterator[tuple[list[int], int, int]]:
    """(lengths, times, waste of one row) for the undominated rows around the largest piece left.

    All rows together may waste ``spare``. Rows without waste come first, and
    each as often as possible before any is tried fewer times.
    """
    lengths = np.flatnonzero(counts).tolist()
    mass = np.cumsum(counts[lengths] * np.array(lengths, dtype=np.int64)).tolist()

    def extend(left: int, at: int, chosen: list[int], most: int) -> Iterator[tuple[list[int], int]]:
        if left <= most:
            yield chosen, left
        at = min(at, bisect.bisect_right(lengths, left) - 1)
        while at >= 0 and left - mass[at] <= most and clock.tick():
            length = lengths[at]
            for amount in range(min(int(counts[length]) - chosen.count(length), left // length), 0, -1):
                if not clock.tick():
                    return
                yield from extend(left - amount * length, at - 1, chosen + [length] * amount, most)
            at -= 1

    def dominated(chosen: list[int], waste: int) -> bool:
        """Whether a piece left over fits in, or fits in place of a smaller one."""
        for own in {0, *chosen[1:]}:
            low, high = bisect.bisect_right(lengths, own), bisect.bisect_right(lengths, own + waste)
            if any(counts[length] > chosen.count(length) for length in lengths[low:high]):
                return True
        return False

    for fewer in (False, True):
        for most in (0, min(spare, capacity)) if spare else (0,):
            for chosen, waste in extend(capacity - lengths[-1], len(lengths) - 1, [lengths[-1]], most):
                if most and (not waste or dominated(chosen, waste)):
                    continue
                times = min(int(counts[length]) // chosen.count(length) for length in set(chosen))
                if waste:
                    times = min(times, spare // waste)
                for repeat in range(times - 1, 0, -1) if fewer else (times,):
                    yield chosen, repeat, waste


def plan_within(counts: np.ndarray, capacity: int, rows: int, most_steps: int) -> list[tuple[list[int], int]] | None:
    """A plan of at most ``rows`` rows, or None if there is none or the steps run out."""
    counts = counts.copy()
    spare = rows * capacity - int((counts * np.arange(len(counts))).sum())
    clock = Clock(most_steps)
    plan: list[tuple[list[int], int, int]] = []
    tried = set()
    open_rows = [fillings(counts, capacity, spare, clock)]
    while open_rows and clock.tick(100):
        if len(plan) == len(open_rows):
            filling, times, waste = plan.pop()
            np.add.at(counts, filling, times)
            spare += times * waste
        choice = next(open_rows[-1], None)
        if choice is None:
            open_rows.pop()
            continue
        filling, times, waste = choice
        plan.append(choice)
        np.subtract.at(counts, filling, times)
        spare -= times * waste
        if not counts.any():
            return [(filling, times) for filling, times, _ in plan]
        left = np.flatnonzero(counts)
        state = (left.tobytes(), counts[left].tobytes(), spare)
        if state not in tried:
            tried.add(state)
            open_rows.append(fillings(counts, capacity, spare, clock))
    return None


def plan_rows(counts: np.ndarray, capacity: int = 4096, most_steps: int = 1_000_000) -> list[tuple[list[int], int]]:
    """(lengths in one row, number of such rows), using up ``counts`` (pieces per length).

    ``most_steps`` bounds the search for each number of rows tried between the
    lower bound and the best plan so far.
    """
    best, low = first_plan(counts, capacity), least_rows(counts, capacity)
    if rows_of(best) > low:
        # Cuts at even shares of the pieces.
        shares = np.searchsorted(np.cumsum(counts), counts.sum() * np.arange(1, 16) / 16)
        best = min([best, *(first_plan(counts, capacity, int(cut)) for cut in np.unique(shares))], key=rows_of)
    high = rows_of(best)
    aim = low
    while low < high:
        found = plan_within(counts, capacity, aim, most_steps)
        if found:
            best, high = found, rows_of(found)
        else:
            low = aim + 1
        aim = (low + high) // 2
    return best


def placements(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: ranks from which a run of rows takes its pieces, the first such row, and the place in it."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    row = 0
    for filling, repeat in plan:
        offset = 0
        for length in filling:
            rank = used.get(length, 0)
            found.setdefault(length, []).append((rank, row, offset))
            used[length] = rank + repeat
            offset += length
        row += repeat
    return {length: tuple(np.array(c, np.int64) for c in zip(*runs)) for length, runs in found.items()}


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the stored pieces.

    The driver sees one count per length, at most ``capacity`` numbers. An
    empty table gives an empty result.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, size in pieces.groupBy("length").count().collect():
        counts[length] = size
    shared = pieces.sparkSession.sparkContext.broadcast(placements(plan_rows(counts, capacity)))

    def place(batch):
        length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        order = np.argsort(length, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            ranks, rows, offsets = shared.value[int(length[group[0]])]
            run = np.searchsorted(ranks, rank[group], "right") - 1
            sequence[group] = rows[run] + rank[group] - ranks[run]
            offset[group] = offsets[run]
        columns = {c: batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
        return pa.table({**columns, "sequence_id": sequence, "offset": offset})

    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    return ta.map_batches(
        ranked,
        place,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """One row per piece of each document: its tokens' checksum, its sequence and its place there.

    A null or empty text is its closing token alone. Repeated rows are packed
    once each; columns other than ``doc_id`` and ``text`` are ignored. Without
    a path the vocabulary comes from the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity), capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_documents(documents(spark, folder))
