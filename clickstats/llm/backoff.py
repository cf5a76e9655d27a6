"""Language-model scores by Katz backoff over runs of words.

Counts are kept in groups of runs, each summed by one task from what the shards
of the corpus report. Good-Turing estimates take some probability from rare
counts. What a context loses this way goes to the words never seen after it, in
proportion to their probability after the context that is one word shorter, so
that each context's probabilities add up to exactly 1.

Two exchanges do, whatever the order. A run that was seen ends in a shorter one
that was seen too, so all counts needed to share out a context's probability
are known once the first exchange is over. The second one adds up what the
shards know of each context that a held-out text may back off from, unless a
single shard knows all of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.shards import by_group, pack, pack_sorted, record_batch, shards, unpack, unpack_sorted
from clickstats.llm.storage import documents, stored

GROUP_BYTES = 16 << 20
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
# Counts above this one are trusted as they are.
RARE = 5
KEY_BITS = 48
ASKED = {"grp": pa.int64(), "shard": pa.int64(), "size": pa.int64(), "keys": pa.binary(), "amounts": pa.binary()}
TOLD = {"grp": pa.int64(), "shard": pa.int64(), "reply": pa.binary(), "totals": pa.list_(pa.int64())}
ASKED_SCHEMA = "grp bigint, shard bigint, size bigint, keys binary, amounts binary"

# How often a shard's training texts hold a run, and whether its held-out texts have it as a context.
HELD = np.dtype([("count", "u4"), ("wanted", "u1")])
# Of a context: the probability of what was seen after it, that of the same words after the shorter context,
# and whether the shard needs what is left over.
SEEN = np.dtype([("own", "f8"), ("shorter", "f8"), ("wanted", "u1")])


class Distinct:
    """Distinct hashes of a shard's runs of one length, dealt to that length's groups."""

    def __init__(self, hashes: np.ndarray, level: int, groups: int):
        self.keys, self.row = np.unique(hashes, return_inverse=True)
        self.group = (ta.mix(self.keys) >> np.uint64(20)).astype(np.int64) % groups + level * groups

    def parts(self, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The rows among ``chosen``, group by group."""
        order = chosen[np.argsort(self.group[chosen], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(self.group[order])) + 1):
            if len(part):
                yield int(self.group[part[0]]), part

    def ask(self, shard: int, amounts: np.ndarray, chosen: np.ndarray) -> list[tuple]:
        """The chosen keys, cut to 48 bits, and an amount for each key, by group."""
        short = self.keys >> np.uint64(64 - KEY_BITS)
        return [
            (group, shard, len(part), pack_sorted(short[part]), pack(amounts[part]))
            for group, part in self.parts(chosen)
        ]

    def replies(self, told: dict[int, bytes], out: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        for group, part in self.parts(chosen):
            out[part] = unpack(told[group], out.dtype, len(part))
        return out


class Tokens:
    """A shard's texts, one behind the other: a start, the lower-case words, and an end."""

    def __init__(self, ids: bytes, has_id: bytes, offsets: bytes, text: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.has_id = np.frombuffer(has_id, bool)
        raw = np.frombuffer(text, np.uint8)
        starts, ends, first = ta.word_bounds(raw, np.frombuffer(offsets, np.int64), ta.SPACED)
        bounds = first + 2 * np.arange(len(first))
        self.begin, self.last = bounds[:-1], bounds[1:] - 1
        self.tokens = np.empty(len(starts) + 2 * len(self.ids), dtype=np.uint64)
        inner = np.ones(len(self.tokens), dtype=bool)
        inner[self.begin] = inner[self.last] = False
        self.tokens[inner] = ta.span_hashes(ta.LOWER[raw], starts, ends)
        self.tokens[self.begin], self.tokens[self.last] = START, END
        fold = np.array([zlib.crc32(str(i).encode()) % 7 for i in self.ids.tolist()])
        self.held_out = (fold == 2) & self.has_id
        self.learnt = np.repeat(~self.held_out, np.diff(bounds))
        # Starts are contexts, not tokens.
        self.tested = ~self.learnt
        self.learnt[self.begin] = self.tested[self.begin] = False

    def runs(self, order: int) -> Iterator[np.ndarray]:
        """Hashes of the one, two, ... ``order`` tokens up to each place; starts repeat before a text."""
        runs = self.tokens
        for level in range(order):
            if level:
                before = np.empty_like(runs)
                before[1:] = runs[:-1]
                before[self.begin] = runs[self.begin]
                runs = ta.mix(before * np.uint64(ta.BASE) + self.tokens)
            yield runs

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over the tokens of each text."""
        values[self.begin] = 0
        return np.add.reduceat(values, self.begin)


class Discounts:
    """Good-Turing discounts from the number of keys per count.

    ``totals`` holds the sum of counts, the keys counted at all, and the keys
    counted once, twice and so on. Where there are too few keys for a sound
    estimate, half a count is taken from each rare key.
    """

    def __init__(self, totals: list[int]):
        self.sum, self.keys, *seen = totals
        seen = np.array([0, *seen], dtype=float)
        r = np.arange(1, RARE + 1)
        self.kept = np.ones(RARE + 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            tail = (RARE + 1) * seen[RARE + 1] / seen[1]
            kept = ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail)
        sound = np.isfinite(kept).all() and (kept > 0).all() and (kept < 1).all()
        self.kept[1:-1] = kept if sound else (r - 0.5) / r
        # Probability left for what was never counted, as one unknown key.
        lost = float(((1 - self.kept[1:-1]) * r * seen[r]).sum())
        self.scale = 1.0 if lost else self.sum / (self.sum + 1)
        self.unknown = lost / self.sum if lost else 1 / (self.sum + 1)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.kept[np.minimum(counts, RARE + 1)]

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Probability of keys by their counts, that of the unknown key for 0."""
        return np.where(counts > 0, self.discounted(counts) * self.scale / max(self.sum, 1), self.unknown)

    def after(self, counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Probability of runs by their counts and those of their contexts.

        Frequent contexts count one more, unseen follower: all of their
        followers may be frequent, and discounts would leave nothing over.
        """
        return self.discounted(counts) / np.maximum(contexts + (contexts > RARE), 1)


def _count_totals(counts: np.ndarray) -> list[int]:
    return [int(counts.sum()), int((counts > 0).sum()), *np.bincount(np.minimum(counts, RARE + 2), minlength=RARE + 3)[1:-1].tolist()]


def summed(asked: DataFrame, amounts: np.dtype, answer: Callable, name: str) -> DataFrame:
    """What each group's task tells the shards that asked, stored.

    ``answer`` gets the number of each row's key, the first row of each key,
    and the amounts. It gives a reply per row and totals for the group.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        for rows in by_group(batches):
            keys = np.concatenate([unpack_sorted(r["keys"], np.uint64, r["size"]) for r in rows])
            given = np.concatenate([unpack(r["amounts"], amounts, r["size"]) for r in rows])
            _, first, row = np.unique(keys, return_index=True, return_inverse=True)
            reply, totals = answer(row, first, given)
            parts = np.split(reply, np.cumsum([r["size"] for r in rows])[:-1])
            told = [(r["grp"], r["shard"], pack(part), None) for r, part in zip(rows, parts)]
            yield record_batch(TOLD, [*told, (rows[0]["grp"], None, None, totals)])

    rows = asked.repartition("grp").sortWithinPartitions("grp", "shard")
    return stored(rows.mapInArrow(run, "grp bigint, shard bigint, reply binary, totals array<bigint>"), name)


def _count(row: np.ndarray, first: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Four times the count, plus 2 for contexts to be added up across shards, plus 1 for the first shard with the key."""
    counts = np.bincount(row, weights=given["count"]).astype(np.int64)
    across = (np.bincount(row) > 1) & (np.bincount(row, weights=given["wanted"]) > 0)
    reply = (counts * 4 + 2 * across)[row]
    reply[first] += 1
    return reply, _count_totals(counts)


def _left_over(own: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The factor for words never seen after a context, from what was seen there."""
    return (1 - own) / np.maximum(1 - shorter, 1e-12)


def _weigh(row: np.ndarray, first: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, None]:
    own, shorter = (np.bincount(row, weights=given[name]) for name in ("own", "shorter"))
    return np.where(given["wanted"], _left_over(own, shorter)[row], 0), None


class Counted:
    """A shard's runs of every length up to ``order`` with their counts in the whole corpus."""

    def __init__(self, tokens: Tokens, told: dict[int, bytes], order: int, groups: int, discounts: list[Discounts]):
        self.tokens, self.discounts = tokens, discounts
        self.distinct, self.known, self.counts = [], [], []
        for level, runs in enumerate(tokens.runs(order)):
            distinct = Distinct(runs, level, groups)
            known = distinct.replies(told, np.zeros(len(distinct.keys), np.int64), np.arange(len(distinct.keys)))
            counts = (known >> 2)[distinct.row]
            # There are as many starts as ends.
            counts[tokens.begin] = self.counts[0][tokens.last[0]] if level else counts[tokens.last[0]]
            self.distinct.append(distinct)
            self.known.append(known)
            self.counts.append(counts)

    def chance(self, level: int, places: np.ndarray) -> np.ndarray:
        """Probability of runs that were seen, given all but their last token."""
        counts = self.counts[level][places]
        if not level:
            return self.discounts[0].shares(counts)
        return self.discounts[level].after(counts, self.counts[level - 1][places - 1])

    def across(self, level: int, seen: np.ndarray) -> np.ndarray:
        """Rows of the contexts that this shard and others must add up: it knows of followers, or needs the sum."""
        return np.flatnonzero((self.known[level - 1] & 2 > 0) & ((seen["own"] > 0) | (seen["wanted"] > 0)))

    def seen(self, level: int) -> np.ndarray:
        """What this shard reports of its contexts; each run is reported by one shard only."""
        distinct, known = self.distinct[level], self.known[level]
        place = np.zeros(len(distinct.keys), dtype=np.int64)
        place[distinct.row] = np.arange(len(distinct.row))
        place = place[(known & 1 == 1) & (known > 3)]
        context = self.distinct[level - 1].row[place - 1]
        out = np.zeros(len(self.distinct[level - 1].keys), SEEN)
        for name, depth in (("own", level), ("shorter", level - 1)):
            out[name] = np.bincount(context, weights=self.chance(depth, place), minlength=len(out))
        new = self.counts[level] == 0
        new[self.tokens.begin] = False
        out["wanted"][self.distinct[level - 1].row[np.flatnonzero(new) - 1]] = 1
        return out


def backoff_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the whole text: ``score`` by the backoff
    model over runs of up to ``order`` tokens, ``base_score`` by single words
    with one added to each count. The model learns from rows whose crc32 of the
    id, modulo 7, is not 2. Null and empty texts are an end alone. An empty
    table gives an empty result.
    """
    columns = ("shard", "ids", "has_id", "offsets", "bytes")
    table = shards(docs, id_column, text_column)
    groups = 1 + (table.agg(F.sum(F.length("bytes"))).first()[0] or 0) // GROUP_BYTES

    def over_shards(function, schema: str, **told: DataFrame) -> DataFrame:
        """Runs ``function(shard, tokens, *replies)`` on every shard, with what it was told."""
        rows = table.select(*columns)
        for name, replies in told.items():
            replies = replies.filter("shard is not null").groupBy("shard")
            replies = replies.agg(F.collect_list(F.struct("grp", "reply")).alias(name))
            rows = rows.join(replies.hint("shuffle_hash"), "shard", "left")
        names = (*columns, *told)

        def run(batches):
            for batch in batches:
                for shard, *own in zip(*(batch[c].to_pylist() for c in names)):
                    replies = [{r["grp"]: r["reply"] for r in given or []} for given in own[4:]]
                    yield function(shard, Tokens(*own[:4]), *replies)

        return rows.mapInArrow(run, schema)

    def ask_counts(shard, tokens):
        rows = []
        for level, runs in enumerate(tokens.runs(order)):
            distinct = Distinct(runs, level, groups)
            held = np.zeros(len(distinct.keys), HELD)
            held["count"] = np.bincount(distinct.row[tokens.learnt], minlength=len(held))
            if level < order - 1:
                held["wanted"][distinct.row[np.flatnonzero(tokens.tested) - 1]] = 1
            rows += distinct.ask(shard, held, np.arange(len(held)))
        return record_batch(ASKED, rows)

    counts = summed(over_shards(ask_counts, ASKED_SCHEMA), HELD, _count, "run-counts")
    per_level = counts.filter("shard is null").groupBy(F.expr(f"grp div {groups}").alias("level"))
    totals = {r[0]: list(r[1:]) for r in per_level.agg(*[F.sum(F.col("totals")[k]) for k in range(RARE + 3)]).collect()}
    discounts = [Discounts(totals.get(level, [0] * (RARE + 3))) for level in range(order)]

    def ask_weights(shard, tokens, counts_told):
        counted = Counted(tokens, counts_told, order, groups, discounts)
        rows = []
        for level in range(1, order):
            seen = counted.seen(level)
            rows += counted.distinct[level - 1].ask(shard, seen, counted.across(level, seen))
        return record_batch(ASKED, rows)

    weights = summed(over_shards(ask_weights, ASKED_SCHEMA, counts_told=counts), SEEN, _weigh, "context-weights")

    def score(shard, tokens, counts_told, weights_told):
        counted = Counted(tokens, counts_told, order, groups, discounts)
        words = discounts[0]
        everywhere = np.arange(len(tokens.tokens))
        chance = counted.chance(0, everywhere)
        for level in range(1, order):
            contexts, seen = counted.distinct[level - 1], counted.seen(level)
            factor = contexts.replies(weights_told, _left_over(seen["own"], seen["shorter"]), counted.across(level, seen))
            shorter = factor[np.roll(contexts.row, 1)] * chance
            chance = np.where(counted.counts[level] > 0, counted.chance(level, everywhere), shorter)
        known = counted.counts[0]
        return pa.record_batch(
            {
                "id": pa.array(tokens.ids, mask=~tokens.has_id),
                "held_out": tokens.held_out,
                "n_tokens": tokens.last - tokens.begin,
                "n_known": tokens.sums((known > 0).astype(np.int64)),
                "train_tokens": np.full(len(tokens.ids), words.sum),
                "base_score": tokens.sums(np.log10((known + 1) / (words.sum + words.keys + 1))),
                "score": tokens.sums(np.log10(chance)),
            }
        )

    return over_shards(
        score,
        "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        counts_told=counts,
        weights_told=weights,
    )


def document_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a backoff model of the corpus."""
    return backoff_scores(documents(spark, folder)).withColumnRenamed("id", "doc_id")
