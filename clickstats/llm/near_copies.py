"""Near copies: a join of documents by the Jaccard similarity of their word shingles.

Signature trees decide which documents link. A tree's nodes hold the combined
token bitmaps and the size range of the sets below them. Two trees are walked
together, and a pair of nodes is left out if the largest overlap possible
between them is too small, or if all their documents are connected already.

One tree cannot hold a large corpus, so documents are first sorted into
families that no link leaves: minimum hashes bring possible partners together,
and sketches of them keep apart what only shares a passage. A family too large
for one tree is dealt into blocks of about one size of set, with a tree each. A
second round then compares what these trees left unconnected with all of the
family, one pair of blocks in each tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickstats.llm import textarrays as ta
from clickstats.llm.components import components
from clickstats.llm.storage import documents, free_name, stored

BAND = 4
# Share of equal minimum hashes from which documents join a family, and from which one stands for the other.
NEAR, SAME = 0.35, 0.93
# Shingles in one tree: 32 MB of hashes.
TREE_SHINGLES = 1 << 22
FAN_OUT = 8


def shingles(raw: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text behind each other, and the offset of each text's first one."""
    starts, ends, first = ta.word_bounds(raw, offsets, ta.SPACED)
    words = ta.span_hashes(ta.LOWER[raw], starts, ends)
    counts = np.diff(first)
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(amounts, out=at[1:])
    out = np.empty(at[-1], dtype=np.uint64)
    whole = np.repeat(counts >= size, amounts)
    grams = ta.ngram_hashes(words, size)
    out[whole] = grams[(np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], amounts))[whole]]
    for few in range(1, size):
        # A text of fewer words is one shingle.
        texts = np.flatnonzero(counts == few)
        out[at[texts]] = ta.ngram_hashes(words, few)[first[texts]] + np.uint64(few)
    for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
        out[low:high].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[at[:-1][amounts > 0]] = True
    kept = np.zeros(len(out) + 1, dtype=np.int64)
    np.cumsum(new, out=kept[1:])
    return out[new], kept[at]


def band_count(percent: int) -> int:
    """Bands with which a linked pair shares none once in a hundred million times."""
    return math.ceil(math.log(1e-8) / math.log(1 - (percent / 100) ** BAND))


def set_sketches(docs: DataFrame, size: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: mark, id, n (set size), two digests of the set, and for sets not empty minimum hashes and their bands."""
    ta.small_batches(docs.sparkSession)
    bands = band_count(percent)
    draw = np.random.default_rng(11).integers(0, 1 << 32, (2, bands * BAND), dtype=np.uint32)
    factors, shifts = draw[0] | np.uint32(1), draw[1]

    def sketch(batch):
        raw, offsets = ta.text_bytes(batch["text"])
        count = len(offsets) - 1
        n = np.zeros(count, np.int64)
        digests = np.zeros((2, count), np.uint64)
        lows = np.zeros((count, bands * BAND), np.uint32)
        for low, high in ta.text_slices(offsets):
            part = offsets[low : high + 1]
            found, at = shingles(raw[part[0] : part[-1]], part - part[0], size)
            n[low:high] = np.diff(at)
            texts = np.flatnonzero(np.diff(at))
            if len(texts):
                begin, texts = at[texts], texts + low
                digests[0, texts] = np.add.reduceat(found, begin)
                digests[1, texts] = np.add.reduceat(ta.mix(found), begin)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * BAND):
                    lows[texts, k] = np.minimum.reduceat(short * factors[k] + shifts[k], begin)
        keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], count, axis=0)
        for k in range(BAND):
            keys = ta.mix(keys + lows[:, k::BAND])
        some = n > 0
        sketches = (lows & np.uint32(255)).astype(np.uint8)
        spans = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
        return pa.table(
            {
                "mark": batch["mark"],
                "id": batch["id"],
                "n": n,
                "digest": digests[0].view(np.int64),
                "digest2": digests[1].view(np.int64),
                "sketch": pa.array([row.tobytes() for row in sketches], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(spans), pa.array(keys[some].ravel().view(np.int64))),
            }
        )

    rows = docs.select(
        F.xxhash64(id_column, text_column).alias("mark"), F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return ta.map_batches(
        rows, sketch, f"mark bigint, id {kind}, n bigint, digest bigint, digest2 bigint, sketch binary, bands array<bigint>"
    )


def _near_in_bands(batches) -> Iterator[pa.RecordBatch]:
    """Links between similar sketches of one band; rows come sorted by band.

    Each row is compared with the leaders so far and connected with those near
    it, by one link for each group of leaders not connected yet. It becomes a
    leader itself unless it is almost the same as one. Two linked documents
    are then always connected: the later one is also near the leader that
    stands for the earlier one.
    """
    band, nodes, held, group = None, [], np.zeros((0, 0), np.uint8), np.zeros(0, np.int64)
    for batch in batches:
        keys, marks = batch["band"].to_numpy(), batch["node"].to_numpy()
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(len(keys), -1)
        a, b = [], []
        for key, node, sketch in zip(keys.tolist(), marks.tolist(), sketches):
            if key != band:
                band, nodes, held = key, [node], np.empty((4, len(sketch)), np.uint8)
                held[0], group = sketch, np.zeros(1, np.int64)
                continue
            equal = np.count_nonzero(held[: len(nodes)] == sketch, axis=1) / len(sketch)
            near = np.flatnonzero(equal >= NEAR)
            joined = len(nodes)
            if len(near):
                groups, firsts = np.unique(group[near], return_index=True)
                a += [nodes[leader] for leader in near[firsts].tolist()]
                b += [node] * len(groups)
                joined = groups[0]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = joined
            if equal.max() < SAME:
                group = np.append(group, joined)
                if len(nodes) == len(held):
                    held = np.concatenate([held, np.empty_like(held)])
                held[len(nodes)] = sketch
                nodes.append(node)
        if a:
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def families(sketches: DataFrame) -> DataFrame:
    """(node, family) of the distinct sets that may have a partner."""
    banded = sketches.select(F.explode("bands").alias("band"), "node")
    others = F.count("*").over(Window.partitionBy("band"))
    shared = banded.withColumn("others", others).filter("others > 1").drop("others")
    near = (
        shared.join(sketches.select("node", "sketch"), "node")
        .repartition("band")
        .sortWithinPartitions("band", "node")
        .select("band", "node", "sketch")
        .mapInArrow(_near_in_bands, "a bigint, b bigint")
    )
    return components(near).withColumnRenamed("component", "family")


class SignatureTree:
    """Documents of one group, in order of size, below nodes of ``FAN_OUT`` children each."""

    def __init__(self, sets: list[np.ndarray], settled: list[int], percent: int, sides: list[int] | None = None):
        sides = sides or [0] * len(sets)
        order = sorted(range(len(sets)), key=lambda k: (sides[k], len(sets[k])))
        self.order = order
        # Where two sides meet, only pairs across them are compared.
        self.sides = [sides[k] for k in order]
        self.sets = [sets[k] for k in order]
        self.percent = percent
        # Documents with one parent are connected; the parents are kept flat.
        _, self.group = np.unique(np.array([settled[k] for k in order]), return_inverse=True)
        self.links: list[tuple[int, int]] = []
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << max(6, int(4 * sizes.max() - 1).bit_length())
        width = min(width, 1 << 15)
        maps = np.empty((len(sets), width // 64), dtype=np.uint64)
        for k, own in enumerate(self.sets):
            bits = np.zeros(width, dtype=bool)
            bits[(own & np.uint64(width - 1)).astype(np.int64)] = True
            maps[k] = np.packbits(bits).view(np.uint64)
        # Shingles that share a bit with another one of the same set.
        spare = sizes - np.bitwise_count(maps).sum(axis=1).astype(np.int64)
        self.levels = [(maps, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            cuts = np.arange(0, len(maps), FAN_OUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, cuts, axis=0),
                    np.minimum.reduceat(low, cuts),
                    np.maximum.reduceat(high, cuts),
                    np.maximum.reduceat(spare, cuts),
                )
            )

    def link(self, a: int, b: int) -> None:
        self.links.append((self.order[a], self.order[b]))
        self.group[self.group == self.group[b]] = self.group[a]

    def similar(self, shared, total):
        """Whether sets of ``total`` shingles together, ``shared`` of them in both, are alike enough."""
        return (100 + self.percent) * shared >= self.percent * total

    def compare_with(self, pivot: int) -> None:
        """Link one document with all that are similar to it."""
        sizes = self.levels[0][1]
        everything = np.concatenate(self.sets)
        own = self.sets[pivot]
        place = np.minimum(np.searchsorted(own, everything), len(own) - 1)
        shared = np.add.reduceat((own[place] == everything).astype(np.int64), np.cumsum(sizes) - sizes)
        for other in np.flatnonzero(self.similar(shared, sizes + len(own))).tolist():
            if self.group[other] != self.group[pivot]:
                self.link(pivot, other)

    def possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose largest possible overlap with node ``a`` is enough for a link."""
        maps, low, high, spare = self.levels[level]
        common = np.bitwise_count(maps[others] & maps[a]).sum(axis=1).astype(np.int64)
        most = np.minimum(common + np.minimum(spare[others], spare[a]), np.minimum(high[others], high[a]))
        return others[self.similar(most, np.maximum(low[others] + low[a], most + np.maximum(low[others], low[a])))]

    def connected(self, level: int, a: int, b: int) -> bool:
        span = FAN_OUT**level
        ends = self.group[a * span : (a + 1) * span], self.group[b * span : (b + 1) * span]
        return bool((ends[0] == ends[0][0]).all() and (ends[1] == ends[0][0]).all())

    def one_sided(self, level: int, a: int, b: int) -> bool:
        span = FAN_OUT**level
        last = min((b + 1) * span, len(self.sides)) - 1
        return self.sides[0] != self.sides[-1] and self.sides[a * span] == self.sides[last]

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all similar documents (one way to reach each, not all pairs)."""
        count = len(self.sets)
        if count > 2 * FAN_OUT:
            # A few comparisons with everything connect most of a dense group.
            for pivot in np.linspace(0, count - 1, FAN_OUT).astype(int).tolist():
                self.compare_with(pivot)
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            if a != b or level:
                if self.one_sided(level, a, b) or self.connected(level, a, b):
                    continue
            if not level:
                if a != b:
                    both = np.concatenate([self.sets[a], self.sets[b]])
                    both.sort(kind="stable")
                    if self.similar(np.count_nonzero(both[1:] == both[:-1]), len(both)):
                        self.link(a, b)
                continue
            below = len(self.levels[level - 1][0])
            right = np.arange(b * FAN_OUT, min((b + 1) * FAN_OUT, below))
            for child in range(a * FAN_OUT, min((a + 1) * FAN_OUT, below)):
                partners = right[right >= child] if a == b else right
                todo += [(level - 1, child, other) for other in self.possible(level - 1, child, partners).tolist()]
        return self.links


def tree_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) within each (family, tree) of rows with node, settled (its component so far), side and text."""

    def finish(nodes, settled, sides, sets):
        links = SignatureTree(sets, settled, percent, sides).join() if len(nodes) > 1 else []
        return [(nodes[a], nodes[b]) for a, b in links]

    def run(batches):
        held, nodes, settled, sides, sets = None, [], [], [], []
        for batch in batches:
            raw, offsets = ta.text_bytes(batch["text"])
            keys = zip(*(batch[c].to_pylist() for c in ("family", "tree", "node", "settled", "side")))
            links = []
            for low, high in ta.text_slices(offsets):
                part = offsets[low : high + 1]
                found, at = shingles(raw[part[0] : part[-1]], part - part[0], size)
                for k in range(high - low):
                    family, tree, node, component, side = next(keys)
                    if (family, tree) != held:
                        links += finish(nodes, settled, sides, sets)
                        held, nodes, settled, sides, sets = (family, tree), [], [], [], []
                    nodes.append(node)
                    settled.append(component)
                    sides.append(side)
                    sets.append(found[at[k] : at[k + 1]].copy())
            if links:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
        if links := finish(nodes, settled, sides, sets):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    rows = members.select("family", "tree", "node", "settled", "side", "text").repartition("family", "tree")
    return rows.sortWithinPartitions("family", "tree", "node").mapInArrow(run, "a bigint, b bigint")


def in_blocks(members: DataFrame, percent: int, rest: Column) -> tuple[DataFrame, DataFrame]:
    """``members`` with a ``block`` (grade, rest, number) of about ``TREE_SHINGLES`` at most, and all (family, block).

    Sets that link are of the same grade or of neighbouring ones.
    """
    step = 1e-9 - math.log(percent / 100)
    graded = members.withColumns({"grade": F.floor(F.log("n") / step), "rest": rest})
    keys = ["family", "grade", "rest"]
    amounts = graded.groupBy(*keys).agg(F.ceil(F.sum("n") / TREE_SHINGLES).alias("blocks"))
    number = F.pmod(F.xxhash64("node"), "blocks")
    dealt = graded.join(F.broadcast(amounts), keys).withColumn("block", F.struct("grade", "rest", number.alias("number")))
    numbers = amounts.withColumn("number", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return dealt.drop("grade", "rest", "blocks"), numbers.select("family", F.struct("grade", "rest", "number").alias("block"))


def _may_link(a: str, b: str) -> Column:
    return F.abs(F.col(f"{a}.grade") - F.col(f"{b}.grade")) <= 1


def first_trees(large: DataFrame, percent: int) -> DataFrame:
    """One tree for each block of the large families, and in all of them a few members that tie dense groups together."""
    dealt, blocks = in_blocks(large, percent, F.lit(True))
    few = dealt.filter(F.pmod(F.xxhash64("node", F.lit(1)), F.col("trees") * FAN_OUT) == 0)
    guests = few.join(blocks.withColumnRenamed("block", "host"), "family").filter(_may_link("block", "host"))
    guests = guests.filter("block != host").drop("block").withColumnRenamed("host", "block")
    rows = dealt.unionByName(guests)
    return rows.select("family", F.col("block").cast("string").alias("tree"), "node", F.col("node").alias("settled"), F.lit(0).alias("side"), "text")


def second_trees(large: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """One tree for each pair of blocks that may hold links not found yet.

    The largest component of a family needs no comparison within itself.
    """
    settled = large.join(found, "node", "left").withColumn("settled", F.coalesce("component", "node"))
    largest = settled.groupBy("family", "settled").count().groupBy("family")
    largest = largest.agg(F.max_by("settled", F.struct("count", "settled")).alias("largest"))
    settled = settled.join(F.broadcast(largest), "family")
    dealt, blocks = in_blocks(settled, percent, F.col("settled") != F.col("largest"))
    pairs = blocks.withColumnRenamed("block", "a").join(blocks.withColumnRenamed("block", "b"), "family")
    pairs = pairs.filter(_may_link("a", "b") & (F.col("a.rest") | F.col("b.rest")) & (F.col("a") <= F.col("b")))
    tree = F.concat(F.col("a").cast("string"), F.col("b").cast("string"))
    pairs = pairs.select("family", "a", tree.alias("tree"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    pairs = pairs.select("family", "tree", "block", (F.col("block") != F.col("a")).cast("int").alias("side"))
    return dealt.join(pairs, ["family", "block"]).select("family", "tree", "node", "settled", "side", "text")


def near_copies(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: mark, id, n_shingles, component_id, kept.

    Words stand between ASCII white space, A-Z in lower case. Rows link if
    their sets of ``size``-word shingles share ``percent`` of their union; a
    text of fewer words is one shingle. ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks one row of each component. Null and
    empty texts link with nothing, not with each other either. A null id comes
    after all others. ``mark`` is a hash of id and text, so repeated rows share
    it and are kept together. An empty table gives an empty result.
    """
    rows = stored(set_sketches(docs, size, percent, id_column, text_column), "set-sketches")
    same_set = ["digest", "digest2", "n"]
    sets = rows.filter("n > 0").groupBy(*same_set).agg(F.min("mark").alias("node"), F.min("id").alias("least"))
    sets = stored(sets, "distinct-sets")
    firsts = rows.join(sets.select("node"), rows["mark"] == sets["node"], "left_semi").dropDuplicates(["mark"])
    family = families(firsts.select(F.col("mark").alias("node"), "n", "sketch", "bands"))
    family = sets.select("node", "n").join(family, "node")
    trees = family.groupBy("family").agg(F.ceil(F.sum("n") / TREE_SHINGLES).alias("trees"))
    texts = docs.select(F.xxhash64(id_column, text_column).alias("node"), F.col(text_column).alias("text"))
    family = family.join(trees, "family").select("node", "n", "family", "trees")
    members = stored(texts.join(family, "node"), "family-texts")

    whole = {"tree": F.lit(""), "settled": F.col("node"), "side": F.lit(0)}
    dealt = members.filter("trees > 1")
    several = bool(dealt.head(1))
    first = members.filter("trees = 1").withColumns(whole).select("family", "tree", "node", "settled", "side", "text")
    links = stored(tree_links(first.union(first_trees(dealt, percent)) if several else first, size, percent), "tree-links")
    found = stored(components(links), "tree-components")
    if several:
        again = tree_links(second_trees(dealt, found, percent), size, percent)
        found = stored(components(links.union(again)), "tree-components")

    named = sets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(
        F.min("least").alias("component_id"), F.min_by("node", F.struct(F.col("least").isNull(), "least", "node")).alias("keeper")
    )
    named = named.join(least, "component").select(*same_set, "component_id", "keeper")
    linked = rows.filter("n > 0").select("mark", "id", *same_set).join(named, same_set)
    first_copy = linked.filter(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("keeper").agg(F.min("mark").alias("first"))
    linked = linked.join(first_copy, "keeper").select(
        "mark", "id", F.col("n").alias("n_shingles"), "component_id", (F.col("mark") == F.col("first")).alias("kept")
    )
    return linked.union(rows.filter("n = 0").select("mark", "id", "n", "id", F.lit(True)))


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all its columns; the smallest id stays."""
    mark = free_name(docs, "mark")
    kept = near_copies(docs, size, percent).filter("kept").select(F.col("mark").alias(mark)).distinct()
    marked = docs.withColumn(mark, F.xxhash64("doc_id", "text"))
    alone = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")) == 0
    staying = marked.join(kept, mark, "left_semi")
    return staying.filter(~alone).dropDuplicates([mark]).union(staying.filter(alone)).select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent the same."""
    found = near_copies(documents(spark, folder), size=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
