"""Compress vectors to short codes: each part becomes the index of a codebook entry.

Vectors of integers are cut into equal parts, and every part position has its
own codebook, fitted by rounds of assigning parts to their nearest entry and
moving entries to the mean of their parts. All arithmetic is on whole numbers,
so the result does not depend on how rows are dealt to tasks.

Rounds do not visit every part. Each task keeps metric trees over its parts,
built from the middle out: anchors claim the points nearest to them, close
anchors are joined into larger balls, and crowded ones are divided further.
A ball caches the sum and number of its points. Going down a tree, a ball
inherits its parent's list of entries that may be nearest to some of its points
and drops those that the ball's radius rules out. A ball with one entry left
counts for that entry as a whole.

Rows are left out if their vector is null, holds null or non-finite components
or has another length than most (of equally common lengths, the longest that
divides into parts). Components beyond 2,048 in size count as 2,048, so that
sums stay exact. Repeated rows each get a code, null labels form one group, an
empty table gives an empty one, and other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm.storage import stored
from clickstats.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 1 << 23

# Vectors in one set of trees, points in a ball that is not divided further.
TREE_ROWS, LEAF = 4096, 48

# Arrays of one set of trees: per ball its part position, sum and number of points, radius, first child
# (-1: none; the second follows it) and range of points; per point its components and its vector's row.
TREE_ARRAYS = {
    "part": "<i4", "sums": "<i8", "count": "<i8", "radius": "<f8", "child": "<i4", "begin": "<i4", "end": "<i4",
    "points": "<i4", "row": "<i4",
}
TREES = "vec_id array<{id}>, label array<{label}>, " + ", ".join(f"`{name}` binary" for name in TREE_ARRAYS)


def usable(rows: DataFrame, parts: int = PARTS) -> tuple[DataFrame, int]:
    """(vec_id, embedding, label) of the rows with a vector that can be coded, and its length (0: none)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").filter(finite)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().filter((F.col("n") > 0) & (F.col("n") % parts == 0))
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    length = common["n"] if common else 0
    return rows.filter(F.size("embedding") == length), length


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def anchored(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Rows of ``points`` in groups around up to ``count`` anchors.

    Each new anchor is the point furthest from its own anchor. It takes over
    points nearer to itself, which can only be those further from their anchor
    than half the way between both anchors.
    """
    anchors = points[:1]
    owner = np.zeros(len(points), np.int64)
    away = distances(points, anchors[0])
    while len(anchors) < count:
        furthest = int(away.argmax())
        if away[furthest] == 0:
            break
        new = points[furthest]
        near = np.flatnonzero(away > distances(anchors, new)[owner] / 2)
        reach = distances(points[near], new)
        moved = reach < away[near]
        owner[near[moved]], away[near[moved]] = len(anchors), reach[moved]
        anchors = np.concatenate([anchors, new[None]])
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.cumsum(np.bincount(owner))[:-1])


def joined(points: np.ndarray, groups: list[np.ndarray]) -> list:
    """Groups nested in pairs, each time the two whose common ball is smallest; [left, right] or a group."""
    balls: list = list(groups)
    count = np.array([len(g) for g in groups], float)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([distances(points[g], c).max() for g, c in zip(groups, centre)])

    def common(at: int) -> np.ndarray:
        """Radius of the ball around ball ``at`` and each other one."""
        apart, share = distances(centre, centre[at]), count / (count + count[at])
        size = np.maximum(apart * share + radius[at], apart * (1 - share) + radius)
        size[at] = np.inf
        return np.where(count > 0, size, np.inf)

    size = np.array([common(at) for at in range(len(balls))])
    for _ in range(len(balls) - 1):
        a, b = map(int, np.unravel_index(size.argmin(), size.shape))
        radius[a] = size[a, b]
        centre[a] = (centre[a] * count[a] + centre[b] * count[b]) / (count[a] + count[b])
        count[a], count[b] = count[a] + count[b], 0
        balls[a], balls[b] = [balls[a], balls[b]], None
        size[b, :] = size[:, b] = np.inf
        size[a, :] = size[:, a] = common(a)
    return balls[int(count.argmax())]


def nested(points: np.ndarray, rows: np.ndarray):
    """One tree over ``rows``: a leaf's rows, or [left, right]."""
    if len(rows) <= LEAF:
        return rows
    groups = anchored(points[rows], int(len(rows) ** 0.5))
    if len(groups) == 1:
        return rows
    return divided(points, joined(points, [rows[g] for g in groups]))


def divided(points: np.ndarray, ball):
    """``ball`` with its crowded groups turned into trees of their own."""
    return [divided(points, half) for half in ball] if isinstance(ball, list) else nested(points, ball)


def leaf_rows(ball) -> Iterator[np.ndarray]:
    if isinstance(ball, list):
        for half in ball:
            yield from leaf_rows(half)
    else:
        yield ball


def build_trees(vectors: np.ndarray, parts: int = PARTS) -> dict[str, np.ndarray]:
    """The arrays of one tree for each part position over whole-number ``vectors``; the roots come first."""
    cut = vectors.reshape(len(vectors), parts, -1)
    balls, found = [], {name: [] for name in TREE_ARRAYS}
    for part in range(parts):
        tree = nested(cut[:, part].astype(float), np.arange(len(vectors)))
        rows = np.concatenate(list(leaf_rows(tree)))
        found["row"].append(rows)
        found["points"].append(cut[rows, part])
        balls.append((part, tree, part * len(vectors)))
    points = np.concatenate(found["points"])
    for part, tree, begin in balls:  # grows while it is read: children follow their parents
        halves = tree if isinstance(tree, list) else []
        size = sum(map(len, leaf_rows(tree)))
        held = points[begin : begin + size]
        sums = held.sum(axis=0)
        values = part, sums, size, distances(held, sums / size).max(), len(balls) if halves else -1, begin, begin + size
        for name, value in zip(TREE_ARRAYS, values):
            found[name].append(value)
        for half in halves:
            balls.append((part, half, begin))
            begin += sum(map(len, leaf_rows(half)))
    found |= {"points": points, "row": np.concatenate(found["row"])}
    return {name: np.asarray(found[name]).astype(kind) for name, kind in TREE_ARRAYS.items()}


def nearest(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls owned by one entry with that entry, and the remaining points with theirs.

    ``books`` has the entries of each part position. Of equally near entries the first counts.
    """
    parts, entries, _ = books.shape
    # An entry equal to an earlier one is never the first of the nearest.
    same = (books[:, :, None] == books[:, None]).all(axis=-1)
    maybe = same.argmax(axis=-1) == np.arange(entries)
    balls, owned, owners, loose, lists = np.arange(parts), [], [], [], []
    apart = np.sqrt(((books[:, :, None] - books[:, None]).astype(float) ** 2).sum(axis=-1))
    while len(balls):
        part, at = trees["part"][balls], np.arange(len(balls))
        centre = trees["sums"][balls] / trees["count"][balls, None]
        far = ((centre[:, None] - books[part]) ** 2).sum(axis=-1)
        best = np.where(maybe, far, np.inf).argmin(axis=1)
        # Points of the ball are nearer to ``best`` if the ball lies on its side of the plane between both.
        between = apart[part, best]
        spare = far - far[at, best][:, None] - 2 * trees["radius"][balls, None] * between
        maybe = maybe & (spare <= 1e-9 * (far + between**2 + 1))
        maybe[at, best] = True
        whole = maybe.sum(axis=1) == 1
        leaf = ~whole & (trees["child"][balls] < 0)
        owned.append(balls[whole])
        owners.append(best[whole])
        loose.append(balls[leaf])
        lists.append(maybe[leaf])
        inner = ~whole & ~leaf
        child = trees["child"][balls[inner]].astype(np.int64)
        balls, maybe = np.concatenate([child, child + 1]), np.concatenate([maybe[inner], maybe[inner]])
    leaves, lists = np.concatenate(loose), np.concatenate(lists)
    points = spans(trees["begin"][leaves], trees["end"][leaves])
    leaf = np.repeat(np.arange(len(leaves)), trees["end"][leaves] - trees["begin"][leaves])
    chosen = np.zeros(len(points), np.int64)
    for low in range(0, len(points), 1 << 14):
        some = slice(low, low + (1 << 14))
        far = squares(trees["points"][points[some]][:, None], books[trees["part"][leaves[leaf[some]]]])
        chosen[some] = np.where(lists[leaf[some]], far, np.iinfo(np.int64).max).argmin(axis=1)
    return np.concatenate(owned), np.concatenate(owners), points, chosen


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points.astype(np.int64) - entries) ** 2).sum(axis=-1)


def spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places of the ranges behind each other."""
    length = (end - begin).astype(np.int64)
    return np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length)


def forest(vectors: DataFrame, length: int, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """Trees over the vectors, stored: one row per ``TREE_ROWS`` vectors of a task at most."""
    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(low, TREE_ROWS)
                flat = part["embedding"].flatten().to_numpy(zero_copy_only=False)
                trees = build_trees(whole_numbers(flat.reshape(-1, length), scale), parts)
                lists = [pa.array([part[name].to_pylist()], pa.list_(part[name].type)) for name in ("vec_id", "label")]
                arrays = [pa.array([trees[name].tobytes()], pa.binary()) for name in TREE_ARRAYS]
                yield pa.record_batch(lists + arrays, ["vec_id", "label", *TREE_ARRAYS])

    schema = TREES.format(id=kinds["vec_id"], label=kinds["label"])
    return stored(vectors.mapInArrow(run, schema), "vector-trees")


def stored_trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, dict[str, np.ndarray]]]:
    """Each row of ``forest`` with its arrays."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at] for name in batch.schema.names}
            trees = {name: np.frombuffer(row[name].as_py(), kind) for name, kind in TREE_ARRAYS.items() if name in row}
            wide = {name: trees[name].reshape(-1, width) for name in ("sums", "points")}
            yield row, trees | wide


def moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry at the mean of its parts, rounded down.

    Each task returns one sum for each component, which Spark adds up, so the
    driver gets as many numbers as the codebooks have.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for _, tree in stored_trees(batches, width):
            balls, owners, points, chosen = nearest(tree, books)
            sums = np.column_stack([tree["sums"], tree["count"]])
            np.add.at(total, (tree["part"][balls], owners), sums[balls])
            part = points // (len(tree["points"]) // parts)
            ones = np.ones((len(points), 1), np.int64)
            np.add.at(total, (part, chosen), np.column_stack([tree["points"][points].astype(np.int64), ones]))
        flat = total.reshape(-1)
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "value"])

    cells = trees.select(*[name for name in TREE_ARRAYS if name != "row"]).mapInArrow(run, "cell bigint, value bigint")
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    counts = total[:, :, width:]
    return np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), books)


def coded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, codes, error): one byte for each part, and the squared distance to the entries."""
    parts, _, width = books.shape
    kinds = {name: trees.schema[name].dataType.elementType.simpleString() for name in ("vec_id", "label")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tree in stored_trees(batches, width):
            balls, owners, points, chosen = nearest(tree, books)
            begin, end = tree["begin"][balls], tree["end"][balls]
            entry = np.zeros(len(tree["points"]), np.int64)
            entry[spans(begin, end)] = np.repeat(owners, end - begin)
            entry[points] = chosen
            size = len(entry) // parts
            part = np.arange(len(entry)) // size
            codes, error = np.zeros((size, parts), np.uint8), np.zeros(size, np.int64)
            codes[tree["row"], part] = entry
            np.add.at(error, tree["row"], squares(tree["points"], books[part, entry]))
            columns = [row["vec_id"].values, row["label"].values, pa.array([c.tobytes() for c in codes]), pa.array(error)]
            yield pa.record_batch(columns, ["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes binary, error bigint")


def compress(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (see ``coded``), stored, and the codebooks by part, entry and component.

    Codebooks start as the parts of the vectors with the smallest ids, fewer
    than ``entries`` (256 at most) if there are not as many vectors. ``scale``
    turns components into whole numbers.
    """
    vectors, length = usable(rows, parts)
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    start = whole_numbers(np.array([row["embedding"] for row in first]).reshape(len(first), length), scale)
    books = start.reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if not first:
        empty = vectors.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return empty.limit(0), books
    trees = forest(vectors, length, parts, scale)
    for _ in range(rounds):
        books = moved(trees, books)
    return stored(coded(trees, books), "vector-codes"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed by label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
