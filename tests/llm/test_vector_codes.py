"""Vector codes equal a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from clickstats.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string, part int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, by comparing all parts with all entries in plain Python."""
    kept = {}
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == 16 and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = [math.floor(4096 * x) for x in np.float32(vector).tolist()]
    width = 16 // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[list(cut[i][p]) for i in sorted(cut)[:entries]] for p in range(parts)]

    def choice(part, piece):
        far = [sum((a - b) ** 2 for a, b in zip(piece, entry)) for entry in books[part]]
        return min(far), far.index(min(far))

    for _ in range(rounds):
        held = [[[] for _ in books[p]] for p in range(parts)]
        for pieces in cut.values():
            for p, piece in enumerate(pieces):
                held[p][choice(p, piece)[1]].append(piece)
        for p in range(parts):
            books[p] = [[sum(c) // len(c) for c in zip(*h)] if h else e for h, e in zip(held[p], books[p])]
    codes = {}
    for i, pieces in cut.items():
        found = [choice(p, piece) for p, piece in enumerate(pieces)]
        codes[i] = bytes(c for _, c in found), sum(e for e, _ in found)
    return codes, books


def made_up_vectors(count, seed):
    """Vectors made up for the test: loose clusters, exact copies, and some that cannot be coded."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(16)] for _ in range(5)]
    rows = []
    for i in range(count):
        vector = [x + draw.gauss(0, 0.05) for x in centres[i % 5]]
        if i % 4 == 0:
            vector = centres[0]
        elif i % 50 == 7:
            vector = draw.choice([None, [], [0.5] * 8, [None] * 16, [math.nan] * 16, [math.inf] * 16])
        rows.append((i * 3 + 1, vector, i % 3 or None, "x", i))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("count", [1, 9, 700])
def test_codes_equal_the_plain_version(spark, count, monkeypatch):
    rows = made_up_vectors(count, seed=count)
    got, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in got.collect()} == want


def test_trees_equal_direct_comparison():
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(c, 30, (900, 16)) for c in (0, 500, -700)] + [np.zeros((400, 16))]).astype(int)
    trees = vector_codes.build_trees(vectors)
    books = vectors[draw.integers(0, len(vectors), 16)].reshape(16, 8, 2).transpose(1, 0, 2).copy()
    books[:, 5] = books[:, 2]
    balls, owners, points, chosen = vector_codes.nearest(trees, books)
    entry = np.full(len(trees["points"]), -1)
    entry[points] = chosen
    for ball, owner in zip(balls, owners):
        entry[trees["begin"][ball] : trees["end"][ball]] = owner
    part = np.repeat(np.arange(8), len(vectors))
    far = ((trees["points"][:, None] - books[part]) ** 2).sum(axis=-1)
    assert (entry == far.argmin(axis=1)).all()
    assert len(points) < len(entry) / 2


def test_labels_and_empty_tables(spark, tmp_path):
    rows = made_up_vectors(60, seed=2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    labels, sums = {r[0]: r[2] for r in rows}, {}
    for r in got:
        sums[labels[r["vec_id"]]] = sums.get(labels[r["vec_id"]], 0) + r["error"]
    assert len(got) == len(plain_codes(rows)[0])
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] and len(r["code"]) == 16 for r in got)
    spark.createDataFrame([(1, None, None, "", 1)], SCHEMA).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert vector_codes.vector_codes(spark, str(tmp_path / "none")).collect() == []
