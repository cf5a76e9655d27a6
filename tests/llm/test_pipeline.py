"""The corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickstats.llm import exact_copies, near_copies, quality
from clickstats.llm.labelled import training_sample
from clickstats.llm.storage import free_name

CLASHING = ["_mark", "mark", "_id", "own_id", "_plain", "digest", "length", "check", "component"]
SCHEMA = "doc_id bigint, text string, " + ", ".join(f"{name} string" for name in CLASHING)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts are prose, poor ones shout; some good ones are copied, changed a little, or hold a benchmark item."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(400)]

    def prose(count):
        return " ".join(draw.choices(words, k=count)).capitalize() + "."

    item = prose(30)
    good = [prose(80) for _ in range(120)]
    good += [good[0], good[1].replace(" ", "  ", 5), good[2] + " More.", f"{prose(60)} {item}"]
    texts = good + ["BUY NOW !!! " * draw.randrange(5, 20) + str(n) for n in range(80)] + [None, ""]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, text, *CLASHING) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n < len(good)), 0) for n in range(len(texts) - 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i1", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, len(good)


def test_each_stage_drops_what_it_should(spark, tables):
    folder, good = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", *CLASHING]
        rows = docs.collect()
        assert all(list(r)[2:] == CLASHING for r in rows)
        gone.append(left - {r["doc_id"] for r in rows})
        left -= gone[-1]
    # Texts without words have no label to learn from and may go or stay.
    assert gone[0] - {good + 80, good + 81} == set(range(good, good + 80))
    assert gone[1] - {good + 80, good + 81} == {120, 121}
    assert gone[2] in ({2}, {122}) and gone[3] == {123}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == left


def test_extra_columns_keep_their_values(spark):
    rows = [(n, text, *[f"{c} {n}" for c in CLASHING]) for n, text in enumerate(["a b c d e f", "a b c d e f", "other words", None])]
    docs = spark.createDataFrame(rows, SCHEMA)
    for kept in (exact_copies.without_exact_copies(docs), near_copies.without_near_copies(docs)):
        assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2], rows[3]]
    labels = spark.createDataFrame([(n, 1) for n in range(4)], "doc_id bigint, quality int")
    assert training_sample(docs, labels, "quality", 100).columns == ["text", "label"]
    assert free_name(docs, "Mark") == "Mark_"


def test_poor_phrases_of_good_words(spark):
    """The same words make good and poor texts; only their order tells them apart."""
    draw = random.Random(3)

    def text(poor):
        pairs = [("red", "green"), ("blue", "black"), ("white", "pink")]
        return " ".join(" ".join(reversed(p) if poor else p) for p in draw.choices(pairs, k=30))

    rows = [(text(n % 2 == 0), n % 2) for n in range(300)]
    weights = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    tests = spark.createDataFrame([(n, text(n % 2 == 0)) for n in range(40)], "doc_id int, text string")
    assert all((r["score"] > 0.5) == (r["id"] % 2 == 1) for r in quality.score_quality(tests, weights).collect())
