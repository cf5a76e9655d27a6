"""Text quality by logistic regression over hashed word n-grams.

Features are runs of one to three words, and runs of one to three word shapes
(``Aa`` for a capitalised word, ``=`` for a word repeated from before). They are hashed into
a fixed number of weights, trained with follow-the-regularised-leader updates.
A text's score is the sparse dot product of its mean feature counts with the
weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.labelled import id_remainder, training_sample
from clickstats.llm.storage import documents
from clickstats.sources.tables import read_table

BUCKETS = 1 << 20
SCALE = np.float32(20.0)

# Upper case, lower case, digits and letters beyond ASCII each share one code; the rest stand for themselves.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91], SHAPE[97:123], SHAPE[48:58], SHAPE[128:] = 65, 97, 48, 97


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers, six per word, and the offset of each text's first word."""
    starts, ends, first = ta.word_bounds(raw, offsets, ta.SPACED)
    words = ta.span_hashes(ta.LOWER[raw], starts, ends)
    shape = SHAPE[raw]
    change = np.ones(len(raw), dtype=bool)
    change[1:] = shape[1:] != shape[:-1]
    change[starts] = True
    place = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum(change, out=place[1:])
    shapes = ta.span_hashes(shape[change], place[starts], place[ends])
    if len(words) > 1:
        shapes[1:][words[1:] == words[:-1]] = 61
    mask = np.uint64(BUCKETS - 1)
    out = np.zeros((len(words), 6), dtype=np.int32)
    for column, (values, size) in enumerate((v, n) for v in (words, shapes) for n in (1, 2, 3)):
        grams = ta.ngram_hashes(values, size)
        out[: len(grams), column] = (grams + np.uint64(column)) & mask
        # Runs at the end of a text would reach into the next one: bucket 0 stands for them.
        for back in range(1, size):
            last = first[1:] - back
            out[last[last >= first[:-1]], column] = 0
    return out, first


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3) -> np.ndarray:
    """FTRL-proximal weights (the last one is the bias) from (buckets, values, label)."""
    alpha, beta, l1, l2 = 0.1, 1.0, 0.02, 0.1
    z = np.zeros(BUCKETS + 1)
    n = np.zeros(BUCKETS + 1)

    def weights(at):
        pull = z[at]
        return np.where(
            np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        )

    order = np.random.default_rng(1)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at, values, label = examples[k]
            w = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(w @ values, -30, 30))) - label
            step = error * values
            rate = (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha
            z[at] += step - rate * w
            n[at] += step * step
    return weights(slice(None)).astype(np.float32)


def _examples(batches):
    for batch in batches:
        raw, offsets = ta.text_bytes(batch["text"])
        rows = []
        for low, high in ta.text_slices(offsets):
            part = offsets[low : high + 1]
            buckets, first = features(raw[part[0] : part[-1]], part - part[0])
            for k in range(high - low):
                own = buckets[first[k] : first[k + 1]].ravel()
                at, count = np.unique(own, return_counts=True)
                values = count * (SCALE / max(first[k + 1] - first[k], 1))
                rows.append((at.tobytes(), values.astype(np.float32).tobytes()))
        yield pa.record_batch(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()), batch["label"]],
            ["buckets", "counts", "label"],
        )


def _train_task(batches):
    examples = []
    for batch in batches:
        for at, values, label in zip(*(batch[c].to_pylist() for c in ("buckets", "counts", "label"))):
            examples.append(
                (np.append(np.frombuffer(at, np.int32), BUCKETS), np.append(np.frombuffer(values, np.float32), 1.0), label)
            )
    yield pa.record_batch([pa.array([train(examples).tobytes()], pa.binary())], ["weights"])


def fit(sample: DataFrame) -> np.ndarray:
    """Train on (text, label) rows, in one task: the sample must be bounded.

    Without any row all weights are 0 and every score is 0.5.
    """
    ta.small_batches(sample.sparkSession)
    rows = sample.mapInArrow(_examples, "buckets binary, counts binary, label int")
    # Python sees no batch, and makes no model, if the sample is empty.
    model = rows.repartition(1).mapInArrow(_train_task, "weights binary").collect()
    return np.frombuffer(model[0][0], np.float32) if model else np.zeros(BUCKETS + 1, np.float32)


def text_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    raw, offsets = ta.text_bytes(column)
    out = np.full(len(offsets) - 1, weights[BUCKETS], dtype=np.float64)
    for low, high in ta.text_slices(offsets):
        part = offsets[low : high + 1]
        buckets, first = features(raw[part[0] : part[-1]], part - part[0])
        sums = np.zeros(len(buckets) + 1)
        np.cumsum(weights[buckets].sum(axis=1), out=sums[1:])
        out[low:high] += (sums[first[1:]] - sums[first[:-1]]) * SCALE / np.maximum(np.diff(first), 1)
    return 1.0 / (1.0 + np.exp(-np.clip(out, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``; the score is the probability of good quality.

    Null and empty texts get the score of a text without words. An empty table
    gives an empty result, and further columns are ignored.
    """
    ta.small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batch):
        return pa.table({"id": batch["id"], "score": text_scores(batch["text"], shared.value)})

    return ta.map_batches(rows, score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def without_poor_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    ta.small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(text_scores(batch[text_column], shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)


def model_of(spark: SparkSession, folder: str, training_rows: int = 12_000) -> np.ndarray:
    """Weights learnt from the folder's ``labels``, leaving the held-out fold unseen."""
    labels = read_table(spark, folder, "labels")
    return fit(training_sample(documents(spark, folder), labels, "quality", training_rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, whether it was held out from training, and the verdict."""
    scored = score_quality(documents(spark, folder), model_of(spark, folder))
    return scored.select(
        F.col("id").alias("doc_id"),
        (id_remainder("id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
