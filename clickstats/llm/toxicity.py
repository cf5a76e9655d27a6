"""Toxic texts by a small convolutional classifier over hashed word embeddings.

Filters one, two and three words wide slide over a text. Each filter's largest
response (and 0) goes into a logistic output. The network is trained in numpy
on a bounded sample. A threshold per language, guessed from a text's function
words, then shifts the output so that 0.5 is the border in each language.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.labelled import id_remainder, training_sample
from clickstats.llm.storage import documents
from clickstats.sources.tables import read_table

ROWS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

# Frequent function words that tell the languages apart; any other text is "other".
FUNCTION_WORDS = {
    "de": "und der die das ist nicht mit von zu den ein im",
    "en": "the and of to is that it was for with this are",
    "es": "el los las una por que y con para del se lo",
    "fr": "et les des est dans une du qui pour pas sur le",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]


def _hashes(text: str) -> np.ndarray:
    raw, offsets = ta.text_bytes(pa.array([text]))
    starts, ends, _ = ta.word_bounds(raw, offsets, ta.ALPHANUMERIC)
    return ta.span_hashes(raw, starts, ends)


def _language_table() -> np.ndarray:
    table = np.full(1 << 16, len(FUNCTION_WORDS), dtype=np.uint8)
    for code, words in enumerate(FUNCTION_WORDS.values()):
        table[_hashes(words) >> np.uint64(48)] = code
    return table


_WORD_LANGUAGE = _language_table()


def hashed_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding row of each word, offset of each text's first word, and each text's language number."""
    starts, ends, first = ta.word_bounds(raw, offsets, ta.ALPHANUMERIC)
    hashes = ta.span_hashes(ta.LOWER[raw], starts, ends)
    spoken = _WORD_LANGUAGE[hashes >> np.uint64(48)]
    votes = np.empty((len(FUNCTION_WORDS), len(first) - 1), dtype=np.int64)
    for code in range(len(FUNCTION_WORDS)):
        counts = np.zeros(len(spoken) + 1, dtype=np.int64)
        np.cumsum(spoken == code, out=counts[1:])
        votes[code] = counts[first[1:]] - counts[first[:-1]]
    language = np.where(votes.max(axis=0) > 0, votes.argmax(axis=0), len(FUNCTION_WORDS))
    return (hashes & np.uint64(ROWS - 1)).astype(np.int32), first, language


class TextFilters:
    """The network: embeddings, one filter bank per width, and a logistic output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.embeddings = np.zeros((ROWS, DIMENSIONS), dtype=np.float32)
        self.filters = [draw.normal(0, 0.4, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.abs(draw.normal(0, 0.5, len(WIDTHS) * FILTERS)).astype(np.float32)
        self.bias = np.float32(-1.0)
        self.shift = np.zeros(len(LANGUAGES))

    def responses(self, words: np.ndarray, bank: np.ndarray) -> np.ndarray:
        """Each filter's response at every place where it fits."""
        count = len(words) - len(bank) + 1
        seen = self.embeddings[words]
        out = seen[:count] @ bank[0]
        for step in range(1, len(bank)):
            out += seen[step : step + count] @ bank[step]
        return out

    def train(self, examples: list[tuple[np.ndarray, int]], passes: int = 3, rate: float = 0.08) -> None:
        """Adagrad on the log loss; positives weigh as much in total as half the negatives.

        Output weights stay positive: harmless words in a long text cannot outweigh a toxic one.
        """
        draw = np.random.default_rng(5)
        used = np.unique(np.concatenate([words for words, _ in examples])) if examples else []
        self.embeddings[used] = draw.normal(0, 0.1, (len(used), DIMENSIONS))
        positives = sum(label for _, label in examples)
        weight = max(1.0, 0.5 * (len(examples) - positives) / max(positives, 1))
        grown = [np.full_like(x, 1e-3) for x in (self.embeddings, *self.filters, self.output)]
        bias_grown = 1e-3

        def step(target, past, gradient):
            past += gradient * gradient
            target -= rate * gradient / np.sqrt(past)

        touched = np.zeros(ROWS, dtype=bool)
        for _ in range(passes):
            for k in draw.permutation(len(examples)):
                words, label = examples[k]
                peaks, places = np.zeros(len(self.output), np.float32), []
                for b, bank in enumerate(self.filters):
                    if len(words) < len(bank):
                        places.append(None)
                        continue
                    found = self.responses(words, bank)
                    at = found.argmax(axis=0)
                    places.append(at)
                    peaks[b * FILTERS : (b + 1) * FILTERS] = found[at, np.arange(FILTERS)]
                active = peaks > 0
                peaks *= active
                error = 1 / (1 + np.exp(-np.clip(self.output @ peaks + self.bias, -30, 30))) - label
                error *= weight if label else 1.0
                back = np.float32(error) * self.output * active
                step(self.output, grown[-1], np.float32(error) * peaks)
                np.maximum(self.output, 0.01, out=self.output)
                bias_grown += error * error
                self.bias -= np.float32(rate * error / np.sqrt(bias_grown))
                for b, at in enumerate(places):
                    part = back[b * FILTERS : (b + 1) * FILTERS]
                    if at is None or not part.any():
                        continue
                    bank = self.filters[b]
                    rows = words[at[None, :] + np.arange(len(bank))[:, None]]
                    change = np.einsum("wdf,f->wfd", bank, part).reshape(-1, DIMENSIONS)
                    # The filter's gradient is what it saw at its largest response.
                    step(bank, grown[1 + b], self.embeddings[rows].transpose(0, 2, 1) * part)
                    flat, where = np.unique(rows.ravel(), return_inverse=True)
                    total = np.zeros((len(flat), DIMENSIONS), np.float32)
                    np.add.at(total, where, change)
                    past = grown[0][flat] + total * total
                    grown[0][flat] = past
                    self.embeddings[flat] -= rate * total / np.sqrt(past)
                    touched[flat] = True
        # Words that never moved say nothing: without this their starting noise would add up in long texts.
        self.embeddings[~touched] = 0

    def logits(self, words: np.ndarray, first: np.ndarray, slice_words: int = 1 << 17) -> np.ndarray:
        """The output for many texts, whose words lie behind each other."""
        counts = np.diff(first)
        peaks = np.zeros((len(counts), len(self.output)), dtype=np.float32)
        for b, bank in enumerate(self.filters):
            columns = slice(b * FILTERS, (b + 1) * FILTERS)
            for low in range(0, len(words), slice_words):
                found = self.responses(words[low : low + slice_words + len(bank) - 1], bank)
                high = low + len(found)
                # Texts with a place for the filter in this slice.
                begin, end = np.maximum(first[:-1], low), np.minimum(first[1:] - len(bank) + 1, high)
                texts = np.flatnonzero(begin < end)
                if len(texts):
                    cuts = np.stack([begin[texts], end[texts]], axis=1).ravel() - low
                    cuts = cuts[:-1] if cuts[-1] == len(found) else cuts
                    best = np.maximum.reduceat(found, cuts, axis=0)[::2]
                    peaks[texts, columns] = np.maximum(peaks[texts, columns], best)
        return peaks @ self.output + self.bias

    def calibrate(self, examples: list[tuple[np.ndarray, int]], languages: np.ndarray) -> None:
        """Per language, the threshold with the fewest errors; with few positives, the one for all texts."""
        if not examples:
            return
        first = np.concatenate([[0], np.cumsum([len(words) for words, _ in examples])])
        logits = self.logits(np.concatenate([words for words, _ in examples]), first)
        truth = np.array([label for _, label in examples])

        def threshold(chosen):
            order = np.argsort(logits[chosen])
            values, labels = logits[chosen][order], truth[chosen][order]
            missed = np.concatenate([[0], np.cumsum(labels)])
            wrong = missed + (len(labels) - labels.sum()) - np.concatenate([[0], np.cumsum(1 - labels)])
            best = np.flatnonzero(wrong == wrong.min())
            edges = np.concatenate([[values[0] - 2], (values[1:] + values[:-1]) / 2, [values[-1] + 2]])
            return float(edges[best[len(best) // 2]])

        everywhere = threshold(np.ones(len(truth), bool))
        for code in range(len(LANGUAGES)):
            chosen = languages == code
            self.shift[code] = threshold(chosen) if truth[chosen].sum() >= 20 else everywhere

    def scores(self, column: pa.Array) -> np.ndarray:
        raw, offsets = ta.text_bytes(column)
        out = np.empty(len(offsets) - 1)
        for low, high in ta.text_slices(offsets):
            part = offsets[low : high + 1]
            words, first, language = hashed_words(raw[part[0] : part[-1]], part - part[0])
            out[low:high] = self.logits(words, first) - self.shift[language]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _examples(batch):
    raw, offsets = ta.text_bytes(batch["text"])
    words, languages = [], []
    for low, high in ta.text_slices(offsets):
        part = offsets[low : high + 1]
        hashed, first, language = hashed_words(raw[part[0] : part[-1]], part - part[0])
        words += [hashed[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        languages += language.tolist()
    return pa.table(
        {"words": pa.array(words, pa.binary()), "language": pa.array(languages, pa.int32()), "label": batch["label"]}
    )


def _train_task(batches):
    examples, languages = [], []
    for batch in batches:
        for words, language, label in zip(*(batch[c].to_pylist() for c in ("words", "language", "label"))):
            examples.append((np.frombuffer(words, np.int32), label))
            languages.append(language)
    model = TextFilters()
    # A fifth of the sample finds the thresholds and is not trained on.
    model.train([x for k, x in enumerate(examples) if k % 5])
    model.calibrate(examples[::5], np.array(languages[::5]))
    rows = np.flatnonzero(model.embeddings.any(axis=1)).astype(np.int32)
    kept = (rows, model.embeddings[rows], model.filters, model.output, model.bias, model.shift)
    yield pa.record_batch([pa.array([pickle.dumps(kept)], pa.binary())], ["model"])


def fit(sample: DataFrame) -> TextFilters:
    """Train on (text, label) rows, in one task: the sample must be bounded.

    Without any row the untrained network scores every text alike, below 0.5.
    """
    ta.small_batches(sample.sparkSession)
    rows = ta.map_batches(sample, _examples, "words binary, language int, label int")
    trained = rows.repartition(1).mapInArrow(_train_task, "model binary").collect()
    model = TextFilters()
    if trained:
        at, values, model.filters, model.output, model.bias, model.shift = pickle.loads(trained[0][0])
        model.embeddings[at] = values
    return model


def score_toxicity(docs: DataFrame, model: TextFilters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``; texts from 0.5 on count as toxic.

    Null and empty texts have no filter response and score below 0.5 with any
    model trained on mostly clean texts. An empty table gives an empty result.
    """
    ta.small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batch):
        return pa.table({"id": batch["id"], "score": shared.value.scores(batch["text"])})

    return ta.map_batches(rows, score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str, training_rows: int = 12_000) -> DataFrame:
    """Each document's toxicity score, whether it was held out from training, and the verdict."""
    docs = documents(spark, folder)
    sample = training_sample(docs, read_table(spark, folder, "labels"), "toxic", training_rows)
    return score_toxicity(docs, fit(sample)).select(
        F.col("id").alias("doc_id"),
        (id_remainder("id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
