"""Whole Arrow batches of text as numpy arrays: bytes, words and word hashes.

A batch is one byte array plus the offset at which each text starts, so words
of thousands of texts are found and hashed by a few array operations. Null
texts are empty. Work runs over slices of bounded size, however long a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between ASCII white space (space, tab to carriage return).
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Words of ASCII letters and digits and of anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(BASE, 2 * SLICE)
_INVERSES = _powers(_INVERSE, 2 * SLICE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Bound the bytes of one Arrow batch, so long texts do not pile up in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words come before each text's first one."""
    inside = kind[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    # Words end with their text, even without a separator behind them.
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order of their starts."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = int(np.searchsorted(starts, low + SLICE))
        high = int(ends[at:stop].max())
        if high - low > 2 * SLICE - 1:
            # A span beyond the tables of powers: hash this one span piece by piece.
            long_one = at + int(np.argmax(ends[at:stop] - starts[at:stop]))
            if long_one > at:
                stop = long_one
                high = int(ends[at:stop].max())
            if high - low > 2 * SLICE - 1:
                out[at] = _long_hash(raw[low : int(ends[at])])
                at += 1
                continue
        part = _BYTE_CODES[raw[low:high]]
        part *= _POWERS[: high - low]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        first = starts[at:stop] - low
        out[at:stop] = (sums[ends[at:stop] - low] - sums[first]) * _INVERSES[first]
        at = stop
    return mix(out)


def _long_hash(span: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(span), SLICE):
        piece = _BYTE_CODES[span[at : at + SLICE]]
        total += int(np.sum(piece * _POWERS[: len(piece)], dtype=np.uint64)) * scale
        scale = scale * pow(BASE, SLICE, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values."""
    count = max(len(words) - size + 1, 0)
    out = words[:count].copy()
    for step in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[step : step + count]
    return mix(out)


def text_slices(offsets: np.ndarray, most_bytes: int = 4 * SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``most_bytes`` each (a longer text stands alone)."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with a function from one record batch to one table (or None)."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                table = function(batch)
                if table is not None:
                    yield from table.to_batches()

    return df.mapInArrow(run, schema)


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every place on where they fit."""
    count = max(len(raw) - size + 1, 0)
    out = np.empty(count, dtype=np.uint64)
    for low in range(0, count, SLICE):
        high = min(low + SLICE, count)
        part = _BYTE_CODES[raw[low : high + size - 1]]
        part *= _POWERS[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        out[low:high] = (sums[size:] - sums[:-size]) * _INVERSES[: high - low]
    return mix(out)
