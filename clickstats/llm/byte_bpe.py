"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces by a pattern, and each piece's bytes are merged
pair by pair, always the leftmost pair of the lowest rank. A segment tree over
the piece's byte positions holds the rank of the pair that begins at each
position, so its root names the next merge. A merge changes three positions at
most (the pair itself, its right half and its live left neighbour), each an
update of logarithmic cost, so a piece of any length takes n log n steps.

Texts repeat their pieces, so a task merges each distinct one once. Short
pieces are merged together: their trees lie side by side in one array, and each
step does the next merge of all of them.

Null and empty texts have no tokens. Repeated rows are encoded each for itself,
an empty table gives an empty one, and columns beyond those named are not read.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm.storage import documents

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rank of a position where no pair begins.
NO_PAIR = 1 << 31
# Pieces of up to this many bytes are merged together.
SHORT = 256
# Array cells, characters and table entries that a task works on at a time.
CELLS, CHARACTERS, KNOWN_PIECES = 1 << 21, 1 << 20, 1 << 20


class Vocabulary:
    """Token bytes, their ranks, and the rank that each pair of tokens merges to."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.sort(np.fromiter(pairs, np.int64, len(pairs)))
        self.pair_ranks = np.array([pairs[key] for key in self.pair_keys.tolist()], np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's token, ``NO_PAIR`` where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_long(piece: bytes, vocab: Vocabulary) -> bytes:
    """The packed ids of one piece, from a segment tree in a plain list."""
    count = len(piece)
    width = 1 << (count - 1).bit_length()
    ids = vocab.byte_ranks[np.frombuffer(piece, np.uint8)].tolist()
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    # A leaf is rank * width + position, so the minimum is the leftmost of the lowest rank.
    nothing = NO_PAIR * width
    rank_of = vocab.pairs.get

    def leaf(at: int) -> int:
        rank = rank_of(ids[at] << 32 | ids[after[at]]) if after[at] < count else None
        return nothing if rank is None else rank * width + at

    tree = [nothing] * width + [leaf(at) for at in range(count)] + [nothing] * (width - count)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            node >>= 1
            low, high = tree[2 * node], tree[2 * node + 1]
            value = low if low < high else high
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] < nothing:
        rank, at = divmod(tree[1], width)
        gone = after[at]
        ids[at], ids[gone] = rank, -1
        after[at] = after[gone]
        if after[at] < count:
            before[after[at]] = at
        update(gone, nothing)
        update(at, leaf(at))
        if before[at] >= 0:
            update(before[at], leaf(before[at]))
    left = np.array(ids, np.int64)
    return left[left >= 0].astype("<u4").tobytes()


def merge_short(pieces: list[bytes], width: int, vocab: Vocabulary) -> list[bytes]:
    """The packed ids of pieces of at most ``width`` (a power of two) bytes, one segment tree each."""
    count = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    row = np.repeat(np.arange(count), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # One column more than positions: the place behind a piece's end, which holds no token.
    ids = np.full((count, width + 1), -1, np.int64)
    ids[row, column] = vocab.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, width + 2), (count, 1))
    after[:, width] = width
    before = np.tile(np.arange(-1, width), (count, 1))
    nothing = NO_PAIR * width

    tree = np.full((count, 2 * width), nothing, np.int64)
    paired = column + 1 < lengths[row]
    r, c = row[paired], column[paired]
    ranks = vocab.merged(ids[r, c], ids[r, c + 1])
    tree[r, width + c] = np.where(ranks < NO_PAIR, ranks * width + c, nothing)
    half = width
    while half > 1:
        tree[:, half // 2 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
        half //= 2

    def leaves(r: np.ndarray, at: np.ndarray) -> np.ndarray:
        right = ids[r, after[r, at]]
        ranks = np.where(right >= 0, vocab.merged(ids[r, at], np.maximum(right, 0)), NO_PAIR)
        return np.where(ranks < NO_PAIR, ranks * width + at, nothing)

    r = np.arange(count)
    while len(r := r[tree[r, 1] < nothing]):
        rank, at = np.divmod(tree[r, 1], width)
        gone = after[r, at]
        ids[r, at], ids[r, gone] = rank, -1
        after[r, at] = follower = after[r, gone]
        before[r, follower] = at
        tree[r, width + gone] = nothing
        tree[r, width + at] = leaves(r, at)
        previous = before[r, at]
        has = previous >= 0
        tree[r[has], width + previous[has]] = leaves(r[has], previous[has])
        rows, nodes = np.concatenate([r, r, r[has]]), np.concatenate([gone, at, previous[has]]) + width
        for _ in range(width.bit_length() - 1):
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    live = ids >= 0
    data = ids[live].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [data[low:high] for low, high in zip([0, *ends], ends)]


class Encoder:
    """Packed ids of texts, with a table of the pieces that one task has met."""

    def __init__(self, vocab: Vocabulary, pattern: str = SPLIT):
        self.vocab = vocab
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        groups: dict[int, list[str]] = {}
        for piece in pieces.difference(self.known):
            data = piece.encode()
            rank = self.vocab.ranks.get(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > SHORT:
                self.known[piece] = merge_long(data, self.vocab)
            else:
                groups.setdefault(1 << (len(data) - 1).bit_length(), []).append(piece)
        for width, group in groups.items():
            for at in range(0, len(group), max(CELLS // width, 1)):
                part = group[at : at + CELLS // width]
                self.known.update(zip(part, merge_short([p.encode() for p in part], width, self.vocab)))

    def _packed(self, texts: list[list[str]]) -> list[bytes]:
        self._learn(set(chain.from_iterable(texts)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            if size + len(text) > CHARACTERS and waiting:
                yield from self._packed(waiting)
                waiting, size = [], 0
            if len(text) <= CHARACTERS:
                waiting.append(self.split.findall(text))
                size += len(text)
                continue
            # A long text's pieces are made and encoded a block at a time.
            found, parts = self.split.finditer(text), []
            while block := [m.group() for m in islice(found, CHARACTERS // 4)]:
                parts += self._packed([block])
            yield b"".join(parts)
        yield from self._packed(waiting)


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, so that results leave the worker before all of a batch is done."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT) -> DataFrame:
    """(doc_id, n_tokens, ids) of every text; ``ids`` packs little-endian 32-bit integers.

    ``ranks_path`` is a file of base64 tokens and ranks that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary(ranks_path), pattern)
        for batch in small(batches):
            ids = list(encoder.encode(text.as_py() for text in batch["text"]))
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.record_batch([batch["doc_id"], counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column ``bytes``: what the packed ``ids`` stand for, as ``encode`` returns them.

    Null ids give no bytes, and an id that is not in the vocabulary makes the whole value null.
    """

    def unpacked(ids: bytes | None, tokens: dict[int, bytes]) -> bytes | None:
        try:
            return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
        except KeyError:
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks_path).tokens
        for batch in small(batches):
            data = pa.array([unpacked(ids.as_py(), tokens) for ids in batch["ids"]], pa.binary())
            yield pa.record_batch([*batch.columns, data], [*batch.schema.names, "bytes"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary, bytes binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(documents(spark, folder), path), path)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )
