"""Encoding equals the tiktoken library, and decoding gives back every text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from clickstats.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.vocabulary(RANKS).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Texts made up for the test: words, runs without spaces, many scripts, white space of all kinds."""
    draw = random.Random(5)
    letters = "aabcdeeilnorst'' \n\t  0123.,!<|>ßéあ漢字กлд🙂‍　\x1c\x85"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(300)]
    return texts + [None, "", " ", "don't", "a" * 3000, "ab" * 200 + " x", "<|endoftext|>", "word " * 500, "漢字" * 400]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = made_up_texts()
    rows = [(n, text, "extra", 1) for n, text in enumerate(texts)] + [(0, texts[0], "extra", 1), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids) and bytes(row["bytes"]).decode() == text


def test_long_text_is_encoded_in_blocks(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHARACTERS", 64)
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 20)
    texts = ["one two  three, " * 40, "short", None, "four five " * 30]
    packed = byte_bpe.Encoder(byte_bpe.vocabulary(RANKS)).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in packed] == [library.encode_ordinary(t or "") for t in texts]


def test_no_rows_and_unknown_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty, RANKS), RANKS).collect() == []
    unknown = np.array([60_000], "<u4").tobytes()
    rows = spark.createDataFrame([(1, 1, bytearray(unknown)), (2, 0, None)], "doc_id int, n_tokens long, ids binary")
    assert {r["doc_id"]: r["bytes"] for r in byte_bpe.decode(rows, RANKS).collect()} == {1: None, 2: bytearray()}
