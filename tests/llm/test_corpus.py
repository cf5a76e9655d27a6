"""Corpus operators against brute-force versions, on small texts made up for these tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstats.llm import backoff, chat, decontamination, exact_copies, licenses, near_copies, packing, quality
from clickstats.llm import repeated_passages, toxicity

SCHEMA = "doc_id bigint, text string, id string, label int"


def made_up_texts() -> list[tuple]:
    """Random words, with copies, near copies, a shared passage, nulls, empty texts and repeated rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=20))
    for k in range(0, 20, 2):
        edited = texts[k].split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [" ".join(edited), texts[k].replace(" ", "  \n"), f"{texts[k + 1]} {passage}"]
    rows = list(enumerate([*texts, None, "", " \t", "Ünï çödé " * 9, "x", "x"]))
    return [(k, text, "extra", 1) for k, text in [*rows, rows[3], rows[3], (None, "no id"), (None, texts[0])]]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_copies(docs, rows, nothing):
    sets = []
    for _, text, *_ in rows:
        words = split_words(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    smallest = {}
    for (k, *_), c in zip(rows, component):
        smallest[c] = min([x for x in (smallest.get(c), k) if x is not None], default=None)
    expected = sorted(((k, len(s), smallest[c]) for (k, *_), s, c in zip(rows, sets, component)), key=str)
    found = near_copies.near_copies(docs).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in found), key=str) == expected
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({c for c, s in zip(component, sets) if s}) + sum(not s for s in sets)
    assert near_copies.near_copies(nothing).count() == 0


def test_families_too_large_for_one_tree(docs, monkeypatch):
    whole = {(r.mark, r.component_id) for r in near_copies.near_copies(docs).collect()}
    monkeypatch.setattr(near_copies, "TREE_SHINGLES", 40)
    assert {(r.mark, r.component_id) for r in near_copies.near_copies(docs).collect()} == whole


def test_no_tree_holds_a_family_without_links(spark, monkeypatch):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(5000)]
    frame = " ".join(draw.choices(words, k=80))
    pages = [f"{frame} {' '.join(draw.choices(words, k=40))}" for _ in range(120)]
    pages += [f"{page} more" for page in pages[:10]]
    docs = spark.createDataFrame([(k, page, "", 0) for k, page in enumerate(pages)], SCHEMA)
    most, link = [], near_copies.tree_links

    def watched(members, size, percent):
        held = members.groupBy("family", "tree").agg(F.sum(F.size(F.split("text", " "))).alias("words"))
        most.append(held.agg(F.max("words")).first()[0])
        return link(members, size, percent)

    monkeypatch.setattr(near_copies, "tree_links", watched)
    monkeypatch.setattr(near_copies, "TREE_SHINGLES", 2000)
    found = {r.id: r.component_id for r in near_copies.near_copies(docs).collect()}
    assert found == {k: k - 120 if k >= 120 else k for k in range(130)}
    # Two blocks, each a little uneven; all pages together have over 15,000 words.
    assert len(most) == 2 and max(most) < 3 * 2000


def test_exact_copies(docs, rows, nothing):
    groups = {}
    for k, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    found = exact_copies.exact_copies(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
    assert exact_copies.without_exact_copies(docs).count() == len(groups)
    assert exact_copies.exact_copies(nothing).count() == 0


def test_repeated_passages(docs, rows, nothing):
    length, owners = repeated_passages.LENGTH, {}
    texts = [(float("inf") if k is None else k, (text or "").encode()) for k, text, *_ in rows]
    for k, text in texts:
        for at in range(len(text) - length + 1):
            run = text[at : at + length]
            owners[run] = min(k, owners.get(run, k))
    expected = []
    for k, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if owners[text[at : at + length]] < k:
                gone[at : at + length] = True
        expected.append((None if k == float("inf") else k, int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g)))
    found = [(r.id, r.n_removed, bytes(r.kept)) for r in repeated_passages.repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert repeated_passages.repeated_passages(nothing).count() == 0


def plain_backoff(rows, order):
    """The model in plain Python: base and full score per text, and the chance of a word after a context."""
    texts = [["<s>"] * (order - 1) + split_words(text) + ["</s>"] for _, text, *_ in rows]
    learnt = [zlib.crc32(str(k).encode()) % 7 != 2 or k is None for k, *_ in rows]
    counts = [Counter() for _ in range(order)]
    contexts = [Counter() for _ in range(order)]
    followers = defaultdict(set)
    for tokens in (tokens for tokens, used in zip(texts, learnt) if used):
        for at in range(order - 1, len(tokens)):
            for level in range(order):
                run = tuple(tokens[at - level : at + 1])
                counts[level][run] += 1
                contexts[level][run[:-1]] += 1
                followers[run[:-1]].add(run[-1])
    models = []
    for level in counts:
        numbers = Counter(level.values())
        models.append(backoff.Discounts([sum(level.values()), len(level), *(numbers[r] for r in range(1, backoff.RARE + 2))]))

    def chance(word, context):
        level, run = len(context), (*context, word)
        count = counts[level][run]
        if not level:
            return float(models[0].shares(np.array(count)))
        if count:
            total = contexts[level][context]
            return float(models[level].discounted(np.array(count))) / (total + (total > backoff.RARE))
        return left_over(context) * chance(word, context[1:])

    @functools.cache
    def left_over(context):
        seen = followers.get(context, ())
        return (1 - sum(chance(w, context) for w in seen)) / (1 - sum(chance(w, context[1:]) for w in seen))

    total, distinct = sum(counts[0].values()), len(counts[0])
    scores = []
    for tokens in texts:
        places = range(order - 1, len(tokens))
        base = sum(math.log10((counts[0][(tokens[at],)] + 1) / (total + distinct + 1)) for at in places)
        scores.append((base, sum(math.log10(chance(tokens[at], tuple(tokens[at - order + 1 : at]))) for at in places)))
    return scores, chance, [run[0] for run in counts[0]], list(contexts[-1])


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_backoff_scores(spark, order):
    draw = random.Random(order)
    # Few words, so that contexts repeat; one context with frequent followers only.
    texts = [" ".join(draw.choices("abcdefghijklmnop", weights=range(1, 17), k=draw.randint(0, 60))) for _ in range(80)]
    rows = list(enumerate([*texts, *["Q r"] * 20, "q z", None, "", "never seen"]))
    rows += [(None, "no id"), rows[3]]
    expected, chance, words, contexts = plain_backoff(rows, order)
    for context in contexts[:50]:
        unknown = chance("in no text", context)
        assert sum(chance(w, context) for w in words) + unknown == pytest.approx(1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = backoff.backoff_scores(docs, order=order).collect()
    found = sorted(((r.id is None, r.id or 0, r.base_score, r.score) for r in found))
    wanted = sorted((k is None, k or 0, *scores) for (k, _), scores in zip(rows, expected))
    assert np.allclose(np.array(found, float), np.array(wanted, float), atol=1e-9)


def test_backoff_without_texts(nothing):
    assert backoff.backoff_scores(nothing).count() == 0


def test_benchmark_passages(spark, docs, rows, nothing):
    items = [(0, " ".join(rows[5][1].split()[:30])), (1, "x"), (2, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.id: r for r in decontamination.contamination(docs, benchmark).collect()}
    expected = min(30, len(rows[5][1].split()))
    assert found[5].n_hit == expected and found[5].contaminated
    assert sum(r.n_hit == 1 and r.n_words == 1 for r in found.values()) == 2
    assert decontamination.contamination(nothing, benchmark).count() == 0
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_packing_plan_uses_every_piece_once():
    draw = np.random.default_rng(2)
    counts = np.bincount(draw.integers(1, 65, 400), minlength=65)
    plan = packing.plan_rows(counts, 64)
    used = np.zeros_like(counts)
    for filling, times in plan:
        assert sum(filling) <= 64
        np.add.at(used, filling, times)
    assert (used == counts).all()
    # No packing needs fewer rows: pieces over half a row never share one, and leave room for the small ones only.
    lengths = np.repeat(np.arange(65), counts)
    least = 0
    for small in range(33):
        large = lengths[lengths > 64 - small]
        half = lengths[(lengths > 32) & (lengths <= 64 - small)]
        rest = lengths[(lengths >= small) & (lengths <= 32)]
        least = max(least, len(large) + len(half) + max(0, -(-int(rest.sum() - (64 * len(half) - half.sum())) // 64)))
    assert least <= sum(times for _, times in plan) <= least + 1


def test_packing_plan_of_tiny_pieces():
    assert packing.plan_rows(np.bincount([1] * 5000, minlength=4097)) == [([1] * 4096, 1), ([1] * 904, 1)]


def test_packing_plan_goes_back_on_a_filling():
    # Three exact rows exist, but the first exact filling around 2130 (1025 and 941) rules them out.
    for k in (1, 2, 7, 1000):
        counts = np.zeros(4097, dtype=np.int64)
        counts[[2130, 1762, 1678, 1025, 941]] = k
        counts[[1393, 983]] = 2 * k
        plan = packing.plan_rows(counts)
        used = np.zeros_like(counts)
        for filling, times in plan:
            assert sum(filling) <= 4096
            np.add.at(used, filling, times)
        assert (used == counts).all() and sum(times for _, times in plan) == 3 * k


def test_packed_documents_hold_all_tokens(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = []
    for name, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            expected.append((name, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    packed = packing.packed_documents(docs, path, 256).collect()
    assert sorted((tuple(r)[:5] for r in packed), key=repr) == sorted(expected, key=repr)
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256
    assert packing.packed_documents(nothing, path).count() == 0


def test_tokenizer_forgets_rare_words(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, large = packing.WordTokenizer(path, most_words=100), packing.WordTokenizer(path)
    texts = [text or "" for _, text, *_ in rows]
    for at in range(0, len(texts), 4):
        raw = [text.encode() for text in texts[at : at + 4]]
        offsets = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), np.uint8)
        for a, b in zip(small.encode(data, offsets), large.encode(data, offsets)):
            assert a.tolist() == b.tolist()
    assert len(small.known) < len(large.known)


def test_tokenizer_learns_a_word_without_many_copies_of_its_table():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def encode(text):
        tokenizer.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))

    encode(" ".join(f"word{n:06}" for n in range(50_000)))
    tracemalloc.start()
    encode("another")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    table = sum(a.nbytes for a in (tokenizer.known, tokenizer.again, tokenizer.starts, tokenizer.ids))
    assert peak < 2 * table


def test_licenses(spark, nothing):
    texts = [(0, "Licensed under the Apache License, Version 2.0", "", 0), (1, None, "", 0), (2, "no CC-BY-ish, but cc by", "", 0)]
    found = {r.id: r for r in licenses.license_scan(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].base_labels, found[0].labels) == (1, 3, "apache", "apache,apache-2.0")
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].labels, found[1].score) == (0, 0, None, "", 0)
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (2, 1, 5)
    assert licenses.license_scan(nothing).count() == 0


@pytest.mark.parametrize(
    "notice, label",
    [
        *[
            (f"// SPDX-License-Identifier: {tag}", label)
            for tag, label in [
                ("AFL-3.0", "afl-3.0"), ("AGPL-3.0-only", "agpl-3.0"), ("Apache-2.0", "apache-2.0"), ("APSL-2.0", "apsl-2.0"),
                ("Artistic-2.0", "artistic-2.0"), ("BSL-1.0", "boost-1.0"), ("BSD-2-Clause", "bsd-2-clause"),
                ("BSD-3-Clause", "bsd-3-clause"), ("CC-BY-4.0", "cc-by,cc-by-4.0"), ("CC-BY-NC-4.0", "cc-by,cc-by-nc-4.0"),
                ("CC-BY-NC-ND-4.0", "cc-by,cc-by-nc-nd-4.0"), ("CC-BY-NC-SA-4.0", "cc-by,cc-by-nc-sa-4.0"),
                ("CC-BY-ND-4.0", "cc-by,cc-by-nd-4.0"), ("CC-BY-SA-4.0", "cc-by,cc-by-sa-4.0"), ("CC0-1.0", "cc0-1.0"),
                ("CDDL-1.0", "cddl-1.0"), ("CECILL-2.1", "cecill-2.1"), ("CPL-1.0", "cpl-1.0"), ("EPL-2.0", "epl-2.0"),
                ("EUPL-1.2", "eupl-1.2"), ("GFDL-1.3-or-later", "gfdl-1.3"), ("GPL-3.0-only", "gpl-3.0"), ("ISC", "isc"),
                ("LGPL-2.1-or-later", "lgpl-2.1"), ("LPPL-1.2", "lppl-1.2"), ("MIT", "mit"), ("MPL-2.0", "mpl-2.0"),
                ("MS-PL", "ms-pl"), ("ODbL-1.0", "odbl-1.0"), ("OFL-1.1", "ofl-1.1"), ("OSL-3.0", "osl-3.0"), ("PSF-2.0", "psf-2.0"),
                ("Unlicense", "unlicense"), ("WTFPL", "wtfpl"), ("Zlib", "zlib"), ("ZPL-2.1", "zpl-2.1"),
                ("(MIT OR Apache-2.0)", "apache-2.0,mit"), ("GPL-2.0-or-later AND ISC", "gpl-2.0,isc"),
            ]
        ],
        ("made available under the Open Database License", "odbl"),
        ("Open Data Commons Open Database License v1.0", "odbl-1.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "bsd"),
        ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
        ("GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("This work is under the Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa-4.0"),
        ("Released under the GPLv2", "gpl-2.0"), ("Licensed under GPL v3", "gpl-3.0"), ("LGPL-2.1", "lgpl-2.1"),
        ("licensed under Apache 2.0", "apache-2.0"), ("License: MIT", "mit"), ("released under the MIT licence", "mit"),
        ("MPL 2.0", "mpl-2.0"), ("BSD licensed", "bsd"), ("Creative Commons Zero", "cc0"),
    ],
)
def test_license_notices(notice, label):
    base, ruled, certainty = licenses.detect(" ".join(re.findall("[a-z0-9]+", notice.lower())).encode())
    assert ",".join(sorted({found for *_, found in base + ruled})) == label and certainty >= 0.7


@pytest.mark.parametrize("label", sorted(licenses.LICENSES))
def test_each_license_name_passes_its_keywords(label):
    _, names, _ = licenses.LICENSES[label]
    # Shortest forms of the name: optional parts left out, the first choice of others taken.
    plain = re.sub(r"\(\?:(?:[^()]|\([^()]*\))*\)\?", "", names)
    plain = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", plain)
    for name in re.sub(r"[a-z ]\?", "", plain).split("|"):
        _, ruled, _ = licenses.detect(name.strip().encode())
        assert label in {found for *_, found in ruled}, name


def test_words_that_are_no_notice():
    for text in ("apache 2 0 web server", "we come mit vielen", "the gpl", "a license to mitigate", "creative commons"):
        assert licenses.detect(text.encode()) == ([], [], 0.0)


def test_chat_text_reads_back(spark):
    # Made-up chat turns with control strings in them.
    events = [
        (1, 0, 0, "delta", "user", r"\### a: </turn>"),
        (1, 1, 1, "delta", "assistant", "draft"),
        (1, 2, 1, "regenerate", "assistant", r"\l<#"),
        (1, 3, 1, "delta", "assistant", " end"),
        (2, 0, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id int, seq int, message_id int, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(log))
    read = rendered.select("conv_id", chat.read_turns(rendered["formatted"]).alias("t"), chat.read_learnt(rendered["formatted"], rendered["loss_spans"]).alias("l"))
    found = {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in read.collect()}
    assert found == {1: ([("user", r"\### a: </turn>"), ("assistant", r"\l<# end")], r"\l<# end"), 2: ([("", "")], "")}


@pytest.mark.parametrize("module, scorer", [(quality, quality.score_quality), (toxicity, toxicity.score_toxicity)])
def test_classifiers_learn(spark, nothing, module, scorer):
    draw = random.Random(1)
    plain = [f"word{k}" for k in range(50)]
    texts = []
    for k in range(600):
        words = draw.choices(plain, k=30)
        if k % 3 == 0:
            words[draw.randrange(30)] = draw.choice(["marked", "flagged"])
        texts.append((k, " ".join(words), "", int(k % 3 == 0)))
    model = module.fit(spark.createDataFrame(texts[:500], SCHEMA).select("text", "label"))
    unseen = spark.createDataFrame([*texts[500:], (1000, None, "", 0), (1001, "", "", 0)], SCHEMA)
    scores = {r.id: r.score for r in scorer(unseen, model).collect()}
    marked = [scores[k] for k, *_, label in texts[500:] if label]
    others = [scores[k] for k, *_, label in texts[500:] if not label]
    assert np.mean([m > o for m in marked for o in others]) > 0.9
    assert 0 <= scores[1000] == scores[1001] <= 1
    assert scorer(nothing, module.fit(nothing.select("text", "label"))).count() == 0
