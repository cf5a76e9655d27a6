"""License notices in texts, found by ordered signature rules.

A rule is a regular expression over a text's words, a label, a priority and
keywords, one of which must occur before the expression is tried at all. Rules
are built from a table of licenses and a table of phrasings, from short names
and SPDX identifiers, and from what well-known license texts and headers say. Where detections
overlap, one contained in another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstats.llm import textarrays as ta
from clickstats.llm.storage import documents

# Phrases that always count, wherever their words follow each other.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label: (keywords, name as an expression over lower-case words, versions); each alternative needs one of the keywords.
# "License" is also found as "licence".
LICENSES = {
    "afl": ("academic", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    "agpl": ("affero", "(?:gnu )?affero general public license", "1.0 3.0"),
    "apache": ("apache", "apache(?: software)? license", "1.0 1.1 2.0"),
    "apsl": ("apple", "apple public source license", "1.0 1.1 1.2 2.0"),
    "artistic": ("artistic", "artistic license", "1.0 2.0"),
    "boost": ("boost", "boost software license", "1.0"),
    "bsd": ("bsd", "(?:(?:new|modified|simplified|revised|original) )?bsd(?: style)? licensed?", ""),
    "bsd-2-clause": ("bsd", "(?:2|two) clause bsd(?: license)?|bsd 2 clause(?: license)?", ""),
    "bsd-3-clause": ("bsd", "(?:3|three) clause bsd(?: license)?|bsd 3 clause(?: license)?", ""),
    "cc-by": ("cc creative", "cc by|creative commons attribution(?: license)?", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc": ("cc creative", "cc by nc|creative commons attribution non ?commercial", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-nd": ("cc creative", "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-sa": ("cc creative", "cc by nc sa|creative commons attribution non ?commercial share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nd": ("cc creative", "cc by nd|creative commons attribution no ?deriv(?:ative)?s", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-sa": ("cc creative", "cc by sa|creative commons attribution share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    "cc0": ("cc0 creative", "cc0|creative commons (?:zero|0)(?: universal)?", "1.0"),
    "cddl": ("development", "common development and distribution license", "1.0 1.1"),
    "cecill": ("cecill", "cecill(?: free software)?(?: license)?", "1.0 1.1 2.0 2.1"),
    "cpl": ("common", "common public license", "1.0"),
    "epl": ("eclipse", "eclipse public license", "1.0 2.0"),
    "eupl": ("european", "european union public license", "1.0 1.1 1.2"),
    "gfdl": ("documentation", "gnu free documentation license", "1.1 1.2 1.3"),
    "gpl": ("gnu", "gnu (?:general public license|gpl)", "1.0 2.0 3.0"),
    "isc": ("isc", "isc license", ""),
    "lgpl": ("lesser library", "(?:gnu )?(?:lesser|library) general public license", "2.0 2.1 3.0"),
    "lppl": ("latex", "latex project public license", "1.0 1.1 1.2 1.3"),
    "mit": ("mit", "mit license", ""),
    "mpl": ("mozilla", "mozilla public license", "1.0 1.1 2.0"),
    "ms-pl": ("microsoft", "microsoft public license", ""),
    "odbl": ("database", "(?:open data commons )?open database license", "1.0"),
    "ofl": ("font", "(?:sil )?open font license", "1.0 1.1"),
    "osl": ("open", "open software license", "1.0 1.1 2.0 2.1 3.0"),
    "psf": ("python", "python software foundation license", "2.0"),
    "unlicense": ("unlicense", "unlicense", ""),
    "wtfpl": ("wtfpl", "wtfpl", "1.0 2.0"),
    "zlib": ("zlib", "zlib(?: libpng)? license", ""),
    "zpl": ("zope", "zope public license", "1.1 2.0 2.1"),
}

# label: (short name, whether it counts on its own if a version follows). A bare "Apache 2.0" may be the web server.
SHORT = {
    "afl": ("afl", True), "agpl": ("agpl", True), "apache": ("apache", False), "apsl": ("apsl", True), "artistic": ("artistic", False),
    "boost": ("boost", False), "bsd": ("bsd", False), "cddl": ("cddl", True), "cecill": ("cecill", True), "epl": ("epl", True), "eupl": ("eupl", True),
    "gfdl": ("gfdl", True), "gpl": ("gpl", True), "isc": ("isc", False), "lgpl": ("lgpl", True), "lppl": ("lppl", True), "mit": ("mit", False),
    "mpl": ("mpl", True), "odbl": ("odbl", True), "ofl": ("ofl", True), "osl": ("osl", True), "zlib": ("zlib", False), "zpl": ("zpl", True),
}
# What makes a short name a notice: "under the GPL", "License: MIT".
NAMED = r"(?:(?:licensed|released|distributed|available|published) (?:under|with) (?:the )?(?:terms of the )?|license )"

# SPDX identifiers that are not the label itself. The plain BSD label has none: its identifiers name the clauses.
IDENTIFIERS = {"boost": "bsl", "bsd": "", "psf": "psf|python"}
TAG = "spdx license identifier "

# label: (keyword, words of the license text or of the header that it asks for in source files, versions)
TEXTS = [
    ("agpl", "affero", "gnu affero general public license as published by the free software foundation(?: either)?", "3.0"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("bsd-3-clause", "endorse", "neither the names? of (?:[a-z0-9]+ ){1,30}may be used to endorse or promote products", ""),
    ("boost", "accompanying", "any person or organization obtaining a copy of the software and accompanying documentation", ""),
    ("gpl", "gnu", "gnu general public license as published by the free software foundation(?: either)?", "1.0 2.0 3.0"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted", ""),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license as published by the free software foundation(?: either)?", "2.0 2.1 3.0"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation", ""),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", ""),
    ("wtfpl", "fuck", "do what the fuck you want to public license", "1.0 2.0"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", ""),
]

# What a phrasing puts before the name, its priority, and how sure it makes the detection.
PHRASINGS = [
    (r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?", 3, 0.95),
    ("", 1, 0.7),
]


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int
    certainty: float


SPELLING = re.compile("license(?=d|[^a-z]|$)")


def build_rules() -> list[Rule]:
    """Each name, alone and with each of its versions, in each phrasing; each short name, identifier and license text."""
    rules = []
    tags = {label: IDENTIFIERS.get(label, label.replace("-", " ")) for label in LICENSES}
    # Identifiers that may stand before another one in the same tag.
    others = rf"(?:(?:{'|'.join(t for t in tags.values() if t)})(?: [0-9]+)*(?: only| or later)? (?:or|and) )*"
    forms = [
        (label, keyword, before, name, versions, priority, certainty)
        for label, (keyword, name, versions) in LICENSES.items()
        for before, priority, certainty in PHRASINGS
    ]
    for label, (_, name, versions) in LICENSES.items():
        tagged = f"{name}|{tags[label]}" if tags[label] else name
        forms.append((label, "spdx", TAG + others, tagged, versions, 3, 1.0))
    forms += [(label, keyword, "", text, versions, 3, 0.95) for label, keyword, text, versions in TEXTS]
    versioned = set()
    for label, (short, alone) in SHORT.items():
        forms.append((label, short, NAMED, short, LICENSES[label][2], 2, 0.9))
        if alone:
            versioned.add(len(forms))
            forms.append((label, short, "", short, LICENSES[label][2], 1, 0.7))
    for number, (label, keywords, before, name, versions, priority, certainty) in enumerate(forms):
        # A short name without a version says too little by itself.
        for version in [*([] if number in versioned else [""]), *versions.split()]:
            after = ""
            if version:
                major, minor = version.split(".")
                # "2" alone is version 2.0, but not in "2 1".
                rest = f" {minor}" if minor != "0" else "(?: 0|(?! [0-9](?![^ ])))"
                after = rf"(?: version| v)? ?v?{major}{rest}"
            rules.append(
                Rule(
                    f"{label}-{version}" if version else label,
                    tuple(keywords.encode().split()),
                    re.compile(SPELLING.sub("licen[cs]e", rf"(?<![^ ]){before}((?:{name}){after})(?![^ ])").encode()),
                    priority + bool(version),
                    min(certainty + 0.05 * bool(version), 1.0),
                )
            )
    return sorted(rules, key=lambda r: -r.priority)


RULES = build_rules()
_BASE = [
    (re.compile(rb"(?<![^ ])" + phrase.encode() + rb"(?![^ ])"), phrase.split()[0].encode(), label)
    for phrase, label in BASE_PHRASES.items()
]
# A text without any of these has no license notice; each one is in a word that every rule needs.
_GATES = sorted({keyword for rule in RULES for keyword in rule.keywords} | {first for _, first, _ in _BASE})


def detect(words: bytes) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]], float]:
    """Base places and rule detections (start, end, label) in lower-case words joined by spaces, and the certainty."""
    base = [(m.start(), m.end(), label) for pattern, first, label in _BASE if first in words for m in pattern.finditer(words)]
    kept: list[tuple[int, int, str]] = []
    certainty = 0.7 if base else 0.0
    present = {k for k in _GATES if k in words}
    for rule in RULES:
        if not present.isdisjoint(rule.keywords):
            for found in rule.pattern.finditer(words):
                start, end = found.span(1)
                if not any(low <= start and end <= high for low, high, _ in kept):
                    kept.append((start, end, rule.label))
                    certainty = max(certainty, rule.certainty)
    return base, kept, certainty


def _gated(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts that hold a keyword."""
    found = set()
    for gate in _GATES:
        at = text.find(gate)
        while at >= 0:
            k = int(np.searchsorted(offsets, at, "right")) - 1
            found.add(k)
            at = text.find(gate, int(offsets[k + 1]))
    return np.array(sorted(found), dtype=np.int64)


def _scan(batch):
    raw, offsets = ta.text_bytes(batch["text"])
    count = len(offsets) - 1
    n_words = np.zeros(count, np.int64)
    n_base = np.zeros(count, np.int64)
    score = np.zeros(count)
    first_word: list[int | None] = [None] * count
    last_word: list[int | None] = [None] * count
    base_labels, labels = [""] * count, [""] * count
    for low, high in ta.text_slices(offsets):
        part = offsets[low : high + 1]
        text = ta.LOWER[raw[part[0] : part[-1]]]
        starts, ends, first = ta.word_bounds(text, part - part[0], ta.ALPHANUMERIC)
        n_words[low:high] = np.diff(first)
        for k in _gated(text.tobytes(), part - part[0]):
            own = slice(first[k], first[k + 1])
            words = b" ".join(text[a:b].tobytes() for a, b in zip(starts[own].tolist(), ends[own].tolist()))
            base, ruled, score[low + k] = detect(words)
            if base:
                n_base[low + k] = len(base)
                first_word[low + k] = words.count(b" ", 0, min(base)[0])
                last_word[low + k] = words.count(b" ", 0, max(base)[0])
            known = {label for _, _, label in base}
            base_labels[low + k] = ",".join(sorted(known))
            labels[low + k] = ",".join(sorted(known | {label for _, _, label in ruled}))
    return pa.table(
        {
            "id": batch["id"],
            "n_words": n_words,
            "n_base": n_base,
            "first_word": pa.array(first_word, pa.int64()),
            "last_word": pa.array(last_word, pa.int64()),
            "base_labels": base_labels,
            "labels": labels,
            "score": score,
        }
    )


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: where the base phrases stand, and every license label found.

    Words are runs of letters and digits, compared in lower case. ``labels``
    adds what the rules find to the base labels; ``score`` is the certainty of
    the best detection. A null or empty text has no words, no labels and score
    0. An empty table gives an empty result; further columns are ignored.
    """
    ta.small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return ta.map_batches(
        rows,
        _scan,
        f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, "
        "last_word bigint, base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan(documents(spark, folder)).withColumnRenamed("id", "doc_id")
