"""Repairs equal the best of all possible edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from clickstats.llm import conversation_repair as cr

SCHEMA = "conv_id bigint, turn int, role string, text string, audit string, part int"


def best_repair(messages):
    """(cost, letters, repaired) of the best among all edits; messages are (role, text, fault)."""
    best = None
    for edits in itertools.product("KRD", repeat=len(messages)):
        if any(e != "D" and m[2] in ("blank", "duplicate") for e, m in zip(edits, messages)):
            continue
        for inserts in itertools.product(range(3), repeat=len(messages) + 1):
            cost, letters = 3 * sum(inserts), ""
            for n, edit, message in zip(inserts, edits, messages):
                letters += "I" * n + edit
                cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if edit != "D" and message[2] == "truncated" else 0)
            letters += "I" * inserts[-1]
            if best and (cost, letters) >= best[:2]:
                continue
            free = [e for e in letters if e != "D"]
            for roles in itertools.product(("user", "assistant"), repeat=sum(e != "K" for e in free)):
                given, rows, out = iter(roles), iter(messages), []
                for letter in letters:
                    role, text, _ = ("", "", None) if letter == "I" else next(rows)
                    if letter != "D":
                        out.append((role if letter == "K" else next(given), text))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                    best = cost, letters, out
                    break
    return best


def plain_repair(rows):
    """What ``repair_digests`` returns for one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, messages = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults = [sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, letters, out = best_repair(messages)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, letters, digest), out


def made_up_conversation(draw):
    texts = ["Yes.", "No", "Why? ", "", " \t", "Fine!\n", None, "Well, "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [
        (draw.choice([None, 0, 1, 2, 3, 5]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 5))
    ]


@pytest.mark.parametrize("block", [4096, 2])
def test_repairs_equal_the_best_of_all_edits(spark, block, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK", block)
    draw = random.Random(block)
    given = {n: made_up_conversation(draw) for n in range(50)} | {None: [(0, "user", "No id?"), (0, "user", "No id?")]}
    rows = [(n, *message, "x", 1) for n, messages in given.items() for message in messages]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_digests(frame).collect()}
    want = {n: plain_repair(messages) for n, messages in given.items()}
    assert got == {n: summary for n, (summary, _) in want.items()}
    found = cr.repaired_messages(frame, cr.repairs(frame)).orderBy("conv_id", "place").collect()
    by_id = {n: [(r["role"], r["text"]) for r in found if r["conv_id"] == n] for n in given}
    assert by_id == {n: out for n, (_, out) in want.items()}


def test_rules_do_not_change_repairs():
    draw = random.Random(9)
    plain, ruled = cr.Solver([]), cr.Solver(["ua", chr(cr.FIRST_RULE) * 2, "xx", "u" + chr(cr.FIRST_RULE + 2), "aU"])
    for _ in range(3000):
        letters = "".join(draw.choice("uauauaxsoUA") for _ in range(draw.randrange(40)))
        assert plain.repair([letters]) == ruled.repair([letters[:7], letters[7:]])


def test_long_conversation_and_empty_table(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"Message {n}.", None, None) for n in range(20_000)]
    (row,) = cr.repair_digests(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert row["cost"] == row["illegal"] == row["gaps"] == 0 and row["audit"] == "K" * 20_000
    text = "\n".join(f"{role}:{text}" for _, _, role, text, _, _ in rows)
    assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert cr.repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
