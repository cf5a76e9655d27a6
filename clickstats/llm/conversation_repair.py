"""Find faults in conversations and repair them with the cheapest edits.

A repaired conversation has an optional system message and then pairs of user
and assistant messages, or nothing at all. Messages are kept (K), get the role
of user or assistant that fits their place (R), or are deleted (D); empty user
and assistant messages can be inserted anywhere (I). Blank messages and repeats
of an earlier one must go; a kept message that breaks off costs extra. Of
equally cheap repairs, the one whose letters come first in ASCII is taken.

What a repair costs depends only on the sequence of roles and faults, and these
sequences are much alike. Pairs of symbols that are frequent over all
conversations become symbols of their own, again and again (Re-Pair). Each
symbol has one table: the cheapest edits from every state of the role pattern to
every other. Tables of rules come from those of their two halves, so a
conversation is solved by joining the tables of its few symbols.

Messages are put in order by range, so a conversation of any length is spread
over tasks, as blocks of one letter for each message. Only these letters are
brought together. Messages are in order of turn, nulls first, then of role and
text. A null role or text counts as one space; a null conversation id is a
conversation like others. Repeated rows are repeated messages. An empty table
gives an empty one, and other columns are not read.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstats.llm.storage import stored

REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

# States of the role pattern: nothing yet, or the last message's role. A repair ends in the first or last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state after a new message, which each state allows only one role for.
AFTER_NEW = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AFTER_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete the pattern at the end.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

NEVER = 1 << 60
# Letter of a message that must go. Others have the role's initial (o: any other role), as a capital if they break off.
GOES = "x"
LETTERS = "xsuaoSUAO"
# Messages in one block, and where symbols of rules begin.
BLOCK, FIRST_RULE = 4096, 0x4E00


class Edits:
    """The cheapest edits over a run of messages, for every state before and after it.

    ``cost`` is by both states. ``rank`` orders the edits from one state to each
    other by their letters. No edits are the beginning of others: all end with
    the run's last message, and inserts stand before messages. So edits of two
    runs are in the order of the first run's, then of the second's.
    """

    def __init__(self, cost: list[list[int]], rank: list[list[int]], text: dict[tuple[int, int], str], halves=None, via=None):
        self.cost, self.rank, self.text, self.halves, self.via = cost, rank, text, halves, via

    def letters(self, before: int, after: int) -> str:
        """The edits' letters, put together from the halves when first asked for."""
        if (before, after) not in self.text:
            middle = self.via[before][after]
            left, right = self.halves
            self.text[before, after] = left.letters(before, middle) + right.letters(middle, after)
        return self.text[before, after]


def of_letter(letter: str) -> Edits:
    """Edits of a single message, with inserts before it."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserts in range(3):
            cost, text = inserts * INSERT, "I" * inserts
            ways = [(cost + DELETE, text + "D", state)]
            if letter != GOES:
                extra = BROKEN_OFF if letter.isupper() else 0
                ways.append((cost + REROLE + extra, text + "R", AFTER_NEW[state]))
                if state in AFTER_KEPT[letter.lower()]:
                    ways.append((cost + extra, text + "K", AFTER_KEPT[letter.lower()][state]))
            for way_cost, way_text, after in ways:
                found[before, after] = min(found.get((before, after), (NEVER, "")), (way_cost, way_text))
            state = AFTER_NEW[state]
    cost = [[found.get((i, k), (NEVER, ""))[0] for k in STATES] for i in STATES]
    text = {states: text for states, (_, text) in found.items()}
    return Edits(cost, [ranks([text.get((i, k), "") for k in STATES]) for i in STATES], text)


def ranks(values: list) -> list[int]:
    order = sorted(STATES, key=values.__getitem__)
    return [order.index(k) for k in STATES]


def continued(cost: list[int], rank: list[int], run: Edits) -> tuple[list[int], list[int], list[int]]:
    """Costs, ranks and last middle states after ``run``, from the costs and ranks before it."""
    best = []
    for after in STATES:
        ways = [(cost[m] + run.cost[m][after], rank[m], run.rank[m][after], m) for m in STATES]
        best.append(min(ways))
    return [min(b[0], NEVER) for b in best], ranks([b[1:3] for b in best]), [b[3] for b in best]


def of_pair(left: Edits, right: Edits) -> Edits:
    rows = [continued(left.cost[before], left.rank[before], right) for before in STATES]
    cost, rank, via = (list(x) for x in zip(*rows))
    return Edits(cost, rank, {}, (left, right), via)


class Solver:
    """Repairs of letter sequences under one set of rules; rule ``n`` makes a pair the symbol ``FIRST_RULE + n``."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.edits = {letter: of_letter(letter) for letter in LETTERS}
        for n, (left, right) in enumerate(rules):
            self.edits[chr(FIRST_RULE + n)] = of_pair(self.edits[left], self.edits[right])
        self.solved = functools.lru_cache(maxsize=1 << 16)(lambda letters: self.repair([letters]))

    def repair(self, blocks: list[str]) -> tuple[int, str]:
        """Cost and letters of the best repair of a conversation."""
        cost, rank, steps = [0, NEVER, NEVER, NEVER], list(STATES), []
        for block in blocks:
            for symbol in shortened(block, self.rules):
                run = self.edits[symbol]
                cost, rank, via = continued(cost, rank, run)
                steps.append((run, via))
        total, _, state = min((cost[s] + INSERT * len(CLOSING[s]), rank[s], s) for s in STATES)
        parts = [CLOSING[state]]
        for run, via in reversed(steps):
            parts.append(run.letters(via[state], state))
            state = via[state]
        return total, "".join(reversed(parts))


def shortened(letters: str, rules: list[str]) -> str:
    """``letters`` with each rule's pair replaced by its symbol, rule by rule."""
    for n, pair in enumerate(rules):
        letters = letters.replace(pair, chr(FIRST_RULE + n))
    return letters


def learn_rules(blocks: DataFrame, most: int = 64) -> list[str]:
    """Up to ``most`` frequent pairs of symbols over all blocks, each of which may use those before it.

    One job counts the pairs of all sequences, equal ones together. It returns
    a row for each pair of symbols, of which there are few at any input size.
    Pairs without a common symbol do not affect each other's counts, so one job
    can give several rules. More rules make repairs faster, not different.
    """
    sequences = stored(blocks.groupBy("letters").count(), "role-sequences")
    rules: list[str] = []
    while len(rules) < most:

        def pairs(batches: Iterator[pa.RecordBatch], rules: tuple[str, ...] = tuple(rules)) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for letters, count in zip(batch["letters"].to_pylist(), batch["count"].to_pylist()):
                    short = shortened(letters, rules)
                    for left, right in zip(short, short[1:]):
                        found[left + right] += count
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

        counts = sequences.mapInArrow(pairs, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        before = len(rules)
        for pair, _ in sorted(counts.filter("n > 1").collect(), key=lambda row: (-row["n"], row["pair"])):
            if not taken & set(pair) and len(rules) < most:
                rules.append(pair)
                taken |= set(pair)
        if len(rules) == before:
            break
    return rules


def _plain(rows: DataFrame) -> DataFrame:
    """Messages with what they are ordered by: turn, role, the text's beginning and its digest."""
    space = F.lit(" ")
    rows = rows.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    return rows.withColumns({"lead": F.substring("text", 1, 16), "digest": F.unhex(F.sha2("text", 256))})


ORDER = ["turn", "role", "lead", "digest"]


def message_faults(rows: DataFrame) -> DataFrame:
    """Distinct messages of each conversation with their number of ``copies`` and their first ``fault``.

    A fault is ``blank`` (nothing but white space), ``duplicate`` (role and text
    were there before) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    It is the first copy's; further copies are duplicates unless they are blank.
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    complete = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    own = F.when(blank, "blank").when(~complete, "truncated")
    messages = _plain(rows).select("conv_id", *ORDER, own.alias("own")).groupBy("conv_id", *ORDER, "own")
    messages = messages.agg(F.count("*").alias("copies"))
    # A text that one conversation repeats at very many turns is counted down before it is shuffled.
    first = messages.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn")).alias("first")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    again = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(F.col("own") == "blank", "blank").when(again, "duplicate").otherwise(F.col("own"))
    return messages.join(first, same).select("conv_id", *ORDER, "copies", fault.alias("fault"))


COUNTS = ["blank", "duplicate", "truncated", "illegal"]
BLOCKS = "part int, block bigint, letters string, initials string, first_turn bigint, last_turn bigint, turns bigint, " + ", ".join(
    f"{name} bigint" for name in COUNTS
)
LEGAL = {"su", "ua", "au"}


def role_blocks(faults: DataFrame) -> DataFrame:
    """Stretches of each conversation's messages in order, with a letter for each message and counts."""
    names = ["conv_id", *[column.split()[0] for column in BLOCKS.split(", ")]]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[batch[name].to_pylist() for name in ("conv_id", "turn", "role", "copies", "fault")])

    def blocks(messages: Iterator[tuple]) -> Iterator[dict]:
        part = TaskContext.get().partitionId()
        for conv_id, own in groupby(messages, key=itemgetter(0)):
            number, block = 0, None
            for _, turn, role, copies, fault in own:
                initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
                if block is None:
                    block = dict.fromkeys(names, 0) | {"conv_id": conv_id, "part": part, "block": number, "letters": []}
                    block |= {"first_turn": None, "last_turn": None, "initials": initial}
                elif block["initials"][-1] + initial not in LEGAL:
                    block["illegal"] += 1
                letter = initial.upper() if fault == "truncated" else initial
                block["letters"].append(GOES * copies if fault in ("blank", "duplicate") else letter + GOES * (copies - 1))
                if fault:
                    block[fault] += 1
                block["blank" if fault == "blank" else "duplicate"] += copies - 1
                block["illegal"] += copies - 1
                block["initials"] = block["initials"][0] + initial
                if turn is not None and turn != block["last_turn"]:
                    block["turns"] += 1
                    block["last_turn"] = turn
                    block["first_turn"] = turn if block["first_turn"] is None else block["first_turn"]
                if len(block["letters"]) == BLOCK:
                    yield block
                    number, block = number + 1, None
            if block:
                yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(blocks(rows(batches))):
            for block in some:
                block["letters"] = "".join(block["letters"])
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    kind = faults.schema["conv_id"]
    schema = pa.schema([("conv_id", arrow_type(kind)), *[(n, arrow_type(t)) for n, t in (c.split() for c in BLOCKS.split(", "))]])
    ordered = faults.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    return ordered.mapInArrow(run, f"conv_id {kind.dataType.simpleString()}, {BLOCKS}")


def arrow_type(kind) -> pa.DataType:
    name = kind if isinstance(kind, str) else kind.dataType.simpleString()
    return {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[name]


def batched(rows: Iterator[dict], size: int = 4096) -> Iterator[list[dict]]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield some
            some = []
    if some:
        yield some


REPAIRS = "gaps bigint, " + ", ".join(f"{name} bigint" for name in COUNTS) + ", cost bigint, audit string"


def repairs(rows: DataFrame, most_rules: int = 64) -> DataFrame:
    """One row for each conversation: faults, missing turns, roles out of order, and the cheapest repair.

    ``rows`` has conv_id, turn, role and text. ``gaps`` counts turns missing
    between the first and the last, ``illegal`` neighbours other than system
    and user, user and assistant, assistant and user. ``audit`` has a letter
    for each edit in order.
    """
    blocks = stored(role_blocks(message_faults(rows)), "role-blocks")
    rules = learn_rules(blocks, most_rules)

    def whole(own: list[dict], solver: Solver) -> dict:
        row = {"conv_id": own[0]["conv_id"], "gaps": 0} | {name: sum(b[name] for b in own) for name in COUNTS}
        row["illegal"] += sum(a["initials"][-1] + b["initials"][0] not in LEGAL for a, b in zip(own, own[1:]))
        dated = [b for b in own if b["turns"]]
        if dated:
            turns = sum(b["turns"] for b in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
            row["gaps"] = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns
        letters = [b["letters"] for b in own]
        row["cost"], row["audit"] = solver.solved(letters[0]) if len(own) == 1 else solver.repair(letters)
        return row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = Solver(rules)
        parts = (row for batch in batches for row in batch.to_pylist())
        found = (whole(list(own), solver) for _, own in groupby(parts, key=itemgetter("conv_id")))
        for some in batched(found):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    kind = blocks.schema["conv_id"]
    schema = pa.schema([("conv_id", arrow_type(kind)), *[(n, arrow_type(t)) for n, t in (c.split() for c in REPAIRS.split(", "))]])
    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "block")
    return ordered.mapInArrow(run, f"conv_id {kind.dataType.simpleString()}, {REPAIRS}")


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's repair with its repaired messages as (edit, role, text), in one pass over rows in order."""
    rows = (row for batch in batches for row in batch.to_pylist())

    def messages(audit: str, own: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
        state = START
        for edit in audit:
            row = {"role": "", "text": ""} if edit == "I" else next(own)
            if edit == "D":
                continue
            if edit == "K":
                state = AFTER_KEPT[row["role"][0]][state]
                yield edit, row["role"], row["text"]
            else:
                state = AFTER_NEW[state]
                yield edit, ROLE_OF[state], row["text"]

    for _, own in groupby(rows, key=itemgetter("conv_id")):
        repair = next(own)
        yield repair, messages(repair["audit"], own)


def _with_messages(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's repair, followed by its messages in order, in one task.

    Texts are passed on one by one and never gathered.
    """
    names = [column.split()[0] for column in REPAIRS.split(", ")]
    both = found.select("conv_id", *names).unionByName(_plain(rows), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).drop("lead", "digest")


def repaired_messages(rows: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of every message after the ``repairs`` of ``rows``, placed from 0."""
    kind = rows.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (
            {"conv_id": repair["conv_id"], "place": place, "edit": edit, "role": role, "text": text}
            for repair, messages in _replayed(batches)
            for place, (edit, role, text) in enumerate(messages)
        )
        for some in batched(every, 256):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    columns = {"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
    schema = pa.schema([("conv_id", arrow_type(kind)), *columns.items()])
    output = f"conv_id {kind.dataType.simpleString()}, place bigint, edit string, role string, text string"
    return _with_messages(rows, found).mapInArrow(run, output)


def repair_digests(rows: DataFrame) -> DataFrame:
    """``repairs`` with a digest of each repaired conversation, as lines of role, colon and text."""
    found = repairs(rows)
    kind = rows.schema["conv_id"]
    fields = [("conv_id", arrow_type(kind)), *[(n, arrow_type(t)) for n, t in (c.split() for c in REPAIRS.split(", "))]]
    schema = pa.schema([*fields, ("repaired_sha256", pa.string())])

    def digested(repair: dict, messages: Iterator[tuple[str, str, str]]) -> dict:
        digest, joint = hashlib.sha256(), ""
        for _, role, text in messages:
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        return {name: repair[name] for name, _ in fields} | {"repaired_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(digested(repair, messages) for repair, messages in _replayed(batches)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    output = f"conv_id {kind.dataType.simpleString()}, {REPAIRS}, repaired_sha256 string"
    return _with_messages(rows, found).mapInArrow(run, output)
