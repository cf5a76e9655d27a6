"""Conversations rebuilt from their event log and rendered as training text.

The log holds streamed pieces of messages, edits and regenerations. Events of
one conversation come together in one shuffle; all later steps keep that
partitioning. The rendered text marks turns with control strings, which are
escaped inside messages, so it can be read back without loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Escapes for the characters that control strings are made of. The backslash goes first.
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h"}
ROLE_ESCAPES = {**ESCAPES, ":": "\\c"}
HEAD, AFTER_ROLE, TAIL = "### ", ":\n", "</turn>\n"


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    return reduce(lambda out, pair: F.replace(out, F.lit(pair[0]), F.lit(pair[1])), escapes.items(), text)


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    return reduce(lambda out, pair: F.replace(out, F.lit(pair[1]), F.lit(pair[0])), reversed(escapes.items()), text)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of each message after all its events.

    ``events`` has conv_id, seq, message_id, kind, role and text. A ``delta``
    adds to the message; an ``edit`` or ``regenerate`` replaces what came
    before. A message stands where its first event stands. Null texts and roles
    are empty.
    """
    events = events.select(
        "conv_id",
        "message_id",
        "seq",
        F.col("kind").isin("edit", "regenerate").alias("restarts"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    restart = F.coalesce(F.max(F.when(F.col("restarts"), F.col("seq"))), F.min("seq"))
    log = F.array_sort(F.collect_list(F.struct("seq", "text")))
    messages = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.min_by("role", "seq").alias("role"),
        restart.alias("restart"),
        log.alias("log"),
    )
    kept = F.filter("log", lambda event: event["seq"] >= F.col("restart"))
    return messages.select(
        "conv_id", "position", "role", F.array_join(F.transform(kept, lambda event: event["text"]), "").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): the text of each conversation and where assistant texts stand in it.

    Spans count code points from 1. Messages at one position are ordered by
    role and text.
    """
    text = escape(F.col("text"))
    head = F.concat(F.lit(HEAD), escape(F.col("role"), ROLE_ESCAPES), F.lit(AFTER_ROLE))
    pieces = messages.select("conv_id", "position", "role", head.alias("head"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("position", "role", "text")
    length = F.char_length("head") + F.char_length("text") + len(TAIL)
    pieces = pieces.select(
        "conv_id",
        F.row_number().over(order).alias("number"),
        F.concat("head", "text", F.lit(TAIL)).alias("piece"),
        (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(TAIL)).alias("end"),
        F.char_length("text").alias("length"),
        (F.col("role") == "assistant").alias("learnt"),
    )
    turns = F.array_sort(F.collect_list(F.struct("number", "piece", "end", "length", "learnt")))
    whole = pieces.groupBy("conv_id").agg(turns.alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda turn: turn["learnt"]),
        lambda turn: F.struct(
            (turn["end"] - turn["length"] + 1).cast("int").alias("start"), turn["length"].cast("int").alias("length")
        ),
    )
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda turn: turn["piece"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a rendered conversation."""
    parts = F.split(formatted, TAIL)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, AFTER_ROLE, 1)
        text = F.substr(part, F.char_length(role) + len(AFTER_ROLE) + 1)
        role = F.substr(role, F.lit(len(HEAD) + 1))
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_learnt(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(
        F.transform(spans, lambda span: unescape(F.substr(formatted, span["start"], span["length"]))), ""
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text of every conversation, read back from its rendered form."""
    rendered = render(final_messages(events))
    read = rendered.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
