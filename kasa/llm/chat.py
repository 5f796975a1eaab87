"""Chat formatting with Spark expressions only, and reading formatted chats back.

A conversation becomes one string.  Each message is

    <|start|>role<|text|>text<|end|>

and a line feed.  Neighbouring turns of one role share a message, with <|next|>
between their texts.  Wherever a text or role itself holds '<', any backslashes
and '|', one more backslash is put before the '|', so no text can pass for a
mark, and reading takes it off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are sorted
    by number (null first), then role and text, so repeated numbers have a fixed
    order.  Null roles and texts are empty.  ``segments`` are the pieces of
    ``formatted`` in order; ``learned`` marks those that training computes its
    loss on: the texts of the assistant, without marks.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    no = F.lit(False)

    def message(turn: Column, place: Column) -> Column:
        # A turn only looks at the one before it, so the work grows with the number of turns.
        before = F.get("turns", place - 1)["role"]
        opening = F.concat(F.when(before.isNull(), "").otherwise(END), F.lit(START), escape(turn["role"]), F.lit(TEXT))
        mark = F.when(before == turn["role"], NEXT).otherwise(opening)
        return F.array(_segment(mark, no), _segment(escape(turn["text"]), turn["role"] == LEARNED_ROLE))

    closing = F.array(_segment(F.lit(END), no))
    segments = sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", message)), closing).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: str) -> Column:
    """The turns in a formatted chat: an array of ``role`` and ``text``."""
    messages = F.split(formatted, r"<\|end\|>\n")
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        role = unescape(F.substring(parts[0], len(START) + 1, 1 << 30))
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(segments: str) -> Column:
    """All text that training computes its loss on, in order, as it was written."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: counts and digests of the turns and of the learned text."""
    chats = format_chats(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns("formatted").alias("turns"), learned_text("segments").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
