"""Training examples from conversations, one per assistant turn.

Prefix-target expansion: every assistant turn becomes an example of its
own that holds all turns before it as context, and only that turn's text
is trained on.  An example's text is a prefix of its conversation's
formatted text, and the span to train on is given in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.sources.tables import read_table

# A turn reads <turn ROLE>TEXT</turn> and a line feed.
TURN_START, ROLE_END, TURN_END = "<turn ", ">", "</turn>\n"

# Characters that the marks are made of, and what stands for them inside
# roles and texts.  The backslash comes first in escaping and last in undoing.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """Replaces what could be read as a mark, reversibly."""
    for character, sign in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(sign))
    return text


def unescape(text: Column) -> Column:
    for character, sign in reversed(ESCAPES):
        text = F.replace(text, F.lit(sign), F.lit(character))
    return text


def chat_examples(turns: DataFrame, *, trained_role: str = "assistant") -> DataFrame:
    """Expands turns (conv_id, turn, role, text) into training examples.

    Per row: conv_id; example, its number within the conversation from 0;
    text; loss_start and loss_length, the characters of ``text`` to train
    on, which are the escaped text of the last turn without its marks;
    complete, whether ``text`` holds the whole conversation.  Turns after
    the last assistant turn come in a last example with a null span, so
    that every conversation has exactly one complete example.

    Turns are read in the order of turn, role and text, nulls first;
    repeated rows stay.  Null roles and texts count as empty.  Only the
    turns of one conversation, which form one training sequence, are
    brought together.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.concat(
                F.lit(TURN_START), escape(t.role), F.lit(ROLE_END), escape(t.text), F.lit(TURN_END)
            ),
        ).alias("marked"),
        F.transform(
            "turns", lambda t: F.when(t.role == trained_role, F.length(escape(t.text)))
        ).alias("trained"),
        F.size("turns").alias("n"),
    )
    # Places of the turns that end an example: all trained ones, and the last turn in any case.
    ends = F.filter(
        F.sequence(F.lit(1), F.col("n")),
        lambda i: (i == F.col("n")) | F.element_at("trained", i).isNotNull(),
    )
    examples = formatted.select("conv_id", "marked", "trained", "n", F.posexplode(ends).alias("example", "end"))
    text = F.array_join(F.slice("marked", F.lit(1), F.col("end")), "")
    length = F.element_at("trained", F.col("end"))
    return examples.select(
        "conv_id", "example", text.alias("text"), length.alias("loss_length"), (F.col("end") == F.col("n")).alias("complete")
    ).select(
        "conv_id",
        "example",
        "text",
        F.when(
            F.col("loss_length").isNotNull(), F.length("text") - F.length(F.lit(TURN_END)) - F.col("loss_length")
        ).alias("loss_start"),
        "loss_length",
        "complete",
    )


def trained_text(examples: DataFrame) -> Column:
    """The text under an example's loss span, as it was before escaping; empty without a span."""
    span = F.substring(examples.text, examples.loss_start + 1, examples.loss_length)
    return F.when(examples.loss_length.isNotNull(), unescape(span)).otherwise("")


def parse_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    # No role or text holds a mark, so cutting at the marks finds exactly the turns.
    marked = F.filter(F.split(text, TURN_END), lambda piece: piece != "")
    return F.transform(
        marked,
        lambda piece: F.struct(
            unescape(F.substring_index(F.substring(piece, len(TURN_START) + 1, 1 << 30), ROLE_END, 1)).alias("role"),
            unescape(F.substring_index(piece, ROLE_END, -1)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Reads examples back and sums them up by conversation.

    Per row: conv_id, n_turns, turns_sha256 (of role and text, a line feed
    after each, turn by turn), loss_chars and loss_sha256 (of all text
    trained on, in order), formatted_chars (of all examples).
    """
    turns = parse_turns(examples.text)
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        "example",
        F.when(F.col("complete"), F.size(turns)).alias("n_turns"),
        F.when(F.col("complete"), F.sha2(lines, 256)).alias("turns_sha256"),
        trained_text(examples).alias("loss"),
        F.length("text").cast("long").alias("chars"),
    )
    losses = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x.loss), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            losses.alias("losses"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("losses").cast("long").alias("loss_chars"),
            F.sha2("losses", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def conversation_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Training examples of all stored conversations."""
    return chat_examples(read_table(spark, tables, "conversations"))
