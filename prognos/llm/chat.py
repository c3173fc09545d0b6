"""Render conversations for training, once from every participant's side.

A dialogue between several people holds an example of good answers for each of
them. For every participant the whole dialogue is rendered with that speaker
as the assistant and all others as named users. The mask marks the assistant's
own messages, so a loss is taken on nothing else.

Everything is built from DataFrame expressions. Messages are gathered in parts
of a limited range of turns, so a conversation of any length spreads over many
rows and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATORS = ("system",)
UNNAMED = "unknown"


def _piece(message: Column, perspective: Column, narrators: tuple[str, ...]) -> Column:
    """Header and body of one message as a struct; the body ends with CLOSE."""
    speaker = message["speaker"]
    role = F.when(speaker == perspective, F.lit("assistant")) \
        .when(speaker.isin(*narrators), speaker) \
        .otherwise(F.concat(F.lit("user name="), speaker))
    return F.struct(
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("header"),
        F.concat(message["text"], F.lit(CLOSE)).alias("body"),
        (speaker == perspective).alias("own"))


def _mask(pieces: Column) -> Column:
    """Start and end, in characters, of the bodies to learn from. Every piece
    is followed by a line feed."""
    spans = "array<struct<start: int, end: int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["header"])
        end = begin + F.length(piece["body"])
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(
            piece["own"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda state: state["spans"])


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text",
                        narrators: tuple[str, ...] = NARRATORS,
                        turns_per_part: int = 256) -> DataFrame:
    """Render each conversation once per participant.

    Returns ``conv_id, perspective, part, n_messages, rendered, mask``. A part
    covers ``turns_per_part`` consecutive turn numbers; most conversations
    have one part, number 0. ``mask`` lists the character spans (ends
    exclusive) that the perspective's speaker wrote, each with its end marker.

    Messages go by turn, then speaker, then text. A row repeated exactly is the
    same message logged twice and is rendered once. Null texts are empty
    messages. Messages without a speaker are by the user ``unknown``, who, like
    the narrators, has no perspective; a conversation of such messages only
    gives no rows. Messages without a turn number come first. Rows with a null
    conversation id form one conversation. Markers inside a text are broken up
    with a space, so that no text can pose as another message. Other columns
    are ignored.
    """
    clean = F.replace(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = messages.select(
        F.col(conversation).alias("conv_id"),
        F.floor(F.coalesce(F.col(turn), F.lit(0)) / turns_per_part).cast("long").alias("part"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
                 clean.alias("text")).alias("message"))
    people = rows.select("conv_id", F.col("message.speaker").alias("perspective")) \
        .where(~F.col("perspective").isin(UNNAMED, *narrators)).distinct() \
        .withColumnRenamed("conv_id", "of")
    parts = rows.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set("message")).alias("messages"))
    pieces = F.transform("messages", lambda m: _piece(m, F.col("perspective"), narrators))
    return parts.join(people, F.col("conv_id").eqNullSafe(F.col("of"))) \
        .withColumn("pieces", pieces) \
        .select("conv_id", "perspective", "part", F.size("messages").alias("n_messages"),
                F.array_join(F.transform("pieces", lambda p: F.concat(
                    p["header"], p["body"], F.lit("\n"))), "").alias("rendered"),
                _mask(F.col("pieces")).alias("mask"))
