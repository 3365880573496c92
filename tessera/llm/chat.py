"""Format conversations of typed content parts as one training text each.

A turn's content is an array of parts: text, image, audio or document. A
visitor turns each part into text: text itself is escaped, anything else
becomes a placeholder. Attachments are listed in the order of their
placeholders, with the number of tokens that each placeholder expands to.

A turn reads ``<|im_start|>role``, a line break, its content and
``<|im_end|>``, and ends with a line break. Inside texts, a backslash is put
into every ``<|``, and into every ``<\\|`` one more, so no text can look like
a control string and :func:`unescape` restores it exactly.

All of it runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
#: Tokens per image tile, second of audio and document page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}
PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn's content."""
    nothing = F.lit(None).cast("string")
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), F.lit(None).cast("double").alias("units"))
    return F.array(part).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _visit(part: Column) -> Column:
    """The text that stands for a part."""
    known = F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"]).otherwise(F.lit("attachment"))
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), known, F.lit("|>")))


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
) -> DataFrame:
    """One row per conversation from rows of a turn each, whose ``parts`` have type ``PARTS``.

    ``segments`` holds the text in pieces ``(text, loss)``; ``loss`` marks the
    contents of trained roles and nothing else. ``formatted`` is their
    concatenation. ``attachments`` lists ``(type, ref, tokens)`` in the order
    of the placeholders and ``attachment_tokens`` adds up their tokens; a part
    without units counts as one unit, one of an unknown type as no token.

    Turns are ordered by number, those without a number first; turns of the
    same number by role and content. Null roles, texts and contents count as
    empty. Repeated rows are repeated turns. An empty table gives an empty
    result.
    """
    role, parts = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(parts_col), F.array().cast(PARTS))
    rate = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])

    def attachment(part: Column) -> Column:
        tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.coalesce(F.try_element_at(rate, F.coalesce(part["type"], F.lit(""))), F.lit(0.0)))
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.array(
            segment(head, no),
            segment(F.array_join(F.transform(parts, _visit), ""), role.isin(*trained_roles)),
            segment(F.lit(END + "\n"), no),
        ).alias("segments"),
        F.transform(F.filter(parts, lambda p: ~_is_text(p)), attachment).alias("attachments"),
    )
    return (
        turns.select(F.col(conv_col), turn.alias("t"))
        .groupBy(conv_col)
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(conv_col, F.flatten("t.segments").alias("segments"), F.flatten("t.attachments").alias("attachments"))
        .select(
            conv_col,
            F.array_join("segments.text", "").alias("formatted"),
            "segments",
            "attachments",
            F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("attachment_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation; placeholders stay in the text."""

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(head) + 2, F.length(block) - F.length(head) - 1 - len(END + "\n"))
        return F.struct(unescape(F.replace(head, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(blocks, 2, F.size(blocks)), turn)


def read_trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
