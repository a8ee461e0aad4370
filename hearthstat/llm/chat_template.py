"""Writing canonical turns as one training text with a loss mask, and reading them back. Built-in functions only.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Every control string begins with ``<|``, so one more
backslash is put between those two characters wherever a role or a text has them with only backslashes in between.
That leaves all other text as it is, and can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from hearthstat.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from hearthstat.llm.expressions import let, prefix_sums

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"


def format_chats(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """For each row of (``conv_id``, JSON ``record``): ``conv_id``, ``layout``, ``formatted`` and ``loss_mask``.

    The mask lists the ``start`` and ``end``, in UTF-8 bytes of the formatted text, of each text of a trained role.
    All three are null for a record that fits no layout; ``canonical_turns`` defines the other odd cases. A
    conversation is one row, and its cost is near linear in its length.
    """

    def write(turn: Column) -> Column:
        head = concat(lit(TURN_START), escape(turn.role), lit(ROLE_END))
        trained = turn.role.isin(*trained_roles)
        return struct(
            head.alias("head"),
            escape(turn.text).alias("text"),
            trained.alias("trained"),
        )

    def span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn.trained,
            struct((end - octet_length(turn.text)).alias("start"), end.alias("end")),
        )

    written = normalize_turns(records, layouts).withColumn(
        "turns", transform("turns", write)
    )
    texts = transform("turns", lambda turn: concat(turn.head, turn.text, lit(TURN_END)))
    ends = prefix_sums(transform(texts, lambda text: octet_length(text).cast("long")))
    mask = array_compact(zip_with("turns", ends, span))
    return written.select(
        "conv_id",
        "layout",
        array_join(texts, "").alias("formatted"),
        mask.alias("loss_mask"),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""

    def read(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        rest = substring_index(turn, ROLE_END, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(rest, TURN_END, 1)).alias("text"),
        )

    return transform(array_remove(split(formatted, re.escape(TURN_START)), ""), read)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The unescaped text under each span of the mask."""

    def under(content: Column, span: Column) -> Column:
        part = substring(
            content, (span.start + 1).cast("int"), (span.end - span.start).cast("int")
        )
        return unescape(part.cast("string"))

    return let(
        formatted.cast("binary"),
        lambda content: transform(loss_mask, lambda span: under(content, span)),
    )
