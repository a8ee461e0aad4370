"""Turning JSON chat records of many layouts into canonical turns. Uses built-in functions only.

A record's shape is the set of its nested field paths, such as ``messages[].role``, and its fingerprint is a hash
of that set. Each fingerprint is matched with a declared ``Layout`` once, and then selects it for all its records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hearthstat.functions.columns import array_literal, first_match
from hearthstat.llm.expressions import let
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.sizing import measure


@dataclass(frozen=True)
class TurnSpec:
    """One turn of a fixed role. Its text is that at ``path``, then any at ``extra`` after an empty line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path, "string")
        if self.extra:
            text = concat_ws(
                "\n\n",
                text,
                nullif(_get_variant_field(record, self.extra, "string"), lit("")),
            )
        turn = array(_turn(lit(self.role), text))
        return F.filter(turn, lambda only: only.text != "") if self.optional else turn


@dataclass(frozen=True)
class MessagesSpec:
    """A turn for each object of the array at ``path``. ``text`` may be ``parts[].field``; the parts are then joined."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        return transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda message: self._turn(message),
        )

    def _turn(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role, "string")
        renamed = first_match(
            (role == name, canonical) for name, canonical in self.role_names.items()
        )
        holder, _, part_field = self.text.partition("[].")
        text = _get_variant_field(message, holder, "string")
        if part_field:
            parts = transform(
                _get_variant_field(message, holder, "array<variant>"),
                lambda part: _get_variant_field(part, part_field, "string"),
            )
            text = coalesce(array_join(parts, ""), text)
        return _turn(coalesce(renamed, role), text)


@dataclass(frozen=True)
class ExchangesSpec:
    """A user and an assistant turn for each two-element array in the array at ``path``, which may be absent."""

    path: str

    def required_paths(self) -> list[str]:
        return []

    def turns(self, record: Column) -> Column:
        def both(pair: Column) -> Column:
            return array(
                _turn(lit("user"), get(pair, 0)), _turn(lit("assistant"), get(pair, 1))
            )

        return flatten(
            transform(
                coalesce(
                    _get_variant_field(record, self.path, "array<array<string>>"),
                    array(),
                ),
                both,
            )
        )


@dataclass(frozen=True)
class ChatLayout:
    """A way to write a conversation. It fits a record that has all the paths that its parts require."""

    name: str
    parts: Sequence[TurnSpec | MessagesSpec | ExchangesSpec]

    def required_paths(self) -> list[str]:
        return [path for part in self.parts for path in part.required_paths()]

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
_HISTORY_EXCHANGES = ExchangesSpec("history")

# The first layout that fits is taken.
LAYOUTS = (
    ChatLayout(
        "message_parts",
        [_SYSTEM_TURN, MessagesSpec("messages", "role", "content[].text")],
    ),
    ChatLayout("messages", [_SYSTEM_TURN, MessagesSpec("messages", "role", "content")]),
    ChatLayout(
        "speakers",
        [
            _SYSTEM_TURN,
            MessagesSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            _HISTORY_EXCHANGES,
            TurnSpec("user", "instruction", "input"),
            TurnSpec("assistant", "output"),
        ],
    ),
    ChatLayout(
        "instruction_response",
        [
            _SYSTEM_TURN,
            TurnSpec("user", "instruction", "context"),
            TurnSpec("assistant", "response"),
        ],
    ),
    ChatLayout(
        "prompt_completion",
        [_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")],
    ),
    ChatLayout(
        "prompt_response",
        [
            _SYSTEM_TURN,
            _HISTORY_EXCHANGES,
            TurnSpec("user", "prompt"),
            TurnSpec("assistant", "response"),
        ],
    ),
    ChatLayout(
        "question_answer",
        [
            _SYSTEM_TURN,
            TurnSpec("user", "question", "context"),
            TurnSpec("assistant", "answer"),
        ],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """For each row of (``conv_id``, JSON ``record``): ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    A record that is null, is not JSON or fits no layout stays, with null for its layout and turns. A null role or
    text is empty. Repeated rows are each converted, and other columns are ignored. The records are read twice, and
    not shuffled while their shapes are few enough to broadcast.
    """
    chosen = measure(
        build_schema_catalogue(records, layouts).select("fingerprint", "layout")
    )
    matched = join_lookup(
        _with_schema_fingerprint(records, layouts), chosen, ["fingerprint"]
    )
    turns = first_match(
        (col("layout") == layout.name, layout.turns(col("parsed")))
        for layout in layouts
    )
    return matched.select("conv_id", "fingerprint", "layout", turns.alias("turns"))


def build_schema_catalogue(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, its number of ``records``, and its ``layout`` or null.

    Paths are followed as deep as the layouts look.
    """
    shapes = (
        _with_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("records"))
    )

    def fits(layout: ChatLayout) -> Column:
        return (
            array_size(
                array_except(array_literal(layout.required_paths(), "string"), "paths")
            )
            == 0
        )

    return shapes.withColumn(
        "layout", first_match((fits(layout), layout.name) for layout in layouts)
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """From a row per turn (``conv_id``, ``turn``, ``role``, ``text``) to a row per conversation with its ``turns``.

    A null role or text is empty. Turns without a number come last, and equal numbers go by role, then text.
    """
    said = _turn(col("role"), col("text")).alias("said")
    in_order = sort_array(collect_list(struct(col("turn").isNull(), "turn", said)))
    return rows.groupBy("conv_id").agg(in_order.said.alias("turns"))


def to_messages_json(turns: Column) -> Column:
    """Turns as a JSON record of the ``messages`` layout."""
    messages = transform(
        turns, lambda turn: struct(turn.role.alias("role"), turn.text.alias("content"))
    )
    return to_json(struct(messages.alias("messages")))


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[ChatLayout]
) -> DataFrame:
    depth = max(
        path.count(".") + 1 for layout in layouts for path in layout.required_paths()
    )
    parsed = records.select("conv_id", try_parse_json("record").alias("parsed"))
    shaped = parsed.withColumn(
        "paths", sort_array(_field_paths(array("parsed"), lit(""), depth))
    )
    return shaped.withColumn("fingerprint", xxhash64("paths"))


def _field_paths(objects: Column, prefix: Column, depth: int) -> Column:
    """The distinct paths of the fields of an array of objects, down to ``depth`` levels. ``[]`` marks an array."""

    def of_field(entry: Column) -> Column:
        elements = _get_variant_field(entry.value, "", "array<variant>")
        # A name such as "a.b" must not pass for a nested field.
        name = translate(entry.key, ".[", "__")
        path = concat(prefix, name, when(elements.isNull(), "").otherwise("[]"))
        if depth == 1:
            return array(path)
        inner = coalesce(elements, array(entry.value))
        return let(
            path,
            lambda own: concat(
                array(own), _field_paths(inner, concat(own, lit(".")), depth - 1)
            ),
        )

    def of_object(value: Column) -> Column:
        fields = map_entries(_get_variant_field(value, "", "map<string, variant>"))
        return coalesce(flatten(transform(fields, of_field)), array())

    return array_distinct(flatten(transform(objects, of_object)))


def _get_variant_field(value: Column, path: str, kind: str) -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", kind)


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
