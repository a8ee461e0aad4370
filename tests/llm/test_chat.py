"""Tests for chat layout normalisation and chat template round trips. All conversations are synthetic."""

import json
from random import Random

from pyspark.sql.functions import col

from hearthstat.llm.chat_layouts import (
    ChatLayout,
    TurnSpec,
    normalize_turns,
    collect_turns,
    to_messages_json,
    build_schema_catalogue,
)
from hearthstat.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from hearthstat.llm.queries import formatted_chat_digests
from hearthstat.operators.sizing import create_small_df

ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")
MULTIPART_MESSAGE = {"role": "user", "content": [{"text": "a"}, {"text": "b"}]}
CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        [ASKED, ANSWERED],
    ),
    (
        {
            "prompt": "P",
            "messages": [{"role": None, "content": None}, {"role": "tool"}],
        },
        [("", ""), ("tool", "")],
    ),
    (
        {"messages": [{"role": "user", "content": '[{"text": "not parts"}]'}]},
        [("user", '[{"text": "not parts"}]')],
    ),
    (
        {"system": "S", "messages": [MULTIPART_MESSAGE, {"role": "x", "content": "c"}]},
        [("system", "S"), ("user", "ab"), ("x", "c")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        [ASKED, ANSWERED],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, [ASKED, ANSWERED]),
    (
        {"instruction": "Do", "input": "this", "output": 4, "history": [["Q", "A"]]},
        [ASKED, ANSWERED, ("user", "Do\n\nthis"), ("assistant", "4")],
    ),
    (
        {"prompt": "Q", "completion": "A", "meta": {"source": {"name": "n"}}},
        [ASKED, ANSWERED],
    ),
    ({"question": "Q", "answer": "A"}, [ASKED, ANSWERED]),
    ({"messages[].role": "user", "messages[].content": "flat names"}, None),
    ({"body": {"q": "Q", "a": "A"}}, None),
    (["not", "an", "object"], None),
]


def records(spark, texts):
    rows = [(*row, "clash") for row in enumerate(texts)]
    return create_small_df(spark, rows, "conv_id long, record string, layout string")


def turns_to_tuples(turns):
    return turns and list(map(tuple, turns))


def test_normalizes_known_layouts_and_keeps_unmatched_records(spark):
    input_df = records(
        spark, [*(json.dumps(record) for record, _ in CASES), "{cut off", "", None]
    )
    actual = sorted(normalize_turns(input_df).collect())
    assert [turns_to_tuples(row.turns) for row in actual] == [
        *(turns for _, turns in CASES),
        None,
        None,
        None,
    ]
    assert [row.layout is None for row in actual] == [
        row.turns is None for row in actual
    ]


def test_schema_fingerprint_depends_only_on_paths_and_custom_layouts_are_supported(
    spark,
):
    texts = [
        '{"body": {"q": "Q", "a": "A"}}',
        '{"body": {"a": "B", "q": null}}',
        '{"body": [{"a": 1}, {"q": 2}]}',
    ]
    custom_layouts = [
        ChatLayout(
            "nested", [TurnSpec("user", "body.q"), TurnSpec("assistant", "body.a")]
        )
    ]
    catalogue_df = (
        build_schema_catalogue(records(spark, texts), custom_layouts)
        .orderBy("records")
        .select("paths", "records", "layout")
    )
    assert catalogue_df.collect() == [
        (["body[]", "body[].a", "body[].q"], 1, None),
        (["body", "body.a", "body.q"], 2, "nested"),
    ]
    assert turns_to_tuples(
        min(normalize_turns(records(spark, texts), custom_layouts).collect()).turns
    ) == [ASKED, ANSWERED]


def test_text_with_special_tokens_round_trips_exactly(spark, runs_python):
    rng = Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<", "|", "\\", "<\\|"]
    fragments += ["\n", "$1", "é\U0001f3e0", '"', "\0"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(n % 7 + 1)
        ]
        for n in range(150)
    ]
    chats += [
        [("assistant", "long " * 200_000)],
        [("assistant", fuzz_text()) for _ in range(5_000)],
    ]
    texts = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    ]
    formatted_df = format_chats(records(spark, texts))
    formatted_col = col("formatted")
    parsed_df = formatted_df.select(
        "*",
        parse_turns(formatted_col),
        extract_masked_texts(formatted_col, col("loss_mask")),
    )
    assert not runs_python(parsed_df)
    for chat, (_, _, text, mask, turns, masked_texts) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert turns_to_tuples(turns) == chat and text.count("<|") == 3 * len(chat)
        assert masked_texts == [
            content for role, content in chat if role == "assistant"
        ]
        text_bytes = text.encode()
        assert all(text_bytes.startswith(b"<|im_end|>", span.end) for span in mask)


def test_collect_turns_orders_turns_deterministically(spark):
    rows = [(1, None, "user", "last"), (1, 2, "b", None), (1, 2, None, "tie")]
    rows += [(1, 0, *ASKED), (1, 0, *ASKED), (None, 0, *ASKED)]
    conversations_df = collect_turns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )
    normalized_df = normalize_turns(
        conversations_df.select(
            "conv_id", to_messages_json(col("turns")).alias("record")
        )
    )
    actual = {
        row.conv_id: turns_to_tuples(row.turns) for row in normalized_df.collect()
    }
    assert actual == {
        1: [ASKED, ASKED, ("", "tie"), ("b", ""), ("user", "last")],
        None: [ASKED],
    }


def test_chat_digests_handle_empty_input_and_null_records(spark):
    assert formatted_chat_digests(records(spark, [])).collect() == []
    assert formatted_chat_digests(records(spark, [None])).collect() == [
        (0, *[None] * 6)
    ]
