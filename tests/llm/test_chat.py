"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlake.llm.chat_layouts import LAYOUTS, FixedRoleTurn, normalize_turns
from chatterlake.llm.chat_templates import ChatTemplate, format_conversations
from tests.llm.corpus import table, with_clashing_columns

EXCHANGE = [("user", "hi"), ("assistant", "ho")]
TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def make_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return table(spark, {"record": pa.string()}, [(text,) for text in texts])


def conversations(spark, rows):
    return table(
        spark,
        {"conv_id": pa.int64(), "position": pa.int64(), "turns": TURNS_TYPE},
        rows,
    )


def test_all_layouts_normalize_to_same_turns(spark):
    content_parts = [{"type": "text", "text": "ho"}, {"type": "image"}]
    records = [
        {
            "messages": [
                {"role": "user", "content": "hi"},
                {"role": "assistant", "content": content_parts},
            ]
        },
        {
            "id": 3,
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "ho"},
            ],
        },
        {"prompt": "hi", "response": "ho"},
        {"instruction": "hi", "input": "", "response": "ho"},
        {"question": "hi", "answer": "ho", "system": None},
    ]
    rows = normalize_turns(
        with_clashing_columns(make_records_df(spark, records))
    ).collect()
    assert [row.layout for row in rows] == [
        "messages",
        "conversations",
        "prompt",
        "instruction",
        "question",
    ]
    assert all(row.turns == EXCHANGE for row in rows)


def test_fingerprint_depends_only_on_paths_and_can_be_pinned_to_layout(spark):
    records = [
        {"prompt": "a", "x": {"y": ["b"]}},
        {"x": {"y": ["c", "d"]}, "prompt": 7},
        {"prompt": "a", "x": {"y": "b"}},
    ]
    first, same_paths, other_paths = normalize_turns(
        make_records_df(spark, records)
    ).collect()
    assert (
        first.paths == ["prompt", "x.y[]"]
        and first.fingerprint == same_paths.fingerprint != other_paths.fingerprint
    )

    layouts = {**LAYOUTS, "own": [FixedRoleTurn("tool", ["x.y[]"])]}
    rows = normalize_turns(
        make_records_df(spark, records), layouts, pinned={first.fingerprint: "own"}
    ).collect()
    assert [row.turns for row in rows] == [
        [("tool", "b")],
        [("tool", "c\n\nd")],
        [("user", "a")],
    ]


def test_malformed_and_edge_case_records_are_not_dropped(spark):
    unparseable = [
        None,
        "",
        "[1]",
        '{"prompt": "a"',
        "[" * 100_000,
        {"text": "no chat"},
        {"messages": "no list"},
    ]
    edge_cases = [
        '{"prompt": "a", "prompt": "\\ud83d 1"}',
        {"role": None, "text": None},
        {"question": "2+2", "answer": 4.0},
    ]
    rows = normalize_turns(make_records_df(spark, unparseable + edge_cases)).collect()
    assert [(row.layout, row.turns) for row in rows[: len(unparseable)]] == [
        (None, None)
    ] * len(unparseable)
    assert [row.turns for row in rows[len(unparseable) :]] == [
        [("user", "? 1")],
        [("", "")],
        [("user", "2+2"), ("assistant", "4.0")],
    ]
    assert normalize_turns(make_records_df(spark, [])).collect() == []


def test_adversarial_texts_round_trip_without_injecting_control_strings(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "\\",
        "/s>",
        "INST]",
        "|turn|>",
        "\n",
        "🙂",
        "$0",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randrange(7))
        ]
        for _ in range(300)
    ]
    chats.append([("user", "long </s>" * 100_000), ("assistant", "end")])
    formatted_df = format_conversations(
        conversations(spark, [(i, 0, turns) for i, turns in enumerate(chats)])
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substring("text", span["start"] + 1, span["length"])
        ),
    )
    parsed_df = formatted_df.withColumns(
        {"turns": template.read_turns(F.col("text")), "masked": loss_texts}
    )
    for row, turns in zip(parsed_df.sort("conv_id").collect(), chats, strict=True):
        assert row.turns == turns and row.masked == [
            text for role, text in turns if role == "assistant"
        ]
        assert [row.text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * 6


def test_formatting_orders_and_splits_records_with_ties_and_nulls(spark):
    rows = [
        (1, None, [("user", "last")]),
        (1, 2, [("user", "next part")]),
        (1, 1, [("user", "b"), (None, None)]),
        *[(1, 1, [("user", "a")])] * 2,
        (1, 0, None),
        (None, 0, [("assistant", "x\\y")]),
    ]
    template = ChatTemplate("{turn}", "{text}", "{end}", reserved=())
    input_df = with_clashing_columns(conversations(spark, rows))
    formatted_df = format_conversations(
        input_df, template, records_per_part=2, position="position"
    )
    assert formatted_df.sort("conv_id", F.asc_nulls_last("part")).collect() == [
        (None, 0, 1, "{turn}assistant{text}x\\y{end}", [(21, 3)]),
        (
            1,
            0,
            4,
            "{turn}user{text}a{end}" * 2 + "{turn}user{text}b{end}{turn}{text}{end}",
            [],
        ),
        (1, 1, 1, "{turn}user{text}next part{end}", []),
        (1, None, 1, "{turn}user{text}last{end}", []),
    ]
    assert format_conversations(conversations(spark, [])).collect() == []


@pytest.mark.parametrize("reserved", ["<<SYS>>", "</s", "x", "<a\\b>"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=[reserved])
