"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import lit

from cardsieve.llm.chat_layouts import (
    Layout,
    Say,
    to_json_records,
    to_canonical_turns,
    get_field_paths,
    fingerprint,
    summarize_layouts,
)
from cardsieve.llm.chat_template import (
    TURNS_PER_SECTION,
    ChatTemplate,
    format_turns,
    compute_round_trip_digests,
)
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Hello", "role": "assistant"},
            ],
            "id": 7,
        },
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "a"}, {"text": "b"}]}]},
        [("user", "a\n\nb")],
    ),
    (
        {"messages": [{"role": None, "content": None}, {"role": "tool", "content": 5}]},
        [("", ""), ("tool", "5")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]}, EXCHANGE[1:]),
    ({"dialog": [{"user": "Hi", "assistant": "Hello"}] * 2}, EXCHANGE * 2),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, EXCHANGE),
    (
        {"instruction": "Add", "context": "1 2", "response": "3"},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    ({"question": "\ud800", "answer": "Hello"}, [("user", "?"), EXCHANGE[1]]),
]


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def test_fingerprint_depends_only_on_field_paths():
    assert get_field_paths({"a": [{"b": 1}, {"c": None}]}) == {
        "a",
        "a[]",
        "a[].b",
        "a[].c",
    }
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": "x", "a": [{"b": 5}, {"b": 6}]},
        {"a": {"b": 1}, "c": 2},
    ]
    baseline, same_paths, different_paths = (
        fingerprint(get_field_paths(record)) for record in records
    )
    assert baseline == same_paths != different_paths


def test_normalizes_known_layouts_and_counts_unmapped_records(spark):
    invalid_texts = [
        None,
        "",
        '{"messages": [',
        "[" * 100_000,
        '{"title": "x"}',
        '{"title": "y"}',
    ]
    texts = [*(json.dumps(record) for record, _ in RECORDS), *invalid_texts]
    records_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "conv_id bigint, record string")
    )
    expected = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in enumerate(RECORDS)
        for i, turn in enumerate(turns)
    ]
    assert_same_rows(to_canonical_turns(records_df), expected)
    unmapped_df = summarize_layouts(records_df).filter("layout IS NULL")
    assert_same_rows(
        unmapped_df.select("fingerprint", "n_records"),
        [(None, 4), (fingerprint({"title"}), 2)],
    )


def test_formats_typed_table_with_custom_layout(spark):
    df = spark.createDataFrame(
        [("k", ("Hi", "Hello"))],
        "id string, ticket struct<asked: string, said: string>",
    )
    layout = Layout(
        "tickets",
        ["ticket.asked"],
        [Say(["ticket.asked"], "user"), Say(["ticket.said"], "assistant")],
    )
    formatted_df = format_turns(
        to_canonical_turns(to_json_records(df, "id"), [layout]),
        ChatTemplate(train_closing=True),
    )
    (row,) = formatted_df.collect()
    assert (row.conv_id, row.formatted) == (
        "k",
        "<|user|>\nHi</s>\n<|assistant|>\nHello</s>\n",
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hello</s>\n"
    ]


@pytest.mark.parametrize("piece_chars", [1 << 20, 50])
def test_round_trip_preserves_injected_markers_and_edge_case_turns(spark, piece_chars):
    fragments = ["</s>", "\n", "<|", "|>", "[INST]", "\\", "<", "|", "/s>", "😀", "$1"]
    injected_texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [
        (1, 3 * n - 20, text if n % 5 == 0 else "assistant", text)
        for n, text in enumerate(injected_texts)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 1, None, None),
        (2, 2, "user", "b"),
        (2, 2, "assistant", "z"),
    ]
    rows += [(None, 0, "assistant", "again")] * 2 + [
        (3, 0, "assistant", "long " * 300_000),
        (3, 1, "user", ""),
    ]
    assert 3 * len(injected_texts) > 2 * TURNS_PER_SECTION
    formatted_df = format_turns(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        piece_chars=piece_chars,
    )
    expected = []
    for key in (1, 2, 3, None):
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == key
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append((key, len(turns), digests[0], len(assistant_text), digests[1]))
    assert_same_rows(
        compute_round_trip_digests(formatted_df).drop("formatted_chars"), expected
    )
    text = "".join(row.formatted for row in formatted_df.collect())
    assert text.count("</s>") == len(rows) and "[INST]" not in text


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_round_trip_digests(
            format_turns(
                to_canonical_turns(
                    to_json_records(spark.createDataFrame([], TURNS_SCHEMA))
                )
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"closing": "\n"}, {"closing": "abab"}, {"reserved": ["a\\b"]}]
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
