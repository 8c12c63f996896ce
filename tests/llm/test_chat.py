"""Tests for chat normalization and formatting. All conversations, including turn injection attempts, are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import parse_json

from shelfcast.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    parse_chats,
)
from shelfcast.llm.chat_layouts import (
    STANDARD_LAYOUTS,
    FieldTurn,
    Layout,
    normalize_turns,
    extract_field_paths,
    collect_turns,
)
from shelfcast.llm.queries import read_table
from tests.comparing import assert_rows_equal
from tests.llm.making import read_table_rows, with_conflicting_columns
from tests.making import make_df

TURNS_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"
TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
FRAGMENTS = [
    *"&#;<[|>\\$\n é🌿",
    "&#60;",
    "&#38;",
    "&#10;",
    "<|im_start|>",
    "<|im_end|>",
    "</s>",
    "[INST]",
    "<<SYS>>",
]


def make_records_df(spark, *records):
    serialized = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return with_conflicting_columns(
        make_df(spark, "conv_id long, record string", enumerate(serialized))
    )


def test_every_layout_normalizes_to_canonical_turns(spark):
    messages = [
        {"role": "user", "content": "Q", "name": "x"},
        {"content": "A", "role": "assistant"},
    ]
    multipart_messages = [
        {"role": "user", "content": [{"text": "Q"}, {"text": "R"}]},
        {"role": None, "content": None},
    ]
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A"},
        {"from": "tool", "value": "[1]"},
    ]
    with_context = {"instruction": "Q", "context": "C", "response": "A"}
    cases = [
        ({"id": {"deep": [1]}, "messages": messages}, "messages", EXCHANGE),
        ({"messages": multipart_messages}, "messages", [("user", "QR"), ("", "")]),
        (
            {"system": "S", "conversations": speakers},
            "speakers",
            [("system", "S"), *EXCHANGE, ("tool", "[1]")],
        ),
        ({"completion": "A", "prompt": "Q"}, "prompt_completion", EXCHANGE),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [("user", "Q"), ("assistant", "42")],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction_output",
            EXCHANGE,
        ),
        (with_context, "instruction_response", [("user", "Q\n\nC"), EXCHANGE[1]]),
    ]
    normalized_df = normalize_turns(
        make_records_df(spark, *(record for record, _, _ in cases))
    ).drop("fingerprint")
    assert_rows_equal(
        normalized_df,
        [(n, layout, turns) for n, (_, layout, turns) in enumerate(cases)],
    )


def test_unmatched_and_ambiguous_records_yield_rows_with_null_output(spark):
    ambiguous_record = {
        "prompt": "Q",
        "completion": "A",
        "question": "Q",
        "answer": "A",
    }
    unmatched_df = make_records_df(
        spark,
        None,
        "",
        "{cut off",
        "[1]",
        {"prompt": "Q"},
        {"messages": [{"from": "x"}]},
        ambiguous_record,
    )
    assert_rows_equal(
        format_chats(normalize_turns(unmatched_df)), [(n, None, None) for n in range(7)]
    )


def test_field_paths_traverse_nested_arrays_and_objects(spark):
    nested_df = make_records_df(
        spark, {"a": [{"b": 1}, {"c": {"d": None}}], "e": "text"}
    )
    (paths,) = nested_df.select(
        extract_field_paths(parse_json("record"), depth=4)
    ).first()
    assert sorted(paths) == ["a", "a[]", "a[].b", "a[].c", "a[].c.d", "e"]


def test_accepts_custom_layout_and_rejects_duplicate_layouts(spark):
    mapping = [
        FieldTurn("user", ["ticket.body"]),
        FieldTurn("assistant", ["ticket.reply"]),
    ]
    ticket_layout = Layout("ticket", ["ticket.body", "ticket.reply"], [], mapping)
    records_df = make_records_df(spark, {"ticket": {"body": "Q", "reply": "A"}})
    assert_rows_equal(
        normalize_turns(records_df, [*STANDARD_LAYOUTS, ticket_layout]).select(
            "layout", "turns"
        ),
        [("ticket", EXCHANGE)],
    )
    with pytest.raises(ValueError, match="same field paths"):
        normalize_turns(records_df, [ticket_layout, ticket_layout])


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "b", None),
        (1, 2, None, "y"),
        *[(1, 0, "a", "x")] * 2,
        (None, 0, "a", "w"),
    ]
    expected_turns = [("a", "x"), ("a", "x"), ("", "y"), ("b", ""), ("user", "z")]
    assert_rows_equal(
        collect_turns(with_conflicting_columns(make_df(spark, TURN_ROWS_SCHEMA, rows))),
        [(1, expected_turns), (None, [("a", "w")])],
    )


def test_template_delimits_turns_and_loss_mask_selects_assistant_text(spark):
    chats = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, [("user", "é</s>"), ("assistant", "a&b")]),
            (2, []),
            (None, [(None, None)]),
        ],
    )
    text = (
        "<|im_start|>user\né&#60;/s><|im_end|>\n<|im_start|>assistant\na&b<|im_end|>\n"
    )
    expected = [
        (1, text, [(text.encode().index(b"a&b"), 3)]),
        (2, "", []),
        (None, "<|im_start|>\n<|im_end|>\n", []),
    ]
    assert_rows_equal(format_chats(with_conflicting_columns(chats)), expected)


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "</s>", reserved=["<<SYS>>"])]
)
def test_formatting_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(n)
        ]
        for n in [*range(40), 3000]
    ]
    chats.append([("assistant", "long </s> " * 100_000)])
    parsed_df = parse_chats(
        format_chats(make_df(spark, TURNS_SCHEMA, enumerate(chats)), template), template
    ).sort("conv_id")
    for row, turns in zip(parsed_df.collect(), chats, strict=True):
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row.formatted.count(template.turn_start)
            == row.formatted.count(template.turn_end)
            == len(turns)
        )
        assert not any(token in row.formatted for token in template.reserved)


def test_template_rejects_markers_vulnerable_to_injection():
    for start, end in (("### Turn", "</s>"), ("<<", ">>")):
        with pytest.raises(ValueError):
            ChatTemplate(start, end)


def test_sample_conversation_digests_match_source_rows(spark, small_dir):
    full_text = defaultdict(str)
    loss_text = defaultdict(str)
    n_turns = defaultdict(int)
    for conv_id, _, role, text in sorted(
        read_table_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        full_text[conv_id] += f"{role}\n{text}\n"
        loss_text[conv_id] += text * (role == "assistant")
        n_turns[conv_id] += 1

    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = compute_chat_digests(
        format_chats(collect_turns(read_table(spark, small_dir, "conversations")))
    )
    expected = [
        (
            n,
            n_turns[n],
            compute_digest(full_text[n]),
            len(loss_text[n]),
            compute_digest(loss_text[n]),
        )
        for n in full_text
    ]
    assert_rows_equal(digests.drop("formatted_chars"), expected)


def test_empty_input_returns_no_chats(spark):
    assert_rows_equal(
        compute_chat_digests(
            format_chats(collect_turns(make_df(spark, TURN_ROWS_SCHEMA, [])))
        ),
        [],
    )
    assert_rows_equal(normalize_turns(make_records_df(spark)), [])
