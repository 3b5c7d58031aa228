"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from latebird.llm.chat import (
    INSTRUCT,
    Role,
    Template,
    format_conversations,
    format_turns,
)
from latebird.llm.queries import audit_chat_formatting
from tests.llm.support import uses_python_workers, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

TEMPLATE_WITH_TOOLS = Template(
    roles={
        "user": Role(
            "<|start|>user\n", "<|end|>\n", may_precede=("assistant",), may_start=True
        ),
        "assistant": Role(
            "<|start|>assistant\n",
            "<|end|>\n",
            ("user", "tool"),
            learn_text=True,
            learn_closing=True,
        ),
        "tool": Role("<|start|>tool\n", "<|end|>\n"),
    },
    controls=("<|start|>", "<|end|>", "<|who|>", "<|says|>"),
    unknown=("<|who|>", "<|says|>", "<|end|>\n"),
)


def test_formats_conversation_as_segments_with_loss_flags(spark):
    rows = [
        (1, 2, "assistant", "Use </s> \\o/"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST]?"),
    ]
    turns = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), ["state", "segments", "block", "conversation"]
    )
    formatted = format_conversations(turns)
    (row,) = formatted.collect()
    assert row.text == r"[SYS][/SYS][INST][\INST]?[/INST]<s>Use <\/s> \\o/</s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"Use <\/s> \\o/"
    ]
    assert row.in_order and row.is_finished and not uses_python_workers(formatted)
    (row,) = format_conversations(turns, TEMPLATE_WITH_TOOLS).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"Use </s> \\o/",
        "<|end|>\n",
    ]


@pytest.mark.parametrize("turns_per_block", [1, 4, 1000])
def test_validates_role_transitions(spark, turns_per_block):
    rng = random.Random(0)
    allowed = {
        ("start", "system"),
        ("start", "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    }
    rows, expected = [], {}
    for conv_id in [None, *range(30)]:
        previous_role = "start"
        for turn in [*sorted(rng.sample(range(-9, 40), 12)), None]:
            role = rng.choice(
                ["user", "user", "assistant", "assistant", "system", "narrator", None]
            )
            rows.append((conv_id, turn, role, "text"))
            expected[conv_id, turn], previous_role = (
                previous_role,
                role,
            ) in allowed, role
    actual = format_turns(
        table(spark, rows, TURNS_SCHEMA), turns_per_block=turns_per_block
    ).collect()
    assert {
        (row.conv_id, row.turn): row.in_order for row in actual
    } == expected and len(actual) == len(rows)


@pytest.mark.parametrize("template", [INSTRUCT, TEMPLATE_WITH_TOOLS])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    parts = [
        *template.controls,
        *(control[:2] for control in template.controls),
        *"\\\\<[|/s>]$\n\r\x00🙂",
        "user",
    ]

    def fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    expected = {
        n: [(rng.choice([*template.roles, fuzz_text()]), fuzz_text()) for _ in range(5)]
        for n in range(200)
    }
    expected[-1] = [("user", "long \\ </s>" * 100_000), *[("assistant", "a")] * 3000]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in expected.items()
        for n, turn in enumerate(turns)
    ]
    parsed = format_conversations(table(spark, rows, TURNS_SCHEMA), template).select(
        "conv_id", template.parse(F.col("text"))
    )
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed.collect()
    } == expected


def test_orders_ties_duplicates_and_nulls_deterministically(spark):
    rows = [
        (1, None, "assistant", "z\\"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "é</s>")] * 2
    (row,) = audit_chat_formatting(table(spark, rows, TURNS_SCHEMA)).collect()
    transcript = (
        "\n\nuser\na\nuser\nb\nassistant\né</s>\nassistant\né</s>\nassistant\nz\\\n"
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, "é</s>é</s>z\\")
    ]
    assert (
        row.n_turns,
        row.loss_chars,
        row.in_order,
        row.turns_sha256,
        row.loss_sha256,
    ) == (6, 12, False, *digests)


def test_empty_input_returns_no_conversations(spark):
    assert audit_chat_formatting(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("control", ["<", "a\\b", "INST", "]x", "abab"])
def test_template_rejects_ambiguous_control_tokens(control):
    with pytest.raises(ValueError):
        replace(INSTRUCT, controls=(*INSTRUCT.controls, control))
