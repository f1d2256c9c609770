"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyard.llm import chat, queries
from tallyard.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    format_turns,
    assemble_conversations,
)
from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns
from tests.shuffles import measured

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def assert_round_trip(turns_df) -> None:
    expected = defaultdict(list)
    for row in turns_df.fillna("").orderBy("turn", "role", "text").collect():
        expected[row.conv_id].append((row.role, row.text))
    parsed_df = assemble_conversations(format_turns(turns_df)).select(
        "conv_id",
        chat.parse_turns(F.col("text")),
        chat.extract_trainable_text(F.col("segments")),
    )
    assert {row.conv_id: row[1:] for row in parsed_df.collect()} == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


def test_segments_and_loss_flags(spark):
    turns_df = make_df(
        spark, [(1, 5, "assistant", "R&D</s>"), (1, 2, "user", "[INST]")], SCHEMA
    )
    conversation = assemble_conversations(format_turns(turns_df)).first()
    assert conversation.valid
    assert conversation.text == "<s>[INST]&4;[/INST][REPLY]R&0;D&7;</s>"
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        "R&0;D&7;"
    ]


def test_custom_template_includes_end_of_turn_marker_in_loss(spark):
    roles = {
        "user": RoleFormat("<u>", "<e>"),
        "assistant": RoleFormat("<a>", "<e>", True, True),
    }
    template = replace(INSTRUCT_TEMPLATE, begin="", roles=roles)
    turns_df = make_df(
        spark, [(1, 0, "user", "<e>"), (1, 1, "assistant", "no")], SCHEMA
    )
    parsed_df = assemble_conversations(format_turns(turns_df, template)).select(
        chat.parse_turns(F.col("text"), template),
        chat.extract_trainable_text(F.col("segments"), template),
    )
    assert parsed_df.first() == ([("user", "<e>"), ("assistant", "no")], "no<e>")


@pytest.mark.parametrize(
    "change", [{"begin": "[INST"}, {"begin": "<s><"}, {"escape": "["}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


@pytest.mark.parametrize("block_turns", [2, 4_096])
def test_state_machine_accepts_exactly_the_valid_role_sequences(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block_turns)
    sequences = [
        "".join(seq) for length in range(1, 6) for seq in product(ROLES, repeat=length)
    ]
    rows = [
        (n, t, ROLES[r], "")
        for n, seq in enumerate(sequences)
        for t, r in enumerate(seq)
    ]
    result = assemble_conversations(
        format_turns(make_df(spark, rows, SCHEMA))
    ).collect()
    by_sequence = {sequences[row.conv_id]: row for row in result}
    valid_sequences = {seq for seq in sequences if re.fullmatch("s?ua(t+a|ua)*", seq)}
    assert {seq for seq, row in by_sequence.items() if row.valid} == valid_sequences
    error_positions = [
        by_sequence[seq].first_fault for seq in ("a", "uaau", "suaux", "uau")
    ]
    assert error_positions == [0, 2, 4, None]


def test_sample_conversations_round_trip(spark, sample_dir):
    assert_round_trip(queries.read_table(spark, sample_dir, "conversations"))


def test_edge_case_rows_and_embedded_markers_round_trip(spark, rng):
    fragments = [
        *INSTRUCT_TEMPLATE.marks,
        *"&;01[]<>/\n😀 ",
        "&0;",
        "&4;",
        "[INST",
        "s>",
    ]
    rows = [
        (None, 0, "user", None),
        (None, None, None, ""),
        (99, 0, "assistant", "[INST]" * 10**5),
    ]
    for _ in range(400):
        role = rng.choice([*ROLES.values(), None, "[TURN]"])
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        rows.append((rng.randrange(30), rng.randrange(-2, 6), role, text))
    assert_round_trip(
        with_conflicting_columns(make_df(spark, rows + rows[:50], SCHEMA))
    )
    assert_round_trip(make_df(spark, [], SCHEMA))


def test_large_conversation_is_distributed_across_tasks(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 50)
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "'hi' AS text"
    )
    with measured(spark) as shuffle_metrics:
        formatted_df = format_turns(turns_df).filter("in_order AND position = turn")
        assert formatted_df.count() == 20_000
    assert shuffle_metrics.largest_read < 20_000 / 4
