"""Tests for chat formatting: expected output, turn order validation and round trips. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from ratewright.llm import jobs
from ratewright.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    audit_conversations,
    format_turns,
    assemble_conversations,
    parse_formatted_turns,
)
from ratewright.llm.tables import SCHEMAS, read_table
from tests.llm.frames import table

SCHEMA = SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "_": None}


def collect_digests(rows) -> dict:
    conversations, digests = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return digests


def test_formats_conversation_with_default_template(spark):
    turns = [
        (1, 2, "assistant", "No </s>"),
        (1, 0, "system", None),
        (1, 1, "user", r"[INST] a\b"),
    ]
    [row] = assemble_conversations(format_turns(table(spark, turns, SCHEMA))).collect()
    assert (
        row.text == r"<s><<SYS>><</SYS>>[INST][\INST] a\\b[/INST][REPLY]No <\/s></s>"
        and row.valid
    )
    assert [segment.text for segment in row.segments if segment.loss] == [r"No <\/s>"]


@pytest.mark.parametrize("stretch_turns", [1, 2, 1024])
def test_validates_turn_order_across_chunk_boundaries(spark, stretch_turns):
    cases = {
        "suaua": {},
        "ua": {},
        "uau": {2: "unfinished"},
        "aua": {0: "out_of_order"},
        "uuasua": {1: "out_of_order", 3: "out_of_order"},
        "uta_": {1: "unknown_role", 3: "unknown_role"},
    }
    turns = [
        (conv_id, turn - 2, ROLES[role], "hi")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    errors = {roles: {} for roles in cases}
    for row in (
        format_turns(table(spark, turns, SCHEMA), stretch_turns=stretch_turns)
        .dropna()
        .collect()
    ):
        errors[[*cases][row.conv_id]][row.position] = row.error
    assert errors == cases


def test_adversarial_and_edge_case_turns_round_trip(spark, no_broadcasts):
    rng = random.Random(1)
    fragments = [*INSTRUCTION_TEMPLATE.markers(), *"\\<[]>/s\n$é😀", "INST]", "<\\/s>"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = [*ROLES.values(), "</s>\\"]
    turns = [
        (
            rng.choice([0, 0, None, n // 9]),
            n // 2,
            rng.choice(roles),
            make_adversarial_text(),
        )
        for n in range(1500)
    ]
    turns += [turns[0], (1, None, "user", None), (2, 5, "assistant", "</s>" * 200_000)]
    formatted = format_turns(table(spark, turns, SCHEMA), stretch_turns=50)
    for df in (formatted, formatted.repartition(5)):
        assert {
            row[0]: row[1:5] for row in audit_conversations(df).collect()
        } == collect_digests(turns)
    for row in parse_formatted_turns(formatted).collect():
        assert not any(
            marker in row.segments[-2].text for marker in INSTRUCTION_TEMPLATE.markers()
        )


def test_applies_custom_template_and_splits_at_max_turns(spark):
    roles = {
        "q": Role("<q>", "</q>", ("a",)),
        "a": Role("<a>", "<end>", ("q",), True, True, closing_loss=True),
    }
    turns = table(
        spark, [(1, turn, "qa"[turn % 2], str(turn)) for turn in range(4)], SCHEMA
    )
    parts = sorted(
        assemble_conversations(
            format_turns(turns, ChatTemplate(roles, ("q",), "<go>")), max_turns=2
        ).collect()
    )
    assert [part.text for part in parts] == [
        "<go><q>0</q><a>1<end>",
        "<q>2</q><a>3<end>",
    ]
    assert [segment.text for segment in parts[1].segments if segment.loss] == [
        "3",
        "<end>",
    ]


@pytest.mark.parametrize(
    "role", [("<u>", "<s>x"), ("<u>", "##"), ("<s>", "</u>"), ("<u>", "</u>", ("x",))]
)
def test_rejects_ambiguous_template(role):
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role(*role)}, ("user",))


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_turns(table(spark, [], SCHEMA))).collect() == []


def test_chat_digests_job_round_trips_input(spark, medium_dir):
    expected = collect_digests(read_table(spark, medium_dir, "conversations").collect())
    assert {
        row[0]: row[1:5] for row in jobs.chat_digests(spark, medium_dir).collect()
    } == expected
