"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.chat import compute_chat_digests, format_chats
from tallyard.llm.chat_template import INSTRUCTION_TEMPLATE as TEMPLATE
from tallyard.llm.chat_template import ChatTemplate, Markup
from tests.llm.texts import documents, make_random_text

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [*TEMPLATE.controls, *TEMPLATE.other_role]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\\\<>[]/s \n", "INST", "SYS", "<\\s>"])
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.markup)) | adversarial_text, adversarial_text
        ),
        max_size=4,
    )
)
def test_escaping_prevents_control_token_injection_and_round_trips(turns):
    assert not any(
        token in TEMPLATE.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )
    formatted = "".join(text for turn in turns for text, _ in TEMPLATE.segments(*turn))
    assert list(TEMPLATE.read_turns(formatted)) == turns


def test_ordinary_text_is_not_escaped():
    assert TEMPLATE.escape(r"a[i] < \frac{1}{2} <b>") == r"a[i] < \frac{1}{2} <b>"


def test_rejects_template_vulnerable_to_marker_injection():
    with pytest.raises(ValueError, match="control string"):
        replace(TEMPLATE, markup={"user": Markup("User: ", "\n")})


def test_segments_follow_custom_template(spark):
    template = ChatTemplate(
        markup={
            "ask": Markup("<q>", "<end>"),
            "tell": Markup("<a>", "<end>", loss_on_text=True, loss_on_closing=True),
        },
        transitions={"idle": {"ask": "waiting"}, "waiting": {"tell": "idle"}},
        final_states=["idle"],
        controls=["<q>", "<a>", "<end>"],
    )
    row = format_chats(
        documents(spark, [(1, 5, "tell", "No<end>"), (1, 2, "ask", "Hi")], SCHEMA),
        template,
    ).first()
    assert (row.formatted, row.valid, row.complete) == (
        r"<q>Hi<end><a>No<\end><end>",
        True,
        True,
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"No<\end>",
        "<end>",
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"turns_per_page": 3, "chars_per_piece": 30}],
    ids=["whole", "in pieces"],
)
def test_validates_turn_order_across_pages(spark, sizes):
    cases = {
        "sua": (True, True),
        "ua" * 20: (True, True),
        "uau": (True, False),
        "a": (False, False),
    }
    cases |= {
        "uauuaua": (False, False),
        "uasua": (False, False),
        "ua" * 9 + "aua": (False, False),
    }
    roles = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (n, turn, roles[role], f"t{turn}")
        for n, order in enumerate(cases)
        for turn, role in enumerate(order)
    ]
    formatted_df = format_chats(documents(spark, rows, SCHEMA), **sizes)
    assert (formatted_df.count() > len(cases)) == bool(sizes)
    actual = sorted(compute_chat_digests(formatted_df).collect())
    assert [(row.valid, row.complete) for row in actual] == list(cases.values())
    assert actual[1].loss_sha256 == sha256(
        "".join(f"t{turn}" for turn in range(1, 40, 2))
    )


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text = make_random_text(1, 700_000)
    turns = [
        (-1, None, "?"),
        (0, "user", None),
        (1, "assistant", "é</s>"),
        (1, "assistant", "é</s>"),
        (1, "tool", ""),
    ]
    turns += [
        (2, "assistant", long_text),
        (None, "assistant", "a"),
        (None, "assistant", "b"),
    ]
    (row,) = compute_chat_digests(
        format_chats(documents(spark, [(None, *turn) for turn in turns[::-1]], SCHEMA))
    ).collect()
    loss_text = f"é</s>é</s>{long_text}ab"
    assert (row.conv_id, row.n_turns, row.valid) == (None, 8, False)
    assert (row.loss_chars, row.loss_sha256) == (len(loss_text), sha256(loss_text))
    assert row.turns_sha256 == sha256(
        "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    )
    assert (
        compute_chat_digests(format_chats(documents(spark, [], SCHEMA))).collect() == []
    )
