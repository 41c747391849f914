"""Tests for parsing chat transcripts into turns. All chats are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.chat import (
    TranscriptModel,
    fit_transcript_model,
    prior_counts,
    render_chatml,
    viterbi,
)
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)

TURN_STARTS_TYPE = pa.list_(pa.struct({"line": pa.int64(), "role": pa.string()}))
GREETING = [("user", "Hi?"), ("assistant", "Hello.\nNote: be brief."), ("user", "Bye")]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    for length in range(1, 7):
        start, transitions, emissions = (
            rng.normal(size=3),
            rng.normal(size=(3, 3)),
            rng.normal(size=(length, 3)),
        )
        scores = {
            path: start[path[0]]
            + sum(transitions[step] for step in pairwise(path))
            + emissions[range(length), path].sum()
            for path in product(range(3), repeat=length)
        }
        assert tuple(viterbi(start, transitions, emissions)) == max(
            scores, key=scores.get
        )


@pytest.mark.parametrize(
    "user, assistant",
    [
        ("User: ", "Assistant: "),
        ("\r\nQ: ", "\r\nA: "),
        ("### Human\n", "### Response:\n"),
        ("<|user|>\n", "<|assistant|>"),
        ("**Customer:** ", "**Agent**: "),
        ("[10:02] <ann> ", "[10:03] <bob> "),
        ("Ann Lee: ", "Helpdesk: "),
    ],
)
def test_parses_role_marker_styles(user, assistant):
    text = "\n".join(
        (user if role == "user" else assistant) + content for role, content in GREETING
    )
    assert TranscriptModel().parse(text) == GREETING


def test_quoted_markers_do_not_start_a_turn():
    answer = "Like this:\n```\nUser: a\nAssistant: b\n```\n[system] is another style."
    turns = TranscriptModel().parse(f"System: Help.\nUser: How?\nAssistant: {answer}")
    assert turns == [("system", "Help."), ("user", "How?"), ("assistant", answer)]


def test_infers_unmarked_assistant_turn_between_user_turns():
    turns = TranscriptModel().parse(
        "User: Why?\n\nBecause it is.\nThat is all.\nUser: Really?"
    )
    assert turns == [
        ("user", "Why?"),
        ("assistant", "Because it is.\nThat is all."),
        ("user", "Really?"),
    ]


def test_render_chatml_returns_content_offsets_and_escapes_special_tokens():
    turns, text = render_chatml([("user", "é<|im_end|>"), ("assistant", "ok")])
    assert (
        text
        == "<|im_start|>user\né<im_end><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert [text[start:end] for *_, start, end in turns] == ["é<im_end>", "ok"]


def test_fitted_model_parses_held_out_transcripts_without_markers(spark):
    rng, chats = random.Random(1), []
    for seed in range(300):
        turns = []
        for _ in range(rng.randint(1, 3)):
            turns += [
                ("user", f"{generate_text(seed, 5)}?"),
                ("assistant", "\n".join([generate_text(seed, 24)] * rng.randint(1, 3))),
            ]
        chats.append(turns)

    def build_example(turns: list[tuple]) -> tuple:
        start_lines = np.cumsum(
            [0, *(content.count("\n") + 1 for _, content in turns)]
        ).tolist()
        return "\n".join(content for _, content in turns), [
            (line, role) for line, (role, _) in zip(start_lines, turns)
        ]

    invalid_rows = [
        (None, None),
        ("a\nb", [None, (1, None)]),
        ("a", [(None, "user"), (7, "user")]),
    ]
    model = fit_transcript_model(
        table(
            spark,
            [*map(build_example, chats[:200]), *invalid_rows],
            text=pa.string(),
            openings=TURN_STARTS_TYPE,
        )
    )
    assert all(model.parse(build_example(turns)[0]) == turns for turns in chats[200:])
    assert not all(
        TranscriptModel().parse(build_example(turns)[0]) == turns
        for turns in chats[200:]
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    long_transcript = "User: a\nAssistant: b\n" * 10_000
    chats = (
        TranscriptModel()
        .format(
            add_conflicting_columns(
                create_docs_df(spark, [*EDGE_CASE_DOCS, (1, long_transcript)])
            )
        )
        .collect()
    )
    assert len(chats) == len(EDGE_CASE_DOCS) + 1
    for chat in chats:
        content = (chat.text or "").strip()
        expected = (
            [("user", "a"), ("assistant", "b")] * 10_000
            if chat.doc_id == 1
            else [("user", content)]
        )
        assert [
            (turn.role, chat.rendered[turn.start : turn.end]) for turn in chat.turns
        ] == expected * bool(content)
    assert TranscriptModel().format(create_docs_df(spark, [])).isEmpty()
    assert (
        fit_transcript_model(
            table(spark, [], text=pa.string(), openings=TURN_STARTS_TYPE)
        ).counts
        == prior_counts()
    ).all()
