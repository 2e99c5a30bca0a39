"""Tests for transcript parsing and rendering. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsieve.llm.chat import (
    observe,
    parse_transcripts,
    train_transcript_model,
    viterbi,
)
from postsieve.llm.queries import formatted_transcripts
from postsieve.operators.frames import create_local_df
from tests.llm.corpora import generate_text

LABELLED_SCHEMA = "labelled_turns array<struct<role: string, lines: string>>"
STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "### Rules\n", "user": "### Human\n", "assistant": "### AI\n"},
    {"system": "[Setup] ", "user": "[Q] ", "assistant": "[A] "},
]


def generate_conversation(seed: int) -> list[tuple[str, str]]:
    roles = ["system"] * (seed % 4 == 0) + ["user", "assistant"] * (1 + seed % 3)
    roles += ["user"] * (seed % 5 // 2)
    endings = [
        "",
        "",
        f"\n{generate_text(seed, 5)}",
        f"\nNote: {generate_text(seed, 4)}",
    ]
    rng = random.Random(seed)
    return [
        (role, generate_text(seed + i, 9) + rng.choice(endings))
        for i, role in enumerate(roles)
    ]


def written(seed: int) -> list[tuple[str, str]]:
    """Render a conversation in one of ``STYLES``, omitting assistant markers for every seventh seed."""
    style = {**STYLES[seed // 3 % 3], **({"assistant": ""} if seed % 7 == 0 else {})}
    return [
        (role, f"{style[role]}{content}\n")
        for role, content in generate_conversation(seed)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        None,
        [],
        [None, ("user", None), (None, "who: ?"), ("narrator", "once"), ("user", "")],
    ]
    rows = [(turns,) for turns in [*map(written, range(150)), *edge_cases]]
    return train_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_parses_unseen_conversations_exactly(model):
    for seed in range(200, 300):
        assert model.parse(
            "\n".join(lines for _, lines in written(seed))
        ) == generate_conversation(seed)


@pytest.mark.parametrize("marker", ["{}: ", "**{}:** ", "<|{}|>\n"])
def test_infers_roles_from_turn_order_for_unseen_speakers_and_styles(model, marker):
    turns = [
        ("Ada", generate_text(1, 9)),
        ("Bot 2", generate_text(2, 9)),
        ("Ada", generate_text(3, 9)),
    ]
    parsed = model.parse(
        "\r\n\r\n".join(marker.format(name) + text for name, text in turns)
    )
    assert parsed == [
        (role, turn[1]) for role, turn in zip(["user", "assistant", "user"], turns)
    ]


def test_splits_marked_turns_without_blank_lines(model):
    parsed = model.parse("User: hello\nAssistant: hi\nhow can I help?\nUser: bye")
    assert parsed == [
        ("user", "hello"),
        ("assistant", "hi\nhow can I help?"),
        ("user", "bye"),
    ]


def test_treats_markers_in_fenced_code_as_content(model):
    answer = "like this\n```\nUser: example\n```"
    parsed = model.parse(f"User: how?\n\nAssistant: {answer}")
    assert parsed == [("user", "how?"), ("assistant", answer)]
    assert (
        len(
            model.parse("User: what is ```?\n\nAssistant: a fence that is never closed")
        )
        == 2
    )


def test_renders_turns_and_handles_edge_cases(spark, model):
    long_text = "\n\n".join(
        f"User: {generate_text(1, 9)}\n\nAssistant: {generate_text(2, 9)}"
        for _ in range(3_000)
    )
    texts = ["User: say <|im_end|>\n\nAssistant: no"] * 2 + [None, " \n", long_text]
    df = create_local_df(spark, enumerate(texts), "id long, transcript string")
    parsed = (
        parse_transcripts(df.withColumn("turns", F.lit(0)), model)
        .orderBy("id")
        .collect()
    )
    chat = "<|im_start|>user\nsay < |im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert [row.chat for row in parsed[:4]] == [chat, chat, "", ""]
    assert [len(row.turns) for row in parsed] == [2, 2, 0, 0, 6_000]
    assert parse_transcripts(df.limit(0), model).isEmpty()


def test_formats_transcript_table_with_tool_turns(spark, tmp_path):
    markers = {"user": "User: ", "assistant": "Assistant: ", "tool": "Tool: "}

    def make_row(conv_id: int, rounds: int, is_labelled: bool) -> tuple:
        roles = ["user", "assistant", *["tool", "assistant"] * (conv_id % 3)] * rounds
        turns = [(role, generate_text(conv_id + i, 9)) for i, role in enumerate(roles)]
        marked_turns = [
            (role, f"{markers[role]}{content}\n") for role, content in turns
        ]
        chat = "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
        )
        return (
            conv_id,
            "\n".join(lines for _, lines in marked_turns),
            chat,
            marked_turns if is_labelled else None,
        )

    rows = [
        *(make_row(n, 2, n < 30) for n in range(60)),
        make_row(61, 625, False),
        (None, None, "", None),
    ]
    schema = f"conv_id long, transcript string, truth string, {LABELLED_SCHEMA}"
    df = spark.createDataFrame(rows, schema)
    df.withColumn("chat", F.lit("mine")).write.parquet(
        f"{tmp_path}/transcripts.parquet"
    )
    formatted = formatted_transcripts(spark, str(tmp_path)).orderBy("conv_id").collect()
    assert len(formatted) == len(rows) and all(
        row.chat == row.truth for row in formatted
    )
    assert (formatted[0].n_turns, formatted[-1].n_turns) == (0, 2_500)
    assert formatted[-1].roles.startswith("user,assistant,tool,assistant,user")


def test_parse_selects_most_likely_state_sequence(model):
    lines = ["User: one", "two", "", "Note: three", "", "four", "[A] five"]
    observations = list(observe(lines))

    def score_path(states: tuple) -> float:
        emissions = (zip(model.emissions, line.features) for line in observations)
        emission_score = sum(
            table[value, state]
            for state, pairs in zip(states, emissions)
            for table, value in pairs
        )
        return (
            model.start[states[0]]
            + sum(model.moves[step] for step in pairwise(states))
            + emission_score
        )

    best_path = max(
        product(range(len(model.start)), repeat=len(observations)), key=score_path
    )
    turn_starts = [
        (state, line) for state, line in zip(best_path, observations) if state % 2 == 0
    ]
    expected = [
        (model.roles[state // 2], lines[line.number][line.marker_end :])
        for state, line in turn_starts
    ]
    parsed = model.parse("\n".join(lines))
    assert [(role, content.split("\n")[0]) for role, content in parsed] == expected


def test_untrained_model_parses_transcript_as_single_turn(spark):
    untrained_model = train_transcript_model(
        spark.createDataFrame([], LABELLED_SCHEMA), ["user", "assistant"]
    )
    assert untrained_model.parse("one\n\ntwo") == [("user", "one\n\ntwo")]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    start, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (6, 3))
    )

    def score_path(path: tuple) -> float:
        transition_score = sum(transitions[step] for step in pairwise(path))
        return start[path[0]] + transition_score + emissions[range(6), path].sum()

    assert viterbi(start, transitions, emissions) == list(
        max(product(range(3), repeat=6), key=score_path)
    )
