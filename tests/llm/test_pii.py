"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    train_personal_data_model,
)
from postsieve.llm.pii_labelers import PII_DETECTORS
from postsieve.operators.frames import create_local_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

RULE_BASED_ROWS = [
    (1, "é😀 a.b@mail.example.com, x@localhost, a@b.example_c@d.example"),
    (2, "192.0.2.1 192.0.2.256 1.2.3.4.5 999.1.2.3.4 0000255.0.0.1"),
    (3, "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 0000"),
    (
        4,
        "+1 (202) 555-0143, +1 555 0143, +1 (202) 555-0143 4111111111111111, +411111111117",
    ),
    (5, f"{generate_text(5, 40_000)} last@example.org"),
    *EDGE_CASE_ROWS[:-1],
]
MODEL_DETECTED_PII = {
    "Call (202) 555-0177 now": ("phone", "(202) 555-0177"),
    "paid by card 4929173560184421 today": ("card", "4929173560184421"),
    "Dear Maria Schneider, hello": ("name", "Maria Schneider"),
    "she was born 1984-03-27 in town": ("birthdate", "1984-03-27"),
    "her SSN is 219-09-9999 they say": ("ssn", "219-09-9999"),
    "he lives at 12 Invented Hill Road now": ("address", "12 Invented Hill Road"),
    "IBAN DE89 3704 0044 0532 0130 00 please": ("iban", "DE89 3704 0044 0532 0130 00"),
    "write to nobody [at] example [dot] org": (
        "email",
        "nobody [at] example [dot] org",
    ),
}
NON_PII_TEXTS = [
    "we walked through Central Park today",
    "it was released 2021-05-04 at noon",
    "see order 9780306406158 for details",
    "pi is about 3.1415926535897932 or so",
    generate_text(1, 200),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(
        documents(
            spark, [*enumerate([*MODEL_DETECTED_PII, *NON_PII_TEXTS]), *RULE_BASED_ROWS]
        )
    )


def test_rule_based_spans_match_reference(spark, model):
    rows = find_personal_data(
        documents(spark, RULE_BASED_ROWS, "personal_data"), model
    ).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.personal_data if span.is_certain])
        for row in rows
    ]
    expected = [
        (doc_id, plain.certain_personal_data(text)) for doc_id, text in RULE_BASED_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)


@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é0", "25", "256", "1.2.", "b.c", "4111", "000000"])
    )
)
@settings(max_examples=1_000, deadline=None)
def test_rule_based_spans_match_reference_on_random_input(fragments):
    text = "".join(fragments * 2)
    matches = [
        span
        for detector in PII_DETECTORS
        for span in detector.find(text)
        if span.is_certain
    ]
    spans = [(span.kind, span.start, span.end) for span in matches]
    assert sorted(spans) == sorted(plain.certain_personal_data(text))


def test_classifier_detects_pii_and_ignores_hard_negatives(spark, model):
    docs = documents(spark, enumerate([*MODEL_DETECTED_PII, *NON_PII_TEXTS]))
    for row in find_personal_data(docs, model).collect():
        actual = [
            (span.kind, row.text[span.start : span.end]) for span in row.personal_data
        ]
        assert actual == (
            [MODEL_DETECTED_PII[row.text]] if row.text in MODEL_DETECTED_PII else []
        )


def test_classifier_learns_context_not_covered_by_labelers(spark):
    person_texts = [
        f"the patient {name} Smith recovered"
        for name in ("Anna", "John", "Laura", "Peter")
    ]
    place_texts = [
        f"we toured {name} Museum yesterday"
        for name in ("Anna", "Old", "Blue", "Grand")
    ]
    trained_model = train_personal_data_model(
        documents(spark, enumerate(person_texts + place_texts))
    )
    test_rows = enumerate(
        ["the patient Zork Quux recovered", "we toured Zork Quux yesterday"]
    )
    result_df = find_personal_data(
        documents(spark, test_rows), trained_model, min_probability=0
    )
    person_prob, place_prob = (
        row.personal_data[0].probability
        for row in result_df.orderBy("doc_id").collect()
    )
    assert person_prob > 3 * place_prob


def generate_pii_examples(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Generate texts with one PII span or hard negative each. Different seeds share no names or numbers."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name = generate_text(rng.random(), rng.randint(1, 3), "bb").title()
        phrase = generate_text(rng.random(), 2, "bb").title()
        digits = f"0812{rng.randrange(10**8):08d}"
        address = f"2a02:{rng.randrange(2**16):x}::{rng.randrange(2**16):x}"
        cue = rng.choice(
            ["Dear", "my name is", "ask Dr.", "Regards,", "nama saya", "Hello Mrs."]
        )
        cases = [(f"{cue} {name},", name)] * 3 + [(f"call {digits}", digits)]
        cases += [
            (f"host {address}", address),
            (f"order {digits}", None),
            ("Dear Customer,", None),
        ]
        cases += [
            (f"we saw {phrase}", None),
            (f"the end. {phrase}", None),
            ("use std::add", None),
        ]
        snippet, span = rng.choice(cases)
        rows.append(
            (
                f"{generate_text(rng.random(), 12)} {snippet} {generate_text(rng.random(), 12)}",
                span,
            )
        )
    return rows


@pytest.mark.parametrize("training_texts", [0, 300])
def test_precision_and_recall_on_held_out_spans(spark, training_texts):
    train_set, test_set = (
        [text for text, _ in generate_pii_examples(*args)]
        for args in [(1, training_texts), (2, 500)]
    )
    trained_model = train_personal_data_model(documents(spark, enumerate(train_set)))
    rows = find_personal_data(
        documents(spark, enumerate(test_set)), trained_model
    ).collect()
    predicted = {
        (row.text, row.text[span.start : span.end])
        for row in rows
        for span in row.personal_data
    }
    expected = {row for row in generate_pii_examples(2, 500) if row[1]}
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    "text, span",
    [
        ("Dear Budi Santoso, hello", "Budi Santoso"),
        ("Yes. Prof. Mary-Jane van der O'Neil spoke", "Mary-Jane van der O'Neil"),
        ("please call 081234567890 today", "081234567890"),
    ],
)
def test_detects_spans_from_context_cues_without_gazetteer(spark, model, text, span):
    [row] = find_personal_data(documents(spark, [(1, text)]), model).collect()
    assert [text[match.start : match.end] for match in row.personal_data] == [span]


def test_gazetteer_adds_and_excludes_names(spark):
    docs = documents(
        spark, enumerate(["we met Zork Quux there", "we saw Maria Cafe there"])
    )
    entries = [("name", "QUUX", True), ("name", "cafe", False), ("name", None, True)]
    gazetteer_df = create_local_df(
        spark, entries, "kind string, entry string, is_personal boolean"
    )
    for gazetteer, expected_ids in ((None, [1]), (gazetteer_df, [0])):
        result_df = find_personal_data(
            docs, train_personal_data_model(docs, gazetteer=gazetteer)
        )
        assert [
            row.doc_id for row in result_df.collect() if row.personal_data
        ] == expected_ids


def test_keeps_earliest_overlapping_span_on_probability_tie(spark, model):
    uniform_model = replace(model, weights=0 * model.weights)
    docs = documents(spark, [(1, "we met Zork Quux Blat")])
    [row] = find_personal_data(docs, uniform_model, min_probability=0.5).collect()
    assert [span[:3] for span in row.personal_data] == [("name", 7, 16)]


def test_scans_long_character_runs_in_linear_time(spark, model):
    rows = enumerate(
        ["a" * 500_000 + " @ ", "1" * 500_000 + " 1.1.1", "9" * 9_000 + ".1.1.1"]
    )
    actual = find_personal_data(documents(spark, rows), model).collect()
    assert [row.personal_data for row in actual] == [[]] * 3


def test_empty_training_set_falls_back_to_majority_vote(spark):
    empty_df = documents(spark, [])
    untrained_model = train_personal_data_model(empty_df)
    assert find_personal_data(empty_df, untrained_model).isEmpty()
    [row] = find_personal_data(
        documents(spark, [(1, "Call (202) 555-0177")]), untrained_model
    ).collect()
    assert [span.kind for span in row.personal_data] == ["phone"]


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.9, 0.8, 0.7, 0.6, 0.5])
    labels = rng.choice([-1, 1], (40_000, 1))
    is_correct, has_vote = rng.random((2, len(labels), len(reliabilities))) < [
        [reliabilities],
        [np.full(5, 0.7)],
    ]
    votes, counts = np.unique(
        np.where(is_correct, labels, -labels) * has_vote, axis=0, return_counts=True
    )
    assert estimate_reliabilities(votes, counts) == pytest.approx(
        reliabilities, abs=0.02
    )
