"""Test quality metrics, the trained classifier and its calibration."""

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm.arrays import Texts
from postsieve.llm import quality
from postsieve.llm.logistic import fit_calibration, sigmoid
from postsieve.llm.quality import judge_quality, train_quality_model
from postsieve.operators.frames import create_local_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id long, quality int"


def sample(seeds: range) -> list[tuple]:
    """Generate (doc_id, text) rows, deliberately corrupting every fourth text with symbols."""
    return [
        (seed, generate_text(seed, 70).replace(" ", " " if seed % 4 else "## "))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, seed % 4) for seed in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (5_000, 1),
    ]
    docs_df = documents(
        spark, sample(range(120)) + EDGE_CASE_ROWS, "quality", "is_good", "draw"
    )
    return train_quality_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))


def test_classifies_unseen_texts(spark, model):
    for row in judge_quality(
        documents(spark, sample(range(200, 280))), model
    ).collect():
        assert not row.base_failed
        assert row.kept == (row.doc_id % 4 > 0)
        assert abs(row.quality_score - row.kept) < 0.2


def test_counts_match_reference_on_edge_cases(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c\n\n \na b c\n \na b c\r\n<d> é|*"),
        (2, "a b"),
        (3, "c a b c"),
        (4, f"{generate_text(4, 60_000)}\n{generate_text(4, 500)}"),
    ]
    scored_df = judge_quality(documents(spark, rows, "kept", "N_WORDS"), model)
    expected = [(doc_id, "mine", *plain.quality_counts(text)) for doc_id, text in rows]
    assert sort_rows(
        scored_df.select("doc_id", "`odd.name`", *COUNTS).collect()
    ) == sort_rows(expected)


def test_score_is_independent_of_other_texts_in_batch(model):
    def score_batch(*rows: str) -> list[float]:
        texts = Texts.of(pa.array(rows))
        return model.probabilities(texts, texts.words()).tolist()

    rows = ["é", generate_text(1, 100_000, "bb"), "", generate_text(2, 50)]
    assert score_batch(*rows) == [score for row in rows for score in score_batch(row)]


def test_hard_rules_apply_at_exact_thresholds(spark, model):
    def make_text(num_repeated: int, num_unique: int) -> str:
        repeated_words = [f"r{n}" for n in range(num_repeated // 2)] * 2
        return " ".join(repeated_words + [f"o{n}" for n in range(num_unique)])

    rows = enumerate(
        [make_text(0, 49), make_text(0, 50), make_text(26, 26), make_text(26, 25)]
    )
    scored_rows = (
        judge_quality(documents(spark, rows), model, min_score=0)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in scored_rows] == [True, False, False, True]
    assert [row.kept for row in scored_rows] == [False, True, True, False]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, sample(range(4)))
    scored_df = judge_quality(
        docs_df,
        train_quality_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA)),
    )
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [score] * 4
    )


def test_unmatched_labels_do_not_count_toward_max_rows(spark):
    labels_df = spark.range(100_000).selectExpr("id AS doc_id", "id % 4 AS quality")
    assert (
        train_quality_model(
            documents(spark, sample(range(40))), labels_df, max_rows=30
        ).slope
        > 0
    )


def test_sampling_continues_past_texts_that_exceed_byte_budget(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_calibration",
        lambda margins, _: sample_sizes.append(len(margins)) or (1, 0),
    )
    large_rows = [(doc_id, str(doc_id) * 200_000) for doc_id in range(100, 110)]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS quality")
    docs_df = documents(
        spark, [*((n, generate_text(n, 20)) for n in range(40)), *large_rows]
    )
    train_quality_model(docs_df, labels_df, max_bytes=1_000_000)
    assert sample_sizes == [41]


def make_text_with_insults(seed: int, num_words: int = 150) -> str:
    """Generate text with every fortieth word replaced by a made-up insult."""
    words = generate_text(seed, num_words).split()
    insults = ("grobnik", "Snarv,", "BLEGH!")
    return " ".join(
        word if i % 40 else insults[(seed + i) % 3] for i, word in enumerate(words)
    )


def test_sparse_toxic_words_are_detected_at_any_text_length(spark):
    train_rows = [
        (seed, generate_text(seed, 150) if seed % 5 else make_text_with_insults(seed))
        for seed in range(200)
    ]
    labels = [(seed, 1, int(seed % 5 == 0)) for seed in range(200)]
    labels += [
        (0, 1, 0),
        (1, 1, None),
        (2, None, 1),
        (900, 0, 0),
        (901, 0, None),
        (None, 1, 1),
    ]
    docs_df = documents(spark, train_rows + EDGE_CASE_ROWS, "toxic", "is_toxic")
    model = train_quality_model(
        docs_df, create_local_df(spark, labels, f"{LABEL_SCHEMA}, toxic int")
    )
    toxic_rows = [
        (length, make_text_with_insults(1_000 + length, length))
        for length in (90, 500, 500, 60_000)
    ]
    clean_rows = [
        (length + 1, generate_text(2_000 + length, length))
        for length in (90, 500, 60_000)
    ]
    scored_df = judge_quality(
        documents(spark, toxic_rows + clean_rows + EDGE_CASE_ROWS, "toxic_score"), model
    )
    assert sort_rows(
        scored_df.filter("toxic").select("doc_id", "text").collect()
    ) == sort_rows(toxic_rows)


@pytest.mark.parametrize(
    "toxic, score", [("NULL AS toxic", 0.5), ("0 AS toxic", 0.1), ("1", 0.5)]
)
def test_flags_nothing_without_toxic_training_examples(spark, toxic, score):
    docs_df = documents(spark, sample(range(8)))
    labels_df = spark.range(8).selectExpr("id AS doc_id", "1 AS quality", toxic)
    scored_df = judge_quality(docs_df, train_quality_model(docs_df, labels_df))
    assert (
        scored_df.select("toxic", "toxic_score").collect()
        == [(False, pytest.approx(score))] * 8
    )


def test_empty_input_returns_empty_output(spark):
    docs_df = documents(spark, [])
    assert judge_quality(
        docs_df, train_quality_model(docs_df, create_local_df(spark, [], LABEL_SCHEMA))
    ).isEmpty()


def test_calibration_recovers_the_true_probabilities():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
