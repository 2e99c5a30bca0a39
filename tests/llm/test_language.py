"""Tests for the byte-level language classifier: gradients, held-out accuracy and undetermined texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm import language
from postsieve.llm.language import fit_network, identify_language, train_language_model
from postsieve.operators.frames import create_local_df
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, lang string"
PARAMETERS = ["embedding", "filters", "filter_bias", "output", "output_bias"]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    edge_cases = [*rows[:5], (None, "zz"), ("123", "zz"), ("text", None)]
    return create_local_df(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps_per_language=50)


def predict_languages(spark, model, *texts):
    predictions_df = identify_language(
        documents(spark, enumerate(texts), "score", "lang"), model
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    expected_langs = [lang for lang in SYLLABLES for _ in range(3)]
    texts = [
        generate_text(99, n_words, lang)
        for lang in SYLLABLES
        for n_words in (3, 40, 30_000)
    ]
    predictions = predict_languages(spark, model, *texts, generate_text(7, 40).upper())
    assert model.languages == tuple(SYLLABLES)
    assert [lang for lang, _ in predictions] == [*expected_langs, "aa"]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    prefix = generate_text(1, 1_000, "aa")
    rest = generate_text(2, 3_000, "bb")
    [(lang, score)] = predict_languages(spark, model, prefix + rest)
    assert lang == "bb"
    assert score == pytest.approx(
        len(rest.encode()) / len((prefix + rest).encode()), abs=0.02
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert set(predict_languages(spark, model, None, "", " 12 -- 😀")) == {("und", 0.0)}
    for row in identify_language(documents(spark, EDGE_CASE_ROWS), model).collect():
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained_model = train_language_model(
        labelled.union(labelled).repartition(5), steps_per_language=50
    )
    assert np.array_equal(retrained_model.filters, model.filters)


def test_trains_with_zero_or_one_language(spark):
    single_lang_df, empty_df = (
        create_local_df(spark, rows, LABELLED_SCHEMA) for rows in ([("a", "aa")], [])
    )
    assert predict_languages(spark, train_language_model(single_lang_df), "b") == [
        ("aa", 1.0)
    ]
    assert predict_languages(spark, train_language_model(empty_df), "b") == [
        ("und", 0.0)
    ]
    assert predict_languages(spark, train_language_model(empty_df)) == []


def test_rejects_too_many_labels(labelled):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(labelled, max_examples=2)


def test_unseen_languages_have_low_confidence(spark, model):
    assert all(
        score < 0.1 < model.sure_score
        for _, score in predict_languages(spark, model, *FOREIGN_TEXTS)
    )


def test_training_windows_are_sampled_from_full_text(spark, monkeypatch):
    training_texts = []
    monkeypatch.setattr(
        language,
        "fit_network",
        lambda *args: training_texts.extend(args[0]) or fit_network(*args),
    )
    texts = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([3_000, 2_000, 9_000])
    ]
    labelled = create_local_df(spark, [(text, "aa") for text in texts], LABELLED_SCHEMA)
    train_language_model(labelled, max_bytes=40_000)
    assert {text.as_py().decode() for text in training_texts} == set(texts[:2])


def test_breaks_ties_by_language_name(spark, model):
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    predictions = predict_languages(
        spark, replace(uniform_model, familiarity=None), generate_text(1, 50, "cc")
    )
    assert predictions == [("aa", pytest.approx(1 / 3))]


def test_batched_inference_matches_loop_reference(model):
    text = (generate_text(1, 30, "aa") + generate_text(2, 9, "cc")).encode()
    window_size = language.WINDOW_BYTES
    widths = np.repeat(language.FILTER_WIDTHS, len(model.filter_bias) // 4)
    expected = np.zeros(len(model.languages))
    for start in range(0, len(text), window_size):
        window = text[start : start + window_size]
        embedded, pooled = (
            model.embedding[list(window.ljust(2 * window_size, b"\xff"))],
            [],
        )
        for weights, width, bias in zip(model.filters.T, widths, model.filter_bias):
            patches = [embedded[i : i + width].ravel() for i in range(window_size)]
            pooled.append(
                max(0, max(patch @ weights[: len(patch)] for patch in patches) + bias)
            )
        exp_logits = np.exp(np.array(pooled, float) @ model.output + model.output_bias)
        expected += exp_logits / exp_logits.sum() * len(window) / len(text)
    predictions = replace(model, familiarity=None).predict(pa.array([text]))
    assert predictions["lang_pred"].to_pylist() == [model.languages[expected.argmax()]]
    assert predictions["score"] == pytest.approx([expected.max()], rel=1e-4)


@pytest.mark.parametrize("name", PARAMETERS)
def test_gradients_match_finite_differences(name):
    texts = [
        generate_text(1, 60, lang).encode()[: language.WINDOW_BYTES]
        for lang in ("aa", "bb")
    ]
    initial_model = fit_network(pa.array(texts), ["aa", "bb"], steps=0)
    float64_params = {
        key: value.astype(float)
        for key, value in vars(initial_model).items()
        if key in PARAMETERS
    }
    windows = np.frombuffer(b"".join(texts), np.uint8).reshape(2, -1)
    gradient = replace(initial_model, **float64_params).gradients(
        windows, np.array([0, 1])
    )[name]

    def compute_loss(step: float) -> float:
        perturbed_model = replace(
            initial_model,
            **{**float64_params, name: float64_params[name] + step * gradient},
        )
        predictions = perturbed_model.predict(pa.array(texts))
        is_correct = np.array(predictions["lang_pred"].to_pylist()) == ["aa", "bb"]
        return -np.log(
            np.where(is_correct, predictions["score"], 1 - predictions["score"])
        ).mean()

    assert (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6 == pytest.approx(
        np.sum(gradient**2), rel=1e-4
    )
