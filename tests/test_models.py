"""Test scoring and training against reference calculations and held-out accuracy. All texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from postsieve.jobs import train
from postsieve.models import training, tuning
from postsieve.models.calibration import Calibration
from postsieve.models.classifiers import BoostedClassifier, load_classifier
from postsieve.models.vocabulary import BroadcastVocabulary, JoinedVocabulary
from postsieve.plans import learning, learning_sql, scoring_sql
from postsieve.sources.files import Location
from tests import builders
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

EXAMPLE_SCHEMA = "label_id long, preprocessed_text string, actual boolean"


def cleaned(spark, texts):
    return make_dataframe(spark, "preprocessed_text string", zip(texts))


def examples(spark, *rows):
    return make_dataframe(
        spark, EXAMPLE_SCHEMA, [(label_id, *row) for label_id, row in enumerate(rows)]
    )


def compute_roc_auc(scores, is_positive) -> float:
    scores = np.array(scores)
    is_positive = np.array(is_positive)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, l2_penalty: np.ndarray
) -> np.ndarray:
    """Minimise the summed log loss plus ``l2_penalty / 2`` times each squared weight."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * p * (1 - p)) @ features + np.diag(l2_penalty)
        weights -= np.linalg.solve(
            hessian, features.T @ (p - labels) + l2_penalty * weights
        )
    return weights


@pytest.fixture(
    scope="module", params=[(100, BroadcastVocabulary), (2, JoinedVocabulary)]
)
def model(request, spark):
    classifier = builders.classifier(spark, max_broadcast=request.param[0])
    assert isinstance(classifier.vocabulary, request.param[1])
    return classifier


def test_scores_match_linear_tfidf_formula(spark, model):
    mixed_score = (6 * 2.0 - 2.5) / math.hypot(6, 2.5) - 0.5
    expected = [
        *[
            ("bodoh baik Bodoh baru", 2, mixed_score),
            ("baik-bodoh bodoh", 2, mixed_score),
        ]
        * 2,
        *[
            ("jelek", 1, 1.0),
            ("kosong", 1, -0.5),
            ("baru x intercept", 0, -0.5),
            ("", 0, -0.5),
        ],
    ]
    assert_same_rows(
        model.score_in_detail(cleaned(spark, [row[0] for row in expected])), expected
    )


def test_feature_vectors_have_unit_or_zero_norm(spark, model):
    texts_df = cleaned(spark, ["jelek bodoh jelek baru", "kosong", "baru"])
    features_df = model.vocabulary.explode_features(texts_df).drop("preprocessed_text")
    assert_same_rows(
        features_df, [("jelek", 2, 0.8), ("bodoh", 1, 0.6), ("kosong", 1, 0.0)]
    )


def test_explanations_break_ties_by_term(spark, model):
    explanations_df = model.explain(
        cleaned(spark, ["jelek bodoh jelek kosong", "banget"]), count=3
    )
    expected = [(1, "bodoh", 1.2, 1.9), (2, "jelek", 1.2, 1.9)]
    assert_same_rows(explanations_df.drop("preprocessed_text"), expected)


def test_model_without_terms_or_intercept_scores_zero(spark):
    assert_same_rows(
        builders.classifier(spark, []).score(cleaned(spark, ["abc"])), [("abc", 0.0)]
    )


@pytest.mark.parametrize("dataset", ["sample"])
@pytest.mark.parametrize("plan", ["train_classifier", "train_boosted_classifier"])
def test_trained_models_beat_majority_baseline_on_held_out_data(
    result_of, tables, plan, dataset
):
    ids, actual, scores, predicted = map(
        np.array, zip(*to_sorted_rows(result_of(plan, dataset)))
    )
    valid_examples = to_sorted_rows(run_sql(tables, learning_sql.SCORED_EXAMPLES))
    assert list(zip(ids, actual)) == [
        row[:2] for row in valid_examples if row[0] % 5 == 0
    ]
    assert compute_roc_auc(scores, actual) >= 0.82
    assert (predicted == (scores > 0.5)).all()
    assert (predicted == actual).mean() > max(actual.mean(), 1 - actual.mean())


def test_boosted_model_scores_match_after_save_and_load(spark, work):
    train_df = examples(
        spark, *[("kata jahat", True), ("kata manis", False), ("", False)] * 4
    )
    trained_model = training.train_boosted(train_df, trees=2, depth=2)
    trained_model.save(work.path("model"))
    loaded_model = load_classifier(spark, work.path("model"))
    assert isinstance(loaded_model, BoostedClassifier)
    mllib_rows = trained_model.trees.transform(
        trained_model.vocabulary.with_features(train_df)
    ).collect()
    expected = [
        (row.label_id, float(row.probability[1]), row.actual) for row in mllib_rows
    ]
    predictions_df = training.predict(train_df, loaded_model)
    assert_same_rows(predictions_df.select("label_id", "score", "predicted"), expected)


def test_boosted_model_fits_large_vocabulary(spark):
    train_df = examples(spark, *[(f"kata{i}", i % 2 == 0) for i in range(400)] * 12)
    trained_model = training.train_boosted(train_df, trees=1, depth=1)
    assert (
        training.predict(train_df, trained_model)
        .filter("predicted != actual")
        .isEmpty()
    )


def test_held_out_terms_do_not_leak_into_model(spark, work):
    examples_df = examples(spark, ("rahasia", True), ("jahat", True), ("manis", False))
    train.train_and_test(examples_df, training.train_linear, work.path("model"))
    terms_df = spark.read.parquet(work.path("model")).select("term")
    assert_same_rows(terms_df, [("<intercept>",), ("jahat",), ("manis",)])


@pytest.mark.parametrize("trainer", train.TRAINERS.values())
def test_single_class_training_produces_constant_model(spark, trainer):
    train_df = examples(spark, ("manis", False), ("baik", False))
    assert_same_rows(
        training.predict(train_df, trainer(train_df)).select("score"), [(0.25,)] * 2
    )


def test_saved_model_is_not_retrained(spark, work):
    models_location = Location(spark, work.folder)
    train.load_or_train(models_location, "model", lambda: builders.classifier(spark))
    assert train.load_or_train(models_location, "model", pytest.fail).intercept == -0.5


@pytest.mark.parametrize("plan, dataset", [("train_and_serve", "sample")])
def test_served_model_agrees_with_pretrained_model(result_of, tables, plan, dataset):
    served_rows = to_sorted_rows(result_of(plan, dataset))
    pretrained_rows = to_sorted_rows(run_sql(tables, scoring_sql.SCORE_POSTS))
    assert [row[:2] for row in served_rows] == [row[:2] for row in pretrained_rows]
    assert (
        compute_roc_auc(
            [row[3] for row in served_rows], [row[4] for row in pretrained_rows]
        )
        >= 0.7
    )
    assert all(prediction == (score > 0.5) for *_, score, prediction in served_rows)
    assert len({row[2:4] for row in served_rows}) == len(
        {row[2] for row in served_rows}
    )


def compute_fold_log_loss(rows: list[tuple], fold: int, penalty: float) -> float:
    held_out = np.array([label_id % 5 == fold for label_id, *_ in rows])
    labels = np.array([row[1] for row in rows])
    train_size = (~held_out).sum()
    doc_freq = Counter(
        term
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out
        for term in set(row[3])
    )
    idf = np.log((1 + train_size) / (1 + np.array(list(doc_freq.values())))) + 1
    tfidf = np.array([[row[3].count(term) for term in doc_freq] for row in rows]) * idf
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1e-99)
    features = np.c_[tfidf / norms, np.ones(len(rows))]
    l2_penalty = np.r_[np.full(len(doc_freq), penalty * train_size), 0]
    margins = features[held_out] @ fit_logistic_newton(
        features[~held_out], labels[~held_out], l2_penalty
    )
    return np.logaddexp(0, np.where(labels[held_out], -margins, margins)).mean()


@pytest.mark.parametrize("dataset", ["small", "awkward"])
@pytest.mark.parametrize("plan", ["tune_classifier"])
def test_cross_validation_matches_reference_solver(result_of, folders, plan, dataset):
    rows = to_sorted_rows(run_sql(folders[dataset], learning_sql.SCORED_EXAMPLES))
    trials = to_sorted_rows(result_of(plan, dataset))
    loss_by_penalty = Counter()
    assert len(trials) == 15
    for penalty, fold, post_count, loss, _ in trials:
        assert post_count == sum(row[0] % 5 == fold for row in rows)
        assert loss == pytest.approx(
            compute_fold_log_loss(rows, fold, float(penalty)), abs=1e-5
        )
        loss_by_penalty[penalty] += loss
    assert {row[0] for row in trials if row[4]} == {
        min(loss_by_penalty, key=loss_by_penalty.get)
    }


def test_fold_loss_is_none_when_training_split_lacks_a_class(spark):
    examples_df = examples(spark, ("", True), ("", False), ("", False))
    trials = tuning.cross_validate(examples_df, [0.1, 1.0])
    assert [trial.log_loss for trial in trials] == pytest.approx(
        [None] * 2 + [math.log(2)] * 4
    )
    assert tuning.select_best_penalty(trials) == 1.0
    assert tuning.select_best_penalty(trials[:2]) is None


def test_calibration_matches_reference_solver(spark, tables):
    ids, actual, scores, _ = zip(
        *to_sorted_rows(run_sql(tables, learning_sql.SCORED_EXAMPLES))
    )
    features = np.c_[scores, np.ones(len(scores))]
    probabilities = 1 / (
        1
        + np.exp(
            -features @ fit_logistic_newton(features, np.array(actual), np.ones(2))
        )
    )
    expected = list(zip(ids, scores, probabilities.tolist()))
    assert_same_rows(learning.calibrate_scores(spark, tables), expected)


def test_calibration_fits_single_class_and_can_be_reloaded(spark, work):
    scores = np.array([-2.0, 0.5, 900.0])
    rows = [(score, True) for score in scores]
    calibration = Calibration.fit(
        make_dataframe(spark, "score double, actual boolean", rows)
    )
    residuals = 1 - 1 / (1 + np.exp(-(calibration.slope * scores + calibration.offset)))
    assert calibration.slope == pytest.approx(residuals @ scores, abs=1e-5)
    assert calibration.offset == pytest.approx(residuals.sum(), abs=1e-5)
    calibration.save(spark, work.path("curve"))
    assert Calibration.load(spark, work.path("curve")) == calibration
