"""Tests for MLlib pipeline classifiers, covering externally fitted pipelines and portable models."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, classification, evaluation, feature, tuning
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.jobs.train import train_portable
from postsieve.models.classifiers import load_classifier
from postsieve.models.moderator import Moderator
from postsieve.models.pipelines import PipelineClassifier
from postsieve.models.portable import fit_portable
from postsieve.models.stages import TextCleaner
from postsieve.plans.serving import serve_saved_model
from tests.builders import ABBREVIATIONS, STOP_WORDS, make_dataframe, messages, record
from tests.comparing import assert_same_rows, to_sorted_rows

# Synthetic posts by label. The non-hate label (0) is neither the most nor the least frequent.
POSTS_BY_LABEL = {
    7: ["bodoh bgt", "Bodoh", "bodoh kamu"],
    0: ["jl yg baik", "baik"],
    -1: ["jelek"],
}
LABELLED_ROWS = [
    (text, label) for label, texts in POSTS_BY_LABEL.items() for text in texts
] * 6
UNSEEN_TEXTS = ["BODOH!", "baik dan baik", "jelek @kamu", "asing", ""]

# Runs in a separate process to verify that the saved model is self-contained.
SUBPROCESS_INFERENCE_SCRIPT = """
import json, sys
from postsieve.models.moderator import Moderator
from postsieve.session import build_session
spark = build_session({"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1"})
texts = spark.createDataFrame(zip(json.loads(sys.argv[2])), "text string")
print(json.dumps(Moderator.load(spark, sys.argv[1]).judge(texts).collect()))
"""


def labelled(spark, rows=LABELLED_ROWS):
    return make_dataframe(
        spark, schemas.LABELLED_POST, ((i, None, *row) for i, row in enumerate(rows))
    )


def cleaning_stage(spark, **params) -> TextCleaner:
    abbreviations_df = make_dataframe(
        spark, schemas.ABBREVIATION_LINE, enumerate(ABBREVIATIONS)
    )
    return TextCleaner(
        abbreviations_df,
        make_dataframe(spark, schemas.STOP_WORD, zip(STOP_WORDS)),
        **params,
    )


def build_external_pipeline(*final_stages) -> Pipeline:
    """Build a pipeline that indexes labels by frequency and whose columns collide with post columns."""
    tokenizer = feature.Tokenizer(inputCol="text", outputCol="message")
    hashing_tf = feature.HashingTF(
        inputCol="message", outputCol="features", numFeatures=64
    )
    indexer = feature.StringIndexer(inputCol="label", outputCol="index")
    return Pipeline(
        stages=[indexer, Pipeline(stages=[tokenizer, hashing_tf]), *final_stages]
    )


@pytest.mark.parametrize("family", ["NaiveBayes", "DecisionTreeClassifier"])
def test_streaming_predictions_match_batch_predictions(
    spark, work, arrive, moderator, family
):
    estimator = getattr(classification, family)(labelCol="index")
    model = build_external_pipeline(estimator).fit(labelled(spark))
    model.save(work.path("model"))
    raw_topic = arrive(
        *(
            record(offset, {"text": text, "label": None})
            for offset, text in enumerate(UNSEEN_TEXTS)
        )
    )
    served_df = serve_saved_model(
        work, raw_topic, work.path("model"), moderator.cleaner
    )

    texts_df = make_dataframe(spark, "n long, text string", enumerate(UNSEEN_TEXTS))
    batch_rows = model.transform(
        moderator.cleaner.clean(texts_df, name="text")
    ).collect()
    labels = [int(model.stages[0].labels[int(row.prediction)]) for row in batch_rows]
    assert labels[:3] == [7, 0, -1]
    expected = [
        (0, row.n, label, float(max(row.probability)), label != 0)
        for row, label in zip(batch_rows, labels)
    ]
    assert_same_rows(served_df, expected)
    published = messages(work.topic("result"))
    assert {(post["text"], post["label"]) for post in published} == {
        (text, None) for text in UNSEEN_TEXTS
    }
    with pytest.raises(ValueError, match="no word lists"):
        Moderator.load(spark, work.path("model"))


def test_classifier_without_probabilities_still_predicts_labels(spark):
    binary_df = labelled(spark).withColumn(
        "label", (F.col("label") != 0).cast("string")
    )
    model = build_external_pipeline(
        classification.LinearSVC(labelCol="index", maxIter=5)
    ).fit(binary_df)
    texts_df = make_dataframe(spark, "preprocessed_text string", zip(["bodoh", "baik"]))
    predictions_df = PipelineClassifier(model).predict(texts_df)
    assert_same_rows(predictions_df, [("bodoh", 1, None), ("baik", 0, None)])


def predict_labels(spark, path: str) -> list[int]:
    texts_df = make_dataframe(
        spark, "preprocessed_text string", zip(["bodoh", "baik", "jelek"])
    )
    return [
        row.predicted_label
        for row in load_classifier(spark, path).predict(texts_df).collect()
    ]


def test_vectorizer_and_classifier_can_be_fitted_and_saved_separately(spark, work):
    posts_df = labelled(spark).withColumn("label", F.abs("label"))
    vectorizer = build_external_pipeline().fit(posts_df).stages[1]
    features_df = vectorizer.transform(posts_df).withColumnRenamed("features", "counts")
    vectorizer.save(work.path("model/vectorizer"))
    classifier = classification.NaiveBayes(featuresCol="counts").fit(features_df)
    classifier.save(work.path("model/classifier"))
    prediction_by_text = {
        row.text: int(row.prediction)
        for row in classifier.transform(features_df).collect()
    }
    assert predict_labels(spark, work.path("model")) == [
        prediction_by_text["Bodoh"],
        0,
        1,
    ]
    assert prediction_by_text["Bodoh"] > 1


def test_saved_hyperparameter_search_predicts_with_best_model(spark, work):
    tree = classification.DecisionTreeClassifier(labelCol="index")
    search = tuning.TrainValidationSplit(
        estimator=build_external_pipeline(tree),
        estimatorParamMaps=[{tree.maxDepth: 0}, {tree.maxDepth: 3}],
        evaluator=evaluation.MulticlassClassificationEvaluator(labelCol="index"),
        seed=1,
    )
    search.fit(labelled(spark).coalesce(1)).save(work.path("model"))
    assert predict_labels(spark, work.path("model")) == [7, 0, -1]


def test_rejects_pipelines_without_predictor_or_integer_labels(spark):
    string_labels_df = labelled(spark).withColumn("label", F.lit("rude"))
    with pytest.raises(ValueError, match="no stage that predicts"):
        PipelineClassifier(build_external_pipeline().fit(string_labels_df))
    with pytest.raises(ValueError, match="'rude' is no whole number"):
        PipelineClassifier(
            build_external_pipeline(classification.NaiveBayes(labelCol="index")).fit(
                string_labels_df
            )
        )


def test_portable_model_gives_same_predictions_in_new_process(spark, work):
    path = work.path("model")
    quarantine_table = work.table("aside", schemas.LABELLED_POST)
    posts_df = labelled(spark, [*LABELLED_ROWS, (None, 0), ("tanpa label", None)])
    held_out_df = train_portable(
        posts_df, cleaning_stage(spark, stripRetweetMarker=True), path, quarantine_table
    )
    assert (
        held_out_df.count() == 8 * len(POSTS_BY_LABEL)
        and quarantine_table.read().count() == 2
    )
    confusion_df = spark.read.json(f"{path}/_held_out/*.json").select(
        "label", "predicted_label"
    )
    assert_same_rows(confusion_df, [(label, label) for label in POSTS_BY_LABEL])

    texts = ["RT Bodoh bgt", "Jl. yg baik", "jelek #baik"]
    expected = [[texts[0], "bodoh banget", True], [texts[1], "jalan baik", False]]
    expected.append([texts[2], "jelek", True])
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_INFERENCE_SCRIPT,
        path,
        json.dumps(texts),
    ]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=300
    )
    assert json.loads(stdout.splitlines()[-1]) == expected
    transformed_df = load_classifier(spark, path).model.transform(
        make_dataframe(spark, "text string", zip(texts))
    )
    assert_same_rows(
        transformed_df.select("text", "prediction"), list(zip(texts, [2.0, 1.0, 0.0]))
    )


def test_fit_portable_handles_single_class_and_rejects_empty_input(spark):
    model = fit_portable(labelled(spark, [("jelek", 2)]), cleaning_stage(spark))
    texts_df = make_dataframe(spark, "preprocessed_text string", zip(["baik", None]))
    assert (
        to_sorted_rows(model.predict(texts_df).drop("preprocessed_text"))
        == [(2, 1.0)] * 2
    )
    with pytest.raises(ValueError, match="from 1 to"):
        fit_portable(labelled(spark, []), cleaning_stage(spark))


@pytest.mark.parametrize("plan, dataset", [("train_portable_model", "sample")])
def test_held_out_probabilities_separate_classes(result_of, tables, plan, dataset):
    predictions = result_of(plan, dataset).to_pandas()
    probabilities = predictions.pivot(
        index="label_id", columns="class_label", values="probability"
    )
    labels = (
        pq.read_table(f"{tables}/labelled_posts.parquet")
        .to_pandas()
        .set_index("label_id")
    )
    labels = (
        labels.dropna(subset=["text", "label"]).query("label_id % 5 == 0").sort_index()
    )
    assert list(probabilities.index) == list(labels.index) and np.allclose(
        probabilities.sum(axis=1), 1
    )
    assert (
        predictions.groupby("label_id").predicted_label.first()
        == probabilities.idxmax(axis=1)
    ).all()
    non_hate, hate = (
        probabilities[0][mask].to_numpy()
        for mask in (labels.label == 0, labels.label != 0)
    )
    assert (non_hate[:, None] > hate).mean() > 0.85


@pytest.mark.parametrize("plan, dataset", [("predict_post_classes", "sample")])
def test_nonzero_classes_are_flagged_as_hate_speech(result_of, plan, dataset):
    predictions = result_of(plan, dataset)
    class_counts = Counter(
        to_sorted_rows(predictions.select(["predicted_label", "is_hate_speech"]))
    )
    assert [label_and_flag for label_and_flag, _ in class_counts.most_common()] == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert predictions.num_rows == result_of("score_posts", dataset).num_rows
