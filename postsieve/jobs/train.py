"""Jobs that train models on labelled posts and save them for the services to load."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.models import training, tuning
from postsieve.models.classifiers import BinaryClassifier, Classifier, load_classifier
from postsieve.models.pipelines import PipelineClassifier
from postsieve.models.portable import fit_portable
from postsieve.models.stages import TextCleaner
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.frames import cached
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.scratch import stashed
from postsieve.sources.files import Location
from postsieve.sources.tables import Sink

log = logging.getLogger(__name__)

Trainer = Callable[[DataFrame], BinaryClassifier]
TRAINERS: dict[str, Trainer] = {
    "linear": training.train_linear,
    "boosted": training.train_boosted,
}


def prepare_training_data(
    labelled_df: DataFrame, cleaner: Cleaner, quarantine_sink: Sink | None = None
) -> DataFrame:
    """Clean and materialize usable posts for iterative training, optionally quarantining the rest."""
    return stashed(
        training.examples(
            _filter_usable_posts(labelled_df, quarantine_sink), cleaner
        ).hint("rebalance")
    )


def train_and_test(examples: DataFrame, trainer: Trainer, path: str) -> DataFrame:
    """Train and save a model on an 80/20 split, then score the test set with the reloaded model.

    The test confusion matrix is logged and saved as JSON in the model's ``_held_out`` directory.
    """
    train_df, test_df = training.split(examples)
    trainer(train_df).save(path)
    scored_df = training.predict(test_df, load_classifier(examples.sparkSession, path))
    predictions = stashed(scored_df.select("label_id", "actual", "score", "predicted"))
    with cached(predictions.agg(*training.confusion_counts())) as confusion_df:
        confusion_df.write.json(f"{path}/_held_out")
        log.info(
            "saved the model to %s; held-out counts: %s",
            path,
            confusion_df.first().asDict(),
        )
    return predictions


def train_portable(
    labelled_df: DataFrame,
    cleaner: TextCleaner,
    path: str,
    quarantine_sink: Sink | None = None,
) -> DataFrame:
    """Fit a raw-text classification pipeline on an 80/20 split, then save, reload and evaluate it.

    Returns one row per test post and ``class_label``. The test confusion matrix is logged and
    saved as JSON in the model's ``_held_out`` directory.
    """
    train_df, test_df = training.split(
        _filter_usable_posts(labelled_df, quarantine_sink)
    )
    fit_portable(train_df, cleaner).save(path)
    model = PipelineClassifier.load(labelled_df.sparkSession, path)
    predictions = stashed(model.predict_all(model.cleaner.clean(test_df).drop("text")))
    with cached(
        predictions.groupBy("label", "predicted_label").count()
    ) as confusion_df:
        confusion_df.coalesce(1).write.json(f"{path}/_held_out")
        log.info(
            "saved the model to %s; held-out counts: %s",
            path,
            sorted(confusion_df.collect()),
        )
    class_probabilities = F.arrays_zip(
        F.lit(model.labels).alias("label"), "probabilities"
    )
    return predictions.withColumn("class", F.explode(class_probabilities)).select(
        *("label_id", F.col("class.label").alias("class_label"), "preprocessed_text"),
        *(F.col("class.probabilities").alias("probability"), "predicted_label"),
        (F.col("predicted_label") != 0).alias(VERDICT_FIELD),
    )


def tune(
    examples: DataFrame, path: str, penalties: Sequence[float] = tuning.PENALTIES
) -> list[tuning.Trial]:
    """Cross-validate ``penalties``, refit on all examples with the best one and save the model."""
    trials = tuning.cross_validate(examples, penalties)
    best_penalty = tuning.select_best_penalty(trials)
    if best_penalty is None:
        log.warning("no fold could be trained on both classes; no model is saved")
    else:
        training.train_linear(examples, best_penalty).save(path)
        log.info("saved the model with penalty %s to %s", best_penalty, path)
    return trials


def load_or_train(
    models_dir: Location, name: str, train: Callable[[], Classifier]
) -> Classifier:
    """Load the model saved as ``name``, training and saving it first if it does not exist."""
    models_dir.commit(name, lambda path: train().save(path))
    return load_classifier(models_dir.spark, (models_dir / name).path)


def _filter_usable_posts(
    labelled_df: DataFrame, quarantine_sink: Sink | None
) -> DataFrame:
    if quarantine_sink is not None:
        quarantine_sink.append(labelled_df.filter(~training.is_usable()))
    return labelled_df.filter(training.is_usable())
