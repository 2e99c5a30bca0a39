"""Cross-validation for tuning the logistic regression's L2 penalty."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.models import training
from postsieve.models.training import ClassCounts
from postsieve.models.vocabulary import Vocabulary, fit_vocabulary
from postsieve.scratch import stashed

PENALTIES = (0.0001, 0.001, 0.01)


@dataclass(frozen=True)
class Trial:
    """The result of one penalty on one fold; the loss is None if the training folds lack a class."""

    penalty: float
    fold: int
    posts: int
    log_loss: float | None


def log_loss(margin: Column) -> Column:
    """Compute the natural-log loss of the log-odds ``margin`` against ``actual``, without overflow."""
    error = F.when(F.col("actual"), -margin).otherwise(margin)
    return F.greatest(error, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def cross_validate(
    examples: DataFrame, penalties: Sequence[float] = PENALTIES
) -> list[Trial]:
    """Evaluate each penalty on each non-empty fold, fitting the vocabulary on training folds only."""
    count_exprs = F.count_if("actual"), F.count_if(~F.col("actual"))
    fold_rows = examples.groupBy(training.fold()).agg(*count_exprs).collect()
    counts_by_fold = {fold: ClassCounts(*counts) for fold, *counts in fold_rows}

    def evaluate_fold(fold: int) -> list[Trial]:
        other_counts = [
            counts
            for other_fold, counts in counts_by_fold.items()
            if other_fold != fold
        ]
        train_counts = ClassCounts(
            sum(c.hateful for c in other_counts), sum(c.harmless for c in other_counts)
        )
        losses = _compute_validation_losses(examples, fold, train_counts, penalties)
        post_count = counts_by_fold[fold].total
        return [
            Trial(penalty, fold, post_count, loss)
            for penalty, loss in zip(penalties, losses)
        ]

    with ThreadPoolExecutor(training.NUM_FOLDS) as pool:
        inherit_properties = inheritable_thread_target(examples.sparkSession)
        futures = [
            pool.submit(inherit_properties(evaluate_fold), fold)
            for fold in sorted(counts_by_fold)
        ]
        return [trial for future in futures for trial in future.result()]


def select_best_penalty(trials: Sequence[Trial]) -> float | None:
    """Return the penalty with the lowest mean loss (largest on ties), or None if none has a loss."""
    losses: dict[float, list[float]] = {}
    for trial in trials:
        if trial.log_loss is not None:
            losses.setdefault(trial.penalty, []).append(trial.log_loss)
    return min(
        losses, key=lambda penalty: (fmean(losses[penalty]), -penalty), default=None
    )


def _compute_validation_losses(
    examples: DataFrame,
    holdout_fold: int,
    train_counts: ClassCounts,
    penalties: Sequence[float],
) -> list[float | None]:
    if not train_counts.has_both:
        return [None] * len(penalties)
    vocabulary = Vocabulary.load(
        fit_vocabulary(training.split(examples, holdout_fold)[0])
    )
    features_df = stashed(
        vocabulary.with_features(examples).select("label_id", "actual", "features")
    )
    train_df, validation_df = training.split(features_df, holdout_fold)
    models = [
        training.fit_logistic(train_df, train_counts, vocabulary.size, penalty)
        for penalty in penalties
    ]
    return [_compute_mean_log_loss(model.transform(validation_df)) for model in models]


def _compute_mean_log_loss(predictions: DataFrame) -> float:
    return predictions.agg(
        F.avg(log_loss(vector_to_array("rawPrediction")[1]))
    ).first()[0]
