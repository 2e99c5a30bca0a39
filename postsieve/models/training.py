"""Classifier training on manually labelled posts.

*Examples* are rows of ``label_id, type, preprocessed_text`` and the boolean ``actual``.
"""

import logging
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import text, vectors
from postsieve.models.classifiers import (
    INTERCEPT,
    BinaryClassifier,
    BoostedClassifier,
    LinearClassifier,
    TermBuckets,
    sigmoid,
)
from postsieve.models.vocabulary import Vocabulary, fit_vocabulary
from postsieve.operators.cleaning import Cleaner
from postsieve.scratch import checkpoint_dataframe, stashed

log = logging.getLogger(__name__)

NUM_FOLDS = 5
DEFAULT_PENALTY = 1e-4

_PADDING_SLOTS = 1_000
_LEVELS_PER_CLASS = 20


def is_usable() -> Column:
    """Return whether a labelled post has both a text and a label."""
    return F.isnotnull("text") & F.isnotnull("label")


def examples(labelled_posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Build cleaned examples from the usable labelled posts. Any non-zero label means hate speech."""
    actual = (F.col("label") != 0).alias("actual")
    cleaned = cleaner.clean(labelled_posts.filter(is_usable()))
    return cleaned.select("label_id", "type", "preprocessed_text", actual)


def fold() -> Column:
    """Return an example's fold, derived only from its id so that splits are deterministic."""
    return F.pmod("label_id", NUM_FOLDS).cast("int")


def split(rows: DataFrame, holdout_fold: int = 0) -> tuple[DataFrame, DataFrame]:
    """Split the examples into a training set and the holdout fold."""
    return rows.filter(fold() != holdout_fold), rows.filter(fold() == holdout_fold)


@dataclass(frozen=True)
class ClassCounts:
    """The number of examples in each class."""

    hateful: int
    harmless: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassCounts":
        return cls(
            *rows.agg(F.count_if("actual"), F.count_if(~F.col("actual"))).first()
        )

    @property
    def total(self) -> int:
        return self.hateful + self.harmless

    @property
    def has_both(self) -> bool:
        return self.hateful > 0 and self.harmless > 0


def fit_logistic(
    features_df: DataFrame, class_counts: ClassCounts, num_features: int, penalty: float
) -> LogisticRegressionModel:
    """Minimise the mean log loss plus ``penalty / 2`` times the squared L2 norm of the weights.

    MLlib always scales features by their standard deviation while optimising. Rare terms have tiny
    standard deviations, so convergence takes hundreds of iterations. A few padding rows with
    near-zero weight and the same huge value for every feature equalise the standard deviations.
    Their effect on the loss is below double precision, and the same optimum is reached in about
    twenty iterations.
    """
    rows = features_df.select(
        "features", F.col("actual").cast("double"), F.lit(1.0).alias("weight")
    )
    num_features, num_partitions = (
        max(num_features, 1),
        num_features // _PADDING_SLOTS**2 + 1,
    )
    slots = F.sequence(
        "id", F.least(F.col("id") + _PADDING_SLOTS, F.lit(num_features)) - 1
    )
    padding_rows = features_df.sparkSession.range(
        0, num_features, _PADDING_SLOTS, num_partitions
    ).select(
        vectors.sparse_vector(
            num_features, slots, F.array_repeat(F.lit(1e20), F.size(slots))
        ).alias("features"),
        F.lit(0.0).alias("actual"),
        F.lit(1e-42 * class_counts.total).alias("weight"),
    )
    estimator = LogisticRegression(
        labelCol="actual",
        weightCol="weight",
        family="binomial",
        regParam=penalty,
        standardization=False,
        tol=1e-7,
        maxIter=1_000,
    )
    return estimator.fit(rows.unionByName(padding_rows))


def train_linear(rows: DataFrame, penalty: float = DEFAULT_PENALTY) -> LinearClassifier:
    """Fit the vocabulary, IDF and a logistic regression on all of ``rows``."""
    class_counts = ClassCounts.of(rows)
    terms = fit_vocabulary(rows)
    vocabulary = Vocabulary.load(terms)
    if not class_counts.has_both or vocabulary.size == 0:
        return _fit_base_rate_classifier(terms, class_counts)
    model = fit_logistic(
        stashed(vocabulary.with_features(rows)), class_counts, vocabulary.size, penalty
    )
    # Recover each term's weight on the executors: its one-hot vector's margin minus the intercept.
    one_hot = vectors.sparse_vector(
        vocabulary.size, F.array("slot"), F.array(F.lit(1.0))
    )
    scored_terms = model.transform(
        vocabulary.slot_names().withColumn("features", one_hot)
    )
    weight = vector_to_array("rawPrediction")[1] - model.intercept
    weighted_terms = terms.join(
        scored_terms.select("term", weight.alias("weight")), "term"
    )
    return _build_linear_classifier(weighted_terms, model.intercept)


def train_boosted(rows: DataFrame, trees: int = 10, depth: int = 4) -> BinaryClassifier:
    """Fit gradient-boosted trees on TF-IDF features that cover the full vocabulary.

    Trees use few features per split, so terms with a similar class association share a feature.
    """
    class_counts = ClassCounts.of(rows)
    terms = fit_vocabulary(rows)
    if not class_counts.has_both:
        return _fit_base_rate_classifier(terms, class_counts)
    bucketed_terms = checkpoint_dataframe(
        terms.join(_bucket_terms_by_z_score(rows, class_counts, terms.count()), "term")
    )
    buckets = TermBuckets(bucketed_terms, 2 * _LEVELS_PER_CLASS + 1)
    label = F.col("actual").cast("double").alias("label")
    features_df = stashed(buckets.with_features(rows).select("features", label))
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.5,
        maxBins=8,
        minInstancesPerNode=2,
        seed=0,
    )
    return BoostedClassifier(buckets, estimator.fit(features_df))


def predict(rows: DataFrame, classifier: BinaryClassifier) -> DataFrame:
    """Add the hate speech probability as ``score`` and the predicted label as ``predicted``."""
    scored = classifier.score(rows).withColumn("score", sigmoid(F.col("score")))
    return scored.withColumn("predicted", F.col("score") > 0.5)


def confusion_counts() -> list[Column]:
    """Return the ``tp, fp, fn, tn`` aggregates over the ``actual`` and ``predicted`` columns."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    ]


def _bucket_terms_by_z_score(
    rows: DataFrame, class_counts: ClassCounts, term_count: int
) -> DataFrame:
    """Assign each term a ``bucket`` based on the z-score of its hateful post count.

    Terms within the noise threshold share the middle bucket; other buckets each span a factor of
    sqrt(2).
    """
    term = F.explode(F.array_distinct(text.terms("preprocessed_text"))).alias("term")
    base_rate = class_counts.hateful / class_counts.total
    post_count = F.count("*")
    z_score = (F.count_if("actual") - post_count * base_rate) / F.sqrt(
        post_count * base_rate * (1 - base_rate)
    )
    # Adjust for multiple comparisons: more terms produce more extreme z-scores by chance.
    noise_threshold = math.sqrt(1 + math.log1p(term_count))
    level = F.ceil(2 * F.log2(F.greatest(F.abs(z_score) / noise_threshold, F.lit(1))))
    bucket = _LEVELS_PER_CLASS + F.sign(z_score) * F.least(
        level, F.lit(_LEVELS_PER_CLASS)
    )
    return (
        rows.select("actual", term)
        .groupBy("term")
        .agg(bucket.cast("int").alias("bucket"))
    )


def _fit_base_rate_classifier(
    terms: DataFrame, class_counts: ClassCounts
) -> LinearClassifier:
    """Fit a fallback that predicts the smoothed base rate, for data with one class or no terms."""
    log.warning(
        "nothing to learn from %s; every post will get the same score", class_counts
    )
    log_odds = math.log((class_counts.hateful + 1) / (class_counts.harmless + 1))
    return _build_linear_classifier(terms.withColumn("weight", F.lit(0.0)), log_odds)


def _build_linear_classifier(
    weighted_terms: DataFrame, intercept: float
) -> LinearClassifier:
    intercept_row = pa.table({"term": [INTERCEPT], "idf": [0.0], "weight": [intercept]})
    rows = weighted_terms.select(intercept_row.column_names)
    return LinearClassifier(
        checkpoint_dataframe(
            rows.union(rows.sparkSession.createDataFrame(intercept_row))
        )
    )
