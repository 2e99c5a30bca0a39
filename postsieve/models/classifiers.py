"""Trained classifiers that the services load for inference, and their storage formats."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import vectors
from postsieve.models.pipelines import PipelineClassifier
from postsieve.models.vocabulary import (
    COUNTS,
    COUNTS_BY_IDF_COLUMN,
    MAX_BROADCAST_TERMS,
    WEIGHTED_COLUMN,
    Vocabulary,
)
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.frames import with_pushdown_barrier
from postsieve.sources.files import Location

log = logging.getLogger(__name__)

INTERCEPT = "<intercept>"
# Subdirectories of a model saved as two separate MLlib components, in pipeline order.
COMPONENT_NAMES = ("vectorizer", "classifier")
BUCKETED_TERM_SCHEMA = schemas.struct(schemas.FITTED_TERM, bucket=schemas.INT)


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


class Classifier(Protocol):
    """An inference-only model that classifies each cleaned text independently."""

    # The cleaner used during training, if it is bundled with the model.
    cleaner: Cleaner | None

    def predict(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        """Add ``predicted_label`` and its ``probability``. Any non-zero label is hate speech."""

    def save(self, path: str) -> None:
        """Save the model in a format that ``load_classifier`` reads. ``path`` must not exist."""


class BinaryClassifier(Classifier, ABC):
    """Base class for classifiers that predict 0 or 1 by thresholding a score."""

    cleaner = None

    @abstractmethod
    def score(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        """Add ``score``, the log-odds of hate speech. Texts scoring above 0 are flagged."""

    def predict(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        score = F.col("score")
        output_cols = {
            "predicted_label": (score > 0).cast("int"),
            "probability": sigmoid(F.abs(score)),
        }
        return self.score(df, text_col).withColumns(output_cols).drop("score")


class LinearClassifier(BinaryClassifier):
    """A linear model over TF-IDF features, stored as a table of ``term, idf, weight``.

    The ``<intercept>`` row holds the intercept, which is the score of a text with no known terms.
    """

    def __init__(self, terms: DataFrame, max_broadcast: int = MAX_BROADCAST_TERMS):
        """Terms are loaded lazily, since a model that is only saved does not need them loaded."""
        self.terms = terms.select(schemas.MODEL_TERM.names)
        self._max_broadcast = max_broadcast

    @classmethod
    def load(cls, terms: DataFrame) -> "LinearClassifier":
        """Create a classifier and load its terms eagerly, e.g. at service startup."""
        classifier = cls(terms)
        size = classifier.vocabulary.size
        intercept = classifier.intercept
        log.info("loaded %d terms and the intercept %s", size, intercept)
        return classifier

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.load(self.terms, self._max_broadcast)

    @cached_property
    def intercept(self) -> float:
        row = self.terms.filter(F.col("term") == INTERCEPT).first()
        return row.weight if row else 0.0

    def score(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        return self._scored(df, text_col).select(*df.columns, "score")

    def score_in_detail(
        self, df: DataFrame, text_col: str = "preprocessed_text"
    ) -> DataFrame:
        """Add ``score`` and ``known_terms``, the number of distinct in-vocabulary terms."""
        known_terms = F.size(vectors.slots(COUNTS)).cast("long").alias("known_terms")
        return self._scored(df, text_col).select(*df.columns, known_terms, "score")

    def explain(
        self, df: DataFrame, count: int, text_col: str = "preprocessed_text"
    ) -> DataFrame:
        """Return the top ``count`` terms by positive score contribution for each flagged row.

        Adds ``place, term, contribution, score``. Contributions that are equal to nine decimal
        places are ordered by term.
        """
        flagged_df = self._scored(df, text_col).filter(F.col("score") > 0)
        flagged_df = flagged_df.withColumn(
            "_length", vectors.l2_norm(COUNTS_BY_IDF_COLUMN)
        )

        def build_entry(slot: Column, weighted: Column) -> Column:
            value = F.try_divide(weighted, "_length")
            return F.struct(
                -F.round(value, 9), slot.alias("slot"), value.alias("contribution")
            )

        entries = F.zip_with(
            vectors.slots(WEIGHTED_COLUMN), vectors.values(WEIGHTED_COLUMN), build_entry
        )
        positive = F.sort_array(F.filter(entries, lambda x: x["contribution"] > 0))
        top_terms_df = flagged_df.select(
            *df.columns,
            "score",
            F.posexplode(F.slice(positive, 1, count)).alias("_at", "_share"),
        )
        indexed_df = top_terms_df.withColumn("slot", F.col("_share.slot"))
        return self.vocabulary.with_terms(indexed_df).select(
            *df.columns,
            (F.col("_at") + 1).alias("place"),
            "term",
            "_share.contribution",
            "score",
        )

    def save(self, path: str) -> None:
        self.terms.write.parquet(path)

    def _scored(self, df: DataFrame, text_col: str) -> DataFrame:
        margin = F.try_divide(
            vectors.total(WEIGHTED_COLUMN), vectors.l2_norm(COUNTS_BY_IDF_COLUMN)
        )
        score = F.coalesce(margin, F.lit(0.0)) + self.intercept
        return with_pushdown_barrier(
            self.vocabulary.with_vectors(df, text_col), "score", score
        )


class TermBuckets:
    """Sums TF-IDF features by term ``bucket`` so tree models can handle any vocabulary size."""

    def __init__(self, terms: DataFrame, count: int):
        self.terms = terms.select(BUCKETED_TERM_SCHEMA.names)
        self._count = count
        # Weight each term by its bucket midpoint so the weighted vector encodes the bucket.
        self._vocabulary = Vocabulary.load(
            terms.withColumn("weight", F.col("bucket") + 0.5)
        )

    def with_features(
        self, df: DataFrame, text_col: str = "preprocessed_text"
    ) -> DataFrame:
        """Add the dense vector column ``features``."""

        def build_entry(value: Column, weighted: Column) -> Column:
            return F.struct(
                F.floor(weighted / value).alias("bucket"), value.alias("value")
            )

        def sum_bucket(bucket: Column) -> Column:
            bucket_values = F.filter("_cells", lambda x: x["bucket"] == bucket)["value"]
            return F.aggregate(
                bucket_values, F.lit(0.0), lambda acc, x: acc + x / F.col("_length")
            )

        entries = F.zip_with(
            vectors.values(COUNTS_BY_IDF_COLUMN),
            vectors.values(WEIGHTED_COLUMN),
            build_entry,
        )
        tfidf_df = self._vocabulary.with_vectors(df, text_col)
        tfidf_df = with_pushdown_barrier(
            tfidf_df, "_length", vectors.l2_norm(COUNTS_BY_IDF_COLUMN)
        )
        bucket_sums = F.transform(
            F.sequence(F.lit(0), F.lit(self._count - 1)), sum_bucket
        )
        features = array_to_vector(bucket_sums).alias("features")
        return with_pushdown_barrier(tfidf_df, "_cells", entries).select(
            *df.columns, features
        )


@dataclass(frozen=True)
class BoostedClassifier(BinaryClassifier):
    """Boosted trees on bucketed TF-IDF features, stored as ``vocabulary`` and ``trees``."""

    vocabulary: TermBuckets
    trees: GBTClassificationModel

    def score(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        predictions = self.trees.transform(self.vocabulary.with_features(df, text_col))
        # The GBT raw prediction is half the log-odds.
        score = 2 * vector_to_array("rawPrediction")[1]
        return with_pushdown_barrier(predictions, "score", score).select(
            *df.columns, "score"
        )

    def save(self, path: str) -> None:
        terms = self.vocabulary.terms
        if Location(terms.sparkSession, path).exists():
            raise FileExistsError(path)
        terms.write.parquet(f"{path}/vocabulary")
        self.trees.save(f"{path}/trees")


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier at ``path``: a table of weights, boosted trees or any MLlib model.

    An MLlib model may be saved as a single model or split into the two ``COMPONENT_NAMES``.
    """
    model_dir = Location(spark, path)
    names = set(model_dir.children())
    if "metadata" in names:
        return PipelineClassifier.load(spark, path)
    if names.issuperset(COMPONENT_NAMES):
        return PipelineClassifier.load(
            spark, *((model_dir / name).path for name in COMPONENT_NAMES)
        )
    if "trees" not in names:
        return LinearClassifier.load(model_dir.read(schemas.MODEL_TERM))
    terms = (model_dir / "vocabulary").read(BUCKETED_TERM_SCHEMA)
    trees = GBTClassificationModel.load((model_dir / "trees").path)
    return BoostedClassifier(TermBuckets(terms, trees.numFeatures), trees)
