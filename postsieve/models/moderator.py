"""The two stages of post moderation: text preprocessing and classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.models.classifiers import Classifier, load_classifier
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.posts import (
    VERDICT_FIELD,
    with_stage_timestamps,
    string_field,
    to_table_rows,
)


def preprocess(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Add ``preprocessed_text``, the cleaned ``text`` of each post."""
    return cleaner.clean(posts, string_field(posts, "text"))


def classify(
    posts: DataFrame, classifier: Classifier, in_detail: bool = False
) -> DataFrame:
    """Classify ``preprocessed_text`` and add ``is_hate_speech``, true for any non-zero label.

    If ``in_detail`` is set, also add ``predicted_label`` and its ``probability``.
    """
    texts = posts.withColumn("_cleaned", string_field(posts, "preprocessed_text"))
    predictions = classifier.predict(texts, "_cleaned")
    classified_df = predictions.withColumn(VERDICT_FIELD, F.col("predicted_label") != 0)
    return classified_df.drop(
        "_cleaned", *(() if in_detail else ("predicted_label", "probability"))
    )


@dataclass(frozen=True)
class Moderator:
    """Combines a text cleaner and a classifier to moderate raw posts."""

    cleaner: Cleaner
    classifier: Classifier

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, cleaner: Cleaner | None = None
    ) -> "Moderator":
        """Load a saved model with its bundled cleaner, falling back to ``cleaner``."""
        classifier = load_classifier(spark, path)
        if not (classifier.cleaner or cleaner):
            raise ValueError(
                f"the model at {path} carries no word lists, so they must be given"
            )
        return cls(classifier.cleaner or cleaner, classifier)

    def judge(self, posts: DataFrame) -> DataFrame:
        """Add ``preprocessed_text`` and ``is_hate_speech`` without filtering out any posts."""
        return classify(preprocess(posts, self.cleaner), self.classifier)

    def to_table_rows(
        self,
        posts: DataFrame,
        schema: StructType = schemas.STORED_POST,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Run raw posts through all stages in one pass, recording a timestamp after each stage."""
        cleaned_df = with_stage_timestamps(
            preprocess(posts, self.cleaner), "preprocessed"
        )
        classified_df = with_stage_timestamps(
            classify(cleaned_df, self.classifier), "result"
        )
        return to_table_rows(classified_df, schema, keep=keep)
