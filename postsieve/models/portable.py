"""A self-contained pipeline that classifies posts from their raw text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame

from postsieve.models.pipelines import PipelineClassifier
from postsieve.models.stages import TextCleaner, TfIdf
from postsieve.models.training import DEFAULT_PENALTY

# Limits model size, since the model stores one weight per term and class.
MAX_CLASSES = 100


def fit_portable(
    train_df: DataFrame,
    cleaner: TextCleaner,
    penalty: float = DEFAULT_PENALTY,
    max_iter: int = 100,
) -> PipelineClassifier:
    """Fit a cleaning, TF-IDF and multinomial logistic regression pipeline on ``text, label`` rows.

    Each distinct label is a class, and prediction ties resolve to the smallest label. Training runs
    for at most ``max_iter`` iterations. Raises ``ValueError`` if there are no classes or more than
    ``MAX_CLASSES``.
    """
    labels = [
        row.label for row in train_df.select("label").distinct().take(MAX_CLASSES + 1)
    ]
    if not 0 < len(labels) <= MAX_CLASSES:
        raise ValueError(
            f"the posts to learn from must have from 1 to {MAX_CLASSES} labels"
        )
    label_indexer = StringIndexerModel.from_labels(
        list(map(str, sorted(labels))), "label", "class"
    )
    regression = LogisticRegression(
        labelCol="class", family="multinomial", regParam=penalty, standardization=False
    )
    pipeline = Pipeline(
        stages=[cleaner, TfIdf(), label_indexer, regression.setMaxIter(max_iter)]
    )
    return PipelineClassifier(pipeline.fit(train_df))
