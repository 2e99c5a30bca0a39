"""Classifier adapter for fitted MLlib pipelines of any model type and number of classes."""

from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.models.stages import TextCleaner
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.frames import with_pushdown_barrier

_INPUT_PARAMS = ("inputCol", "inputCols", "featuresCol")
_OUTPUT_PARAMS = (
    "outputCol",
    "outputCols",
    "predictionCol",
    "probabilityCol",
    "rawPredictionCol",
)


class PipelineClassifier:
    """Wraps a fitted pipeline that predicts a class from a single text column.

    The last stage with a prediction column is the predictor. Class labels come from the
    ``IndexToString`` on its prediction column, then the ``StringIndexer`` for its label column, and
    otherwise are the predictions themselves. Labels must be integers or booleans. A leading
    ``TextCleaner`` is exposed as ``cleaner``, and the remaining stages receive cleaned text under
    the column name they expect. Hyperparameter tuning results are unwrapped to their best model,
    whether at the top level or nested as a stage.
    """

    def __init__(self, model: Transformer):
        self.model = model
        stages = list(_flatten_stages(model))
        predictor_indices = [
            i
            for i, stage in enumerate(stages)
            if _get_param_columns(stage, "predictionCol")
        ]
        if not predictor_indices:
            raise ValueError("the pipeline has no stage that predicts")
        self._predictor = stages[predictor_indices[-1]]
        self.labels = _get_index_labels(stages, self._predictor)
        first = stages[0]
        self.cleaner: Cleaner | None = (
            first.cleaner if isinstance(first, TextCleaner) else None
        )
        label_cols = _get_param_columns(self._predictor, "labelCol")
        candidates = stages[bool(self.cleaner) : predictor_indices[-1] + 1]
        self._stages = [
            stage
            for stage in candidates
            if not label_cols & _get_param_columns(stage, *_OUTPUT_PARAMS)
        ]
        self._input = _get_input_column(self._stages)

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> "PipelineClassifier":
        """Load one saved model, or chain several in order, such as a vectorizer and a classifier.

        Loading imports the Python classes named in a model's metadata, so only load trusted models.
        """
        models = [DefaultParamsReader.loadParamsInstance(path, spark) for path in paths]
        return cls(models[0] if len(models) == 1 else PipelineModel(models))

    def save(self, path: str) -> None:
        self.model.save(path)

    def predict(self, df: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
        """Predict labels, treating null text as empty. ``probability`` is null if unsupported."""
        return self.predict_all(df, text_col).drop("probabilities")

    def predict_all(
        self, df: DataFrame, text_col: str = "preprocessed_text"
    ) -> DataFrame:
        """Like ``predict``, but also add per-class ``probabilities`` in the model's class order."""
        # Pack the input columns into a struct to avoid name collisions with the stages' columns.
        text = F.coalesce(text_col, F.lit("")).alias(self._input)
        stage_df = df.select(F.struct("*").alias("_row"), text)
        for stage in self._stages:
            # A separately fitted classifier may expect a different features column name.
            for name in _get_param_columns(stage, "featuresCol") - set(
                stage_df.columns
            ):
                stage_df = stage_df.withColumnRenamed(stage_df.columns[-1], name)
            stage_df = stage.transform(stage_df)
        (prediction_col,) = _get_param_columns(self._predictor, "predictionCol")
        prob_cols = map(
            vector_to_array,
            map(F.col, _get_param_columns(self._predictor, "probabilityCol")),
        )
        probs = next(prob_cols, F.lit(None).cast("array<double>"))
        result = F.struct(
            F.col(prediction_col).cast("int").alias("index"), probs.alias("shares")
        )
        index = F.col("_outcome.index")
        probs = F.col("_outcome.shares")
        label = index if self.labels is None else F.get(F.lit(self.labels), index)
        output_cols = {
            "predicted_label": label.cast("int"),
            "probability": F.get(probs, index),
            "probabilities": probs,
        }
        unpacked_df = with_pushdown_barrier(stage_df, "_outcome", result).select(
            "_row.*", "_outcome"
        )
        return unpacked_df.withColumns(output_cols).drop("_outcome")


def _flatten_stages(stage: Transformer) -> Iterator[Transformer]:
    if isinstance(stage, PipelineModel):
        for child in stage.stages:
            yield from _flatten_stages(child)
    elif isinstance(stage, CrossValidatorModel | TrainValidationSplitModel):
        yield from _flatten_stages(stage.bestModel)
    else:
        yield stage


def _get_param_columns(stage: Transformer, *params: str) -> set[str]:
    """Return the column names set by ``params``, skipping params the stage does not define."""
    values = (
        stage.getOrDefault(p)
        for p in params
        if stage.hasParam(p) and stage.isDefined(p)
    )
    return {
        name
        for val in values
        for name in ([val] if isinstance(val, str) else val)
        if name
    }


def _get_input_column(stages: Sequence[Transformer]) -> str:
    """Return the first stage's input column, or the default if it declares none (e.g. SQL)."""
    input_cols = _get_param_columns(stages[0], *_INPUT_PARAMS) or {"preprocessed_text"}
    if len(input_cols) > 1:
        raise ValueError(
            f"the pipeline must start from one column of text, not {sorted(input_cols)}"
        )
    return input_cols.pop()


def _get_index_labels(
    stages: Sequence[Transformer], predictor: Transformer
) -> list[int] | None:
    """Return the label for each prediction index, or None if the index is already the label."""
    prediction_cols = _get_param_columns(predictor, "predictionCol")
    label_cols = _get_param_columns(predictor, "labelCol")
    for stage in reversed(stages):
        is_decoder = isinstance(stage, IndexToString) and stage.isDefined("labels")
        if is_decoder and _get_param_columns(stage, "inputCol") == prediction_cols:
            return list(map(_parse_int_label, stage.getLabels()))
        if (
            isinstance(stage, StringIndexerModel)
            and _get_param_columns(stage, "outputCol") == label_cols
        ):
            return list(map(_parse_int_label, stage.labels))
    return None


def _parse_int_label(label: str) -> int:
    try:
        number = Decimal({"false": 0, "true": 1}.get(label, label))
        if number == int(number):
            return int(number)
    except (InvalidOperation, OverflowError):
        pass
    raise ValueError(
        f"the class {label!r} is no whole number, so it is neither 0 nor hateful"
    )
