"""MLlib pipeline stages for text cleaning and TF-IDF, saved and loaded with their tables."""

from collections.abc import Mapping
from functools import cached_property
from typing import ClassVar

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.models.vocabulary import Vocabulary, fit_vocabulary
from postsieve.operators.cleaning import Cleaner
from postsieve.sources.files import Location


class TableBackedStage(Transformer, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    """A stage that stores its state in ``TABLES``. Executors write them, so they can be any size."""

    TABLES: ClassVar[Mapping[str, StructType]]

    def __init__(self, *tables: DataFrame, **params: object):
        super().__init__()
        self.tables = dict(zip(self.TABLES, tables, strict=True))
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _TableStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableStageReader(cls)


class _TableStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, schema in self.instance.TABLES.items():
            self.instance.tables[name].to(schema).write.parquet(f"{path}/{name}")


class _TableStageReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedStage:
        stage_dir = Location(self.sparkSession, path)
        table_schemas = self.cls.TABLES.items()
        stage = self.cls(
            *((stage_dir / name).read(schema) for name, schema in table_schemas)
        )
        self.getAndSetParams(stage, self.loadMetadata(path, self.sparkSession))
        return stage


class TextCleaner(TableBackedStage):
    """``TextCleaner(abbreviation_lines, stop_words)`` cleans ``text`` as the services do."""

    TABLES = {
        "abbreviation_lines": schemas.ABBREVIATION_LINE,
        "stop_words": schemas.STOP_WORD,
    }

    stripRetweetMarker = Param(
        Params._dummy(),
        "stripRetweetMarker",
        "whether RT is removed",
        TypeConverters.toBoolean,
    )

    def __init__(self, *tables: DataFrame, **params: object):
        defaults = {
            "inputCol": "text",
            "outputCol": "preprocessed_text",
            "stripRetweetMarker": False,
        }
        super().__init__(*tables, **defaults | params)

    @cached_property
    def cleaner(self) -> Cleaner:
        return Cleaner.load(
            *self.tables.values(), self.getOrDefault(self.stripRetweetMarker)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.cleaner.clean(dataset, self.getInputCol(), self.getOutputCol())


class TfIdfModel(TableBackedStage, Model):
    """Converts cleaned text to L2-normalised TF-IDF vectors using a fixed vocabulary."""

    TABLES = {"terms": schemas.FITTED_TERM}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.load(self.tables["terms"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.with_features(
            dataset, self.getInputCol(), self.getOutputCol()
        )


class TfIdf(Estimator, HasInputCol, HasOutputCol):
    """Fits a ``TfIdfModel``. Unlike MLlib's vectorizer, it stores the full vocabulary in a table."""

    def __init__(
        self, inputCol: str = "preprocessed_text", outputCol: str = "features"
    ):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> TfIdfModel:
        return self._copyValues(TfIdfModel(fit_vocabulary(dataset, self.getInputCol())))
