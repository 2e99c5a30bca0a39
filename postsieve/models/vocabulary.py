"""TF-IDF: fit a vocabulary and vectorise cleaned texts against a fixed vocabulary."""

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import text
from postsieve.functions.vectors import l2_norm, slots, sparse_vector, values
from postsieve.operators.frames import collect_if_small
from postsieve.operators.matching import join_lookup_entries, with_matches
from postsieve.operators.running import with_row_numbers
from postsieve.scratch import checkpoint_dataframe, materialize_for_application

# A vocabulary within these bounds is broadcast; a larger one is joined.
MAX_BROADCAST_TERMS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# Vector columns added by ``Vocabulary.with_vectors``. All three have the same indices.
COUNTS = "_counts"
COUNTS_BY_IDF_COLUMN = "_counts_by_idf"
WEIGHTED_COLUMN = "_weighted"


def fit_vocabulary(
    cleaned_df: DataFrame, text_col: str = "preprocessed_text"
) -> DataFrame:
    """Return ``term, doc_count, idf`` per term, with ``idf = ln((1 + N) / (1 + doc_count)) + 1``."""
    # Add an empty sentinel term to every document to compute N in the same pass.
    term = F.explode(F.array_union(text.terms(text_col), F.array(F.lit("")))).alias(
        "term"
    )
    doc_counts = checkpoint_dataframe(
        cleaned_df.select(term).groupBy("term").agg(F.count("*").alias("doc_count"))
    )
    num_docs = doc_counts.agg(F.max("doc_count")).first()[0] or 0
    idf = F.log((1 + num_docs) / (1 + F.col("doc_count"))) + 1
    return doc_counts.filter(F.col("term") != "").withColumn("idf", idf)


class Vocabulary(ABC):
    """Fixed terms, each with a vector index (``slot``), an ``idf`` and, in a classifier, a ``weight``."""

    @staticmethod
    def load(
        terms: DataFrame, max_broadcast: int = MAX_BROADCAST_TERMS
    ) -> "Vocabulary":
        """Load distinct terms once, choosing a broadcast or join implementation by size.

        Slots are assigned alphabetically, so the same terms always get the same slots.
        """
        columns = [name for name in schemas.MODEL_TERM.names if name in terms.columns]
        terms = terms.filter(F.col("term").rlike(rf"\A{text.TERM_PATTERN}\z")).select(
            columns
        )
        collected_terms = collect_if_small(terms, max_broadcast, MAX_BROADCAST_BYTES)
        if collected_terms is None or collected_terms.num_rows == 0:
            return JoinedVocabulary(terms)
        return BroadcastVocabulary(terms.sparkSession, collected_terms)

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of slots."""

    @abstractmethod
    def slot_names(self) -> DataFrame:
        """Return ``slot, term`` for every term."""

    @abstractmethod
    def with_vectors(self, rows: DataFrame, text_col: str) -> DataFrame:
        """Add sparse vectors over the in-vocabulary terms of the cleaned text in ``text_col``.

        ``COUNTS`` holds term frequencies and ``COUNTS_BY_IDF_COLUMN`` holds unnormalised TF-IDF.
        If the terms have weights, ``WEIGHTED_COLUMN`` holds that TF-IDF times the weight.
        """

    @abstractmethod
    def with_terms(self, rows: DataFrame) -> DataFrame:
        """Add the ``term`` for each row's ``slot``."""

    def with_features(
        self,
        rows: DataFrame,
        text_col: str = "preprocessed_text",
        output_col: str = "features",
    ) -> DataFrame:
        """Add the L2-normalised TF-IDF vector."""
        normalizer = Normalizer(inputCol=COUNTS_BY_IDF_COLUMN, outputCol=output_col)
        return normalizer.transform(self.with_vectors(rows, text_col)).select(
            *rows.columns, output_col
        )

    def explode_features(
        self, rows: DataFrame, text_col: str = "preprocessed_text"
    ) -> DataFrame:
        """Explode to one row per in-vocabulary ``term``, with ``term_count`` and normalised ``tfidf``."""
        vectors_df = self.with_vectors(rows, text_col).withColumn(
            "_length", l2_norm(COUNTS_BY_IDF_COLUMN)
        )
        entries = F.arrays_zip(
            slots(COUNTS), values(COUNTS), values(COUNTS_BY_IDF_COLUMN)
        )
        exploded = vectors_df.select(
            *rows.columns,
            "_length",
            F.inline(entries).alias("slot", "term_count", "_value"),
        )
        return self.with_terms(exploded).select(
            *rows.columns,
            "term",
            F.col("term_count").cast("long"),
            F.coalesce(F.try_divide("_value", "_length"), F.lit(0.0)).alias("tfidf"),
        )


class BroadcastVocabulary(Vocabulary):
    """A vocabulary broadcast to every executor as a hash map, avoiding a shuffle."""

    def __init__(self, spark: SparkSession, terms: pa.Table):
        self._spark = spark
        self._terms = terms.sort_by("term")
        vectorizer = _build_count_vectorizer(spark, self._terms["term"].to_pylist())
        self._stages = [
            vectorizer.setInputCol("_terms").setOutputCol(COUNTS),
            self._scaled_by("idf", COUNTS, COUNTS_BY_IDF_COLUMN),
        ]
        if "weight" in terms.column_names:
            self._stages.append(
                self._scaled_by("weight", COUNTS_BY_IDF_COLUMN, WEIGHTED_COLUMN)
            )

    @property
    def size(self) -> int:
        return self._terms.num_rows

    def slot_names(self) -> DataFrame:
        columns = {
            "slot": pa.array(range(self.size), pa.int32()),
            "term": self._terms["term"],
        }
        return F.broadcast(self._spark.createDataFrame(pa.table(columns)))

    def with_terms(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.slot_names(), "slot")

    def with_vectors(self, rows: DataFrame, text_col: str) -> DataFrame:
        rows = rows.withColumn("_terms", F.coalesce(text.terms(text_col), F.array()))
        for stage in self._stages:
            rows = stage.transform(rows)
        return rows.drop("_terms")

    def _scaled_by(
        self, factor_col: str, source: str, target: str
    ) -> ElementwiseProduct:
        factors = Vectors.dense(self._terms[factor_col].to_numpy())
        return ElementwiseProduct(scalingVec=factors, inputCol=source, outputCol=target)


def _build_count_vectorizer(
    spark: SparkSession, terms: list[str]
) -> CountVectorizerModel:
    """Like ``CountVectorizerModel.from_vocabulary``, but send all terms to the JVM in one call."""
    java_terms = spark._jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms))
    java_model = spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    return CountVectorizerModel(java_model)


class JoinedVocabulary(Vocabulary):
    """A vocabulary of any size, joined to the terms of a batch or streaming DataFrame."""

    def __init__(self, terms: DataFrame):
        indexed_terms = with_row_numbers(terms, [], ["term"], "slot")
        self._terms = materialize_for_application(
            indexed_terms.withColumn("slot", (F.col("slot") - 1).cast("int"))
        )
        self._size = self._terms.count()

    @property
    def size(self) -> int:
        return self._size

    def slot_names(self) -> DataFrame:
        return self._terms.select("slot", "term")

    def with_terms(self, rows: DataFrame) -> DataFrame:
        input_df = rows if rows.isStreaming else checkpoint_dataframe(rows)
        return join_lookup_entries(input_df, self.slot_names(), "slot")

    def with_vectors(self, rows: DataFrame, text_col: str) -> DataFrame:
        entries = self._terms.withColumnRenamed("term", "word")
        matched_df = with_matches(
            rows, F.sort_array(text.terms(text_col)), entries, "_found"
        )
        in_vocabulary_df = matched_df.withColumn(
            "_found", F.expr("filter(_found, it -> it.slot IS NOT NULL)")
        )
        # Terms and slots are both in alphabetical order, so a term's frequency is its run length.
        positions = "transform(_found, (it, place) -> place)"
        run_ends = f"filter({positions}, place -> NOT get(_found, place + 1).slot <=> _found[place].slot)"
        term_freq = "double(place - coalesce(get(_ends, run - 1), -1))"
        value_exprs = {
            COUNTS: term_freq,
            COUNTS_BY_IDF_COLUMN: f"{term_freq} * _found[place].idf",
        }
        if "weight" in entries.columns:
            value_exprs[WEIGHTED_COLUMN] = (
                f"{value_exprs[COUNTS_BY_IDF_COLUMN]} * _found[place].weight"
            )

        def map_terms(expr: str) -> Column:
            return F.expr(f"transform(_ends, (place, run) -> {expr})")

        indices = map_terms("_found[place].slot")
        size = max(self._size, 1)
        vectors = [
            sparse_vector(size, indices, map_terms(expr)).alias(name)
            for name, expr in value_exprs.items()
        ]
        return in_vocabulary_df.withColumn("_ends", F.expr(run_ends)).select(
            *rows.columns, *vectors
        )
