"""Build a training mix from raw documents in five stages, materializing each stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage
reads ``DOCUMENT_COLUMNS`` and ignores other columns. All columns are nullable, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.decontamination import find_contamination
from postsieve.llm.language import has_letter, identify_language, train_language_model
from postsieve.llm.mixing import mix_sources
from postsieve.llm.queries import SOURCE_WEIGHTS, is_held_out, ledger_folder, read_table
from postsieve.llm.secret_scan import find_secrets
from postsieve.llm.simhash import drop_near_duplicates
from postsieve.llm.spans import replace_spans
from postsieve.scratch import materialize_and_clean_up
from postsieve.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
SECRET_PLACEHOLDER = "[REDACTED]"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a language score below ``MIN_LANGUAGE_SCORE``.

    A null ``lang`` is filled only from a high-confidence prediction. Without labelled documents no
    model can be trained, so every text containing a letter is kept. Long texts are scored in full.
    A score of exactly 0.5 passes, ties between languages are broken alphabetically, and duplicate
    rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs.filter(~is_held_out("doc_id")))
    if not model.languages:
        return docs.filter(has_letter())
    identified_df = identify_language(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    confident_lang = F.when(F.col("score") >= model.sure_score, F.col("lang_pred"))
    return identified_df.withColumn("lang", F.coalesce("lang", confident_lang)).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Identical rows count as duplicates, as do all null and empty texts. Long texts are fingerprinted
    in full. If different texts share the smallest ID, a hash of the text breaks the tie.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    A document is dropped when at least 5% of its words overlap the benchmark. Null and empty texts
    are unchanged, long texts are scanned in full, and duplicate rows get the same result.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return _replace_text(flagged_df.filter(~F.col("contaminated")), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, merging overlapping secrets into one.

    All rows are kept, including duplicates. Nulls are preserved and long texts are scanned in full.
    """
    scanned_df = find_secrets(docs.select(*DOCUMENT_COLUMNS), ledger_folder(spark))
    return _replace_text(
        replace_spans(scanned_df, "secrets", "redacted", SECRET_PLACEHOLDER), "redacted"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its ``epoch`` and ``mix_position``.

    Null is treated as a separate source, texts without words are never sampled, and long texts are
    never truncated. Duplicate rows count as separate documents. Ties in the mix order are broken
    by source order.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS).corpus()


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Once a stage is materialized, its temporary tables and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with ``column`` and recompute ``n_chars`` where the text changed."""
    is_changed = F.col(column) != F.col("text")
    n_chars = F.when(is_changed, F.length(column)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": F.col(column), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
