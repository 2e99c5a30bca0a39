"""Queries that run the operators with production settings on a folder of Parquet tables.

Each query returns counts and digests instead of the texts and spans its operator produces, so
results for a large corpus are cheap to store and compare.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.chat import parse_transcripts, train_transcript_model
from postsieve.llm.collocations import mine_collocations
from postsieve.llm.decontamination import find_contamination
from postsieve.llm.jaccard_join import (
    count_links,
    find_similar_groups,
    find_similar_pairs,
)
from postsieve.llm.language import identify_language, train_language_model
from postsieve.llm.mixing import mix_sources
from postsieve.llm.pii import find_personal_data, train_personal_data_model
from postsieve.llm.prefix_trie import PrefixTrie, build_prefix_trie
from postsieve.llm.quality import judge_quality, train_quality_model
from postsieve.llm.secret_scan import BASE_RULES, find_secrets
from postsieve.llm.simhash import find_near_duplicates
from postsieve.llm.spans import listed
from postsieve.llm.substring_dedup import remove_repeated_spans
from postsieve.llm.warc import read_archives, write_archives
from postsieve.scratch import make_unique_path
from postsieve.sources.files import Location

# Mixing weights, assigned to sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
# Spark config key for a persistent ledger path, which makes later scans incremental.
SECRET_LEDGER = "spark.postsieve.llm.secretLedger"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, distributing it across cores if it is one small file."""
    location = Location(spark, folder) / f"{name}.parquet"
    return location.read(spark.read.parquet(location.path).schema, spread=True)


def ledger_folder(spark: SparkSession) -> str:
    """Return the configured secret scan ledger path, or a new path for this run if unset."""
    return spark.conf.get(SECRET_LEDGER, None) or make_unique_path(spark, "ledger")


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the 25% holdout set. Rows with a null id are never held out."""
    return (F.crc32(F.col(id_column).cast("string")) % 4).eqNullSafe(2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train on ``labels`` and return each document's counts and quality and toxicity results."""
    docs_df = read_table(spark, folder, "documents")
    model = train_quality_model(docs_df, read_table(spark, folder, "labels"))
    return judge_quality(docs_df, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_score", "toxic", "toxic_score"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest for base rule matches."""
    secrets_df = find_secrets(
        read_table(spark, folder, "documents"), ledger_folder(spark)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _span_report(
        secrets_df, "secrets", kinds, lambda span: span["kind"].isin(kinds)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, folder, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs_df = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out("doc_id")
    )
    model = train_language_model(docs_df.filter(~F.col("held_out")))
    return identify_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap ``benchmark`` and summarize the matched items."""
    input_dfs = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_contamination(*input_dfs).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduped_df = remove_repeated_spans(read_table(spark, folder, "documents"))
    kept_text = F.coalesce("kept_text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    summary_df = mix_sources(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    ).summary()
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to WARC archives in the shared folder and read back each page's record."""
    archive_path = make_unique_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    return read_archives(spark, archive_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def formatted_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert ``transcripts`` to canonical form with a model trained on the labelled rows."""
    return chat_report(read_table(spark, folder, "transcripts"))


def chat_report(transcripts_df: DataFrame) -> DataFrame:
    """Train on the rows that have ``labelled_turns``, then parse every ``transcript`` in full.

    Both columns are replaced by ``n_turns``, comma-separated ``roles`` and the rendered ``chat``.
    See ``train_transcript_model`` and ``parse_transcripts`` for edge cases in labels and rows.
    """
    model = train_transcript_model(transcripts_df.filter("labelled_turns IS NOT NULL"))
    summary_cols = {
        "n_turns": F.size("turns").cast("long"),
        "roles": F.array_join("turns.role", ","),
    }
    parsed_df = parse_transcripts(transcripts_df.drop("labelled_turns"), model)
    return parsed_df.withColumns(summary_cols).drop("transcript", "turns")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the ``is_certain`` spans."""
    docs_df = read_table(spark, folder, "documents")
    pii_df = find_personal_data(docs_df, train_personal_data_model(docs_df))
    kinds = ("email", "ip", "card", "phone")
    return _span_report(pii_df, "personal_data", kinds, lambda span: span["is_certain"])


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct prefix in ``conversations`` with its usage and prefix cache savings."""
    return trie_report(build_prefix_trie(read_table(spark, folder, "conversations")))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes labelled by minimum conversation id, counting each byte as a token."""
    return trie.with_ending_digests().select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        *(F.col("saved_bytes").alias("saved_tokens"), "ends_sha256"),
    )


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top collocations per language and the counts in the score ``1000 a n / (l r)``."""
    column_mapping = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return mine_collocations(read_table(spark, folder, "documents")).withColumnsRenamed(
        column_mapping
    )


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component."""
    groups_df = find_similar_groups(read_table(spark, folder, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def similar_text_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return similar pairs of distinct texts, representing exact duplicates by their minimum id."""
    return find_similar_pairs(read_table(spark, folder, "documents"))


def similar_text_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's representative id in ``similar_text_pairs`` and its link count."""
    link_counts_df = count_links(read_table(spark, folder, "documents"))
    return link_counts_df.select("doc_id", "class_id", "n_links")


def _span_report(
    docs_df: DataFrame,
    spans_col: str,
    kinds: Sequence[str],
    is_base_span: Callable[[Column], Column],
) -> DataFrame:
    base_spans = F.filter(spans_col, is_base_span)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans_col).alias("spans"),
    )
