"""Text cleaning, scoring and related reports using the supplied word lists and pretrained model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.models import suggestions
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.operators.wordlists import (
    InlineWordList,
    log_rejected_lines,
    rejected_lines,
)
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.reports import verdicts, words

_RECORD = ("partition_id", "msg_offset")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled texts with the same preprocessing as the live service."""
    data = Dataset(spark, data_dir)
    cleaned_df = data.cleaner().clean(data.table("labelled_posts", spread=True))
    return cleaned_df.select("label_id", "preprocessed_text")


def load_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the abbreviation dictionary, logging and saving any rejected lines."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "abbreviations")
    lines_df = data.table("abbreviation_lines")
    log_rejected_lines(lines_df)
    workspace.table("rejected_lines", lines_df.schema).append(rejected_lines(lines_df))
    return data.abbreviations()


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct stop words and flag those that can never match."""
    data = Dataset(spark, data_dir)
    return words.stop_word_audit(data.table("stop_words"), data.abbreviations())


def strip_retweet_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tweets with the retweet marker removed and compare with the default cleaning."""
    data = Dataset(spark, data_dir)
    return words.retweet_marker_effect(
        data.table("tweets", spread=True), data.cleaner()
    )


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each cleaning step removes from raw posts, by post type."""
    data = Dataset(spark, data_dir)
    return words.cleaning_effect(
        data.topic_fields("raw", "text", "type"), data.cleaner()
    )


def abbreviation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each abbreviation dictionary entry in raw posts."""
    data = Dataset(spark, data_dir)
    raw_df = data.topic_fields("raw", "text")
    return words.abbreviation_usage(
        raw_df, data.abbreviations(), data.table("stop_words")
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for the preprocessed topic, one row per record and known term."""
    data = Dataset(spark, data_dir)
    cleaned_df = data.topic_fields("preprocessed", "preprocessed_text")
    features_df = data.model().vocabulary.explode_features(cleaned_df)
    return features_df.select(*_RECORD, "term", "term_count", "tfidf")


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary terms in raw posts."""
    data = Dataset(spark, data_dir)
    return words.unknown_terms(data.cleaned_raw(), data.model())


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained vocabulary's daily coverage of raw posts."""
    data = Dataset(spark, data_dir)
    return words.vocabulary_coverage(data.cleaned_raw(), data.model())


def suggest_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dictionary entries for frequent out-of-vocabulary tokens by spelling and context."""
    data = Dataset(spark, data_dir)
    # Stop words can also be abbreviated, so keep them in the text and treat them as known terms.
    cleaner = replace(data.cleaner(), stop_words=InlineWordList({}))
    known_terms_df = (
        data.table("model_terms").select("term").union(data.table("stop_words"))
    )
    cleaned_df = cleaner.clean(data.topic_fields("raw", "text"))
    return suggestions.suggest_abbreviations(
        cleaned_df, known_terms_df, data.abbreviations()
    )


def flagged_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts flagged as hate speech, by post type."""
    data = Dataset(spark, data_dir)
    return verdicts.flagged_by_type(data.model().score(data.cleaned_raw("type")))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model score and verdict for each raw post."""
    data = Dataset(spark, data_dir)
    scored_df = data.model().score_in_detail(data.cleaned_raw())
    return scored_df.select(
        *_RECORD, "known_terms", "score", (F.col("score") > 0).alias(VERDICT_FIELD)
    )


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms by score contribution for each flagged raw post."""
    data = Dataset(spark, data_dir)
    contributions_df = data.model().explain(data.cleaned_raw(), count=3)
    return contributions_df.select(*_RECORD, "place", "term", "contribution", "score")


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 top-scoring distinct flagged posts per day and platform for manual review."""
    data = Dataset(spark, data_dir)
    return verdicts.review_queue(
        data.model().score(data.cleaned_raw("social_media", "link"))
    )


def subreddit_hate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hate speech rate per subreddit directly from the landed pages."""
    data = Dataset(spark, data_dir)
    scored_df = verdicts.score_forum_records(data.pages(), data.moderator())
    return verdicts.subreddit_hate_rates(scored_df)


def thread_hate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forum threads where hate speech is concentrated."""
    data = Dataset(spark, data_dir)
    scored_df = verdicts.score_forum_records(data.pages(), data.moderator())
    return verdicts.thread_hate_summary(scored_df)


def verdict_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored verdicts with those from the current word lists and model, per day."""
    data = Dataset(spark, data_dir)
    return verdicts.verdict_drift(
        data.table("stored_posts", spread=True), data.moderator()
    )
