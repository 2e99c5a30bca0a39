"""Individual ingestion, cleaning and storage steps, each run in isolation on a full table.

Use them to inspect a step's effect on real data, for example before changing a rule or word list.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents, text, times
from postsieve.models import moderator
from postsieve.operators import cleaning, forum, paging, posts, tweets
from postsieve.operators.frames import union_all
from postsieve.operators.tweets import TweetSearch
from postsieve.plans.dataset import Dataset
from postsieve.sources.cursors import cursor_values

_RECORD = ("partition_id", "msg_offset")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets that the platform tags as Indonesian."""
    return Dataset(spark, data_dir).table("tweets").filter(TweetSearch().in_language())


def exclude_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out retweets, keeping tweets whose retweet status is unknown."""
    return Dataset(spark, data_dir).table("tweets").filter(TweetSearch().is_original())


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tweets that were at most one minute old at fetch time."""
    return Dataset(spark, data_dir).table("tweets").filter(TweetSearch().is_recent())


def normalize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all tweets to the post schema."""
    return _format_posts(tweets.to_posts(Dataset(spark, data_dir).table("tweets")))


def skip_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully fetched forum pages with their element counts."""
    return union_all(
        pages_df.filter(forum.is_successful_page()).select(
            F.lit(kind).alias("kind"),
            "page_id",
            "status",
            F.array_size("data").alias("elements"),
        )
        for kind, pages_df in Dataset(spark, data_dir).pages().items()
    )


def scan_reddit_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per submission from successfully fetched pages."""
    return forum.records(Dataset(spark, data_dir).pages(forum.SUBMISSION)).drop(
        "kind", "body"
    )


def scan_reddit_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per comment from successfully fetched pages."""
    comments_df = forum.records(Dataset(spark, data_dir).pages(forum.COMMENT))
    return comments_df.drop("kind", "title", "selftext")


def filter_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forum records from the monitored subreddit."""
    return forum.filter_by_community(forum.records(Dataset(spark, data_dir).pages()))


def filter_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forum records newer than the fetch cursor for their kind."""
    dataset = Dataset(spark, data_dir)
    cursors = cursor_values(dataset.table("fetch_cursors"))
    return forum.filter_after_cursors(forum.records(dataset.pages()), cursors)


def oldest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each kind that the next scheduled request would fetch."""
    dataset = Dataset(spark, data_dir)
    unread_df = forum.unread(
        dataset.pages(), cursor_values(dataset.table("fetch_cursors"))
    )
    return unread_df.filter(paging.is_on_oldest_page(unread_df))


def normalize_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all submissions to the post schema, including the message key."""
    return _format_posts(
        forum.to_posts(forum.records(Dataset(spark, data_dir).pages(forum.SUBMISSION)))
    )


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all comments to the post schema, including the message key."""
    return _format_posts(
        forum.to_posts(forum.records(Dataset(spark, data_dir).pages(forum.COMMENT)))
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all tweets, submissions and comments into one unfiltered DataFrame of posts."""
    dataset = Dataset(spark, data_dir)
    source_dfs = [
        tweets.to_posts(dataset.table("tweets")),
        forum.to_posts(forum.records(dataset.pages())),
    ]
    return _format_posts(union_all(source_dfs))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's timestamp in the three formats used by messages and searches."""
    return (
        Dataset(spark, data_dir)
        .table("tweets")
        .select(
            "tweet_date",
            times.format_seconds("tweet_date").alias("as_created_at"),
            times.format_micros("tweet_date").alias("as_stamp"),
            times.format_iso("tweet_date").alias("as_search_bound"),
        )
    )


def stamp_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw stage timestamp to each tweet, using its fetch time as the publish time."""
    fetched_df = Dataset(spark, data_dir).table("tweets").select("url", "fetched_at")
    return posts.with_stage_timestamps(fetched_df, "raw", clock=F.col("fetched_at"))


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message key for each labelled text."""
    return _read_labelled_posts(spark, data_dir).select(
        "label_id", text.message_key("text").alias("message_key")
    )


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the labelled texts."""
    return _apply_text_step(spark, data_dir, F.lower("text"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from the labelled texts."""
    return _apply_text_step(spark, data_dir, text.URL.strip("text"))


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip hashtags from the labelled texts."""
    return _apply_text_step(spark, data_dir, text.HASHTAG.strip("text"))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip mentions from the labelled texts."""
    return _apply_text_step(spark, data_dir, text.MENTION.strip("text"))


def strip_non_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ASCII letters, digits and spaces in the labelled texts."""
    return _apply_text_step(spark, data_dir, text.strip_non_alphanumeric("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled texts on whitespace, returning one row per token."""
    return _explode_words(
        _read_labelled_posts(spark, data_dir).withColumn("words", text.tokenize("text"))
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled texts on whitespace and rejoin the tokens with single spaces."""
    return _apply_text_step(spark, data_dir, text.join_tokens(text.tokenize("text")))


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand abbreviations in the labelled texts, returning one row per token."""
    tokens_df = cleaning.with_tokens(
        _read_labelled_posts(spark, data_dir), "words", "text"
    )
    return _explode_words(
        Dataset(spark, data_dir).cleaner().abbreviations.replace(tokens_df, "words")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the labelled texts, returning one row per remaining token."""
    tokens_df = cleaning.with_tokens(
        _read_labelled_posts(spark, data_dir), "words", "text"
    )
    return _explode_words(
        Dataset(spark, data_dir).cleaner().stop_words.discard(tokens_df, "words")
    )


def predict_hate_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on the preprocessed topic with the frozen model."""
    dataset = Dataset(spark, data_dir)
    classified_df = moderator.classify(
        dataset.topic("preprocessed").usable_posts(), dataset.model()
    )
    return classified_df.select(*_RECORD, posts.VERDICT_FIELD)


def tag_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's ``extras``, tagged for an unnamed load test run."""
    tagged_df = posts.tag_run(
        Dataset(spark, data_dir).topic("raw").usable_posts(), run_name=None
    )
    extras = documents.canonical_text(posts.extras_fields(tagged_df))
    return tagged_df.select(*_RECORD, extras.alias("extras"))


def fold_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged ``extras`` that would be stored for each record of the result topic."""
    results_df = Dataset(spark, data_dir).topic("result").usable_posts()
    merged_extras = posts.merge_extras(results_df, schemas.STORED_POST.names)
    return results_df.select(*_RECORD, merged_extras.alias("extras"))


def to_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert result topic records to table rows, using ``produced_at`` as the insert time."""
    results_df = Dataset(spark, data_dir).topic("result").usable_posts()
    return posts.to_table_rows(results_df, clock=F.col("produced_at"))


def _format_posts(posts_df: DataFrame) -> DataFrame:
    serialized_df = posts_df.withColumn("extras", F.to_json("extras"))
    return serialized_df.withColumnRenamed("key", "message_key")


def _read_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("labelled_posts", spread=True)


def _apply_text_step(spark: SparkSession, data_dir: str, step: Column) -> DataFrame:
    return _read_labelled_posts(spark, data_dir).select("label_id", step.alias("text"))


def _explode_words(rows: DataFrame) -> DataFrame:
    exploded_df = rows.select(
        "label_id", F.posexplode("words").alias("word_no", "word")
    )
    return exploded_df.withColumn("word_no", F.col("word_no") + 1)
