"""Data quality checks for the post table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents, times
from postsieve.operators import stored


def audit(stored_posts_df: DataFrame) -> DataFrame:
    """Count rows failing each quality check and duplicates from retried inserts, per insert day."""
    time_columns = ["created_at", *stored.STAGE_TIMESTAMP_COLUMNS]
    text_columns = [
        name for name in stored_posts_df.columns if name not in time_columns
    ]
    known_type_conditions = [
        F.equal_null("type", F.lit(post_type))
        & F.equal_null("social_media", F.lit(platform))
        for post_type, platform in schemas.PLATFORM_OF_TYPE.items()
    ]
    out_of_order_conditions = [
        F.col(end) < F.col(start) for start, end in stored.HOPS.values()
    ]
    failure_conditions = {
        "missing_text": F.isnull("text") | F.isnull("preprocessed_text"),
        "missing_time": reduce(or_, map(F.isnull, time_columns)),
        "out_of_order": reduce(or_, out_of_order_conditions),
        "no_verdict": F.isnull("verdict"),
        "bad_type": ~reduce(or_, known_type_conditions),
    }
    # Hash the text columns with SHA-256 to avoid shuffling the whole table.
    digest = F.unhex(F.sha2(F.to_json(F.struct(text_columns)), 256))
    duplicate_count = F.count("*") - F.count_distinct(F.struct(digest, *time_columns))
    return (
        stored.with_extras_metadata(stored_posts_df)
        .groupBy(times.day("injected_to_db_at").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
            duplicate_count.alias("surplus_copies"),
        )
    )


def extras_key_profile(stored_posts_df: DataFrame) -> DataFrame:
    """Profile top-level ``extras`` keys by JSON type, with frequency and first/last seen times."""
    total_rows = stored_posts_df.agg(F.count("*")).scalar()
    entry = F.inline(documents.members("parsed_extras")).alias("extras_key", "value")
    entries_df = stored.with_parsed_extras(stored_posts_df).select(
        "injected_to_db_at", entry
    )
    return entries_df.groupBy(
        "extras_key", documents.json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("posts"),
        (F.count("*") / total_rows).alias("share"),
        F.min("injected_to_db_at").alias("first_seen"),
        F.max("injected_to_db_at").alias("last_seen"),
    )


def replay_consistency(stored_posts_df: DataFrame) -> DataFrame:
    """Count link replays and verdict changes relative to live posts, per named load test run."""
    posts_df = stored.with_extras_metadata(stored_posts_df.filter(F.isnotnull("link")))
    # Unnamed replays are filtered out, so a null run identifies a live post.
    links_df = (
        posts_df.filter(F.isnotnull("run") | ~F.col("is_replay"))
        .groupBy("link", "run")
        .agg(F.count("*").alias("copies"), F.bool_or("flagged").alias("flagged"))
    )
    flagged = F.col("flagged")
    originally_flagged = F.col("original")
    live_verdict = F.max(F.when(F.isnull("run"), flagged)).over(
        Window.partitionBy("link")
    )
    return (
        links_df.withColumn("original", live_verdict)
        .filter(F.isnotnull("run"))
        .groupBy("run")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("links"),
            F.max("copies").alias("max_copies"),
            F.count_if(F.isnull(originally_flagged)).alias("without_original"),
            F.count_if(flagged & ~originally_flagged).alias("newly_flagged"),
            F.count_if(~flagged & originally_flagged).alias("no_longer_flagged"),
        )
    )
