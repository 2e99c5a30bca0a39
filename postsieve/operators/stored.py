"""Helpers for rows of the post table: ``extras`` metadata and latency between stages (hops)."""

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import documents, text, times
from postsieve.operators.cleaning import with_markup
from postsieve.operators.frames import with_pushdown_barrier
from postsieve.operators.posts import RUN_TAG, VERDICT_FIELD, stamp_name

STAGE_TIMESTAMP_COLUMNS = [
    stamp_name(stage) for stage in ("raw", "preprocessed", "result", "db")
]
HOPS = dict(zip(("preprocess", "classify", "store"), pairwise(STAGE_TIMESTAMP_COLUMNS)))
HOPS_AND_TOTAL = {
    **HOPS,
    "total": (STAGE_TIMESTAMP_COLUMNS[0], STAGE_TIMESTAMP_COLUMNS[-1]),
}

ACCOUNT_KEYS = ("social_media", "author")
# The forum uses this placeholder for all deleted accounts.
DELETED_AUTHOR = "[deleted]"


def known_author() -> Column:
    """Return the author, or null for the deleted-account placeholder."""
    return F.nullif("author", F.lit(DELETED_AUTHOR))


def with_parsed_extras(stored_df: DataFrame) -> DataFrame:
    """Parse ``extras`` into the variant ``parsed_extras``; null (no keys) if it is malformed."""
    return with_pushdown_barrier(stored_df, "parsed_extras", _parsed_extras())


@cache
def _parsed_extras() -> Column:
    """Build the parse expression, cached because it is too large to rebuild for every batch."""
    return documents.parse("extras")


def with_extras_metadata(stored_df: DataFrame) -> DataFrame:
    """Add metadata columns extracted from ``extras``.

    ``verdict`` is the stored boolean or null, and ``flagged`` is the same with null as false.
    ``is_replay`` marks rows replayed by a load test run, and ``run`` is that run's name, if any.
    """
    verdict = documents.boolean("parsed_extras", VERDICT_FIELD)
    metadata_cols = {
        "verdict": verdict,
        "flagged": F.coalesce(verdict, F.lit(False)),
        "is_replay": F.isnotnull(documents.member("parsed_extras", RUN_TAG)),
        "run": documents.string("parsed_extras", RUN_TAG),
    }
    return (
        with_parsed_extras(stored_df).withColumns(metadata_cols).drop("parsed_extras")
    )


def live(stored_df: DataFrame) -> DataFrame:
    """Return live traffic with its ``extras`` metadata, excluding load test replays."""
    return with_extras_metadata(stored_df).filter(~F.col("is_replay"))


def explode_hashtags(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``hashtag`` in each ``text``, lowercased and including ``#``."""
    candidates_df = df.filter(text.HASHTAG.may_occur("text"))
    hashtags_df = with_markup(candidates_df, "hashtag", "text", text.HASHTAG)
    return hashtags_df.withColumn("hashtag", F.explode(F.array_distinct("hashtag")))


def with_mention_targets(df: DataFrame) -> DataFrame:
    """Add ``targets``: distinct lowercased accounts mentioned in ``text``, excluding the author."""
    usernames = F.transform(
        F.array_distinct("targets"), lambda mention: F.substr(mention, F.lit(2))
    )
    targets = F.array_except(usernames, F.array(F.lower("author")))
    return with_pushdown_barrier(
        with_markup(df, "targets", "text", text.MENTION), "targets", targets
    )


def explode_hops(
    stored_df: DataFrame, hops: Mapping[str, tuple[str, str]] = HOPS
) -> DataFrame:
    """Return one row per ``hop`` that has both timestamps, with ``start``, ``end`` and ``micros``.

    The last timestamp is taken before the insert, so ``store`` excludes the write itself.
    """
    spans = [
        F.struct(
            F.lit(hop).alias("hop"),
            F.col(start).alias("start"),
            F.col(end).alias("end"),
        )
        for hop, (start, end) in hops.items()
    ]
    return (
        stored_df.select("*", F.inline(F.array(*spans)))
        .withColumn("micros", times.micros_between("start", "end"))
        .filter(F.isnotnull("micros"))
    )


def to_posts(stored_df: DataFrame) -> DataFrame:
    """Convert stored rows back to a posts DataFrame, restoring the verdict as a top-level field."""
    extras = documents.fields("parsed_extras")
    verdict = F.map_filter(extras, lambda key, _: key == VERDICT_FIELD)
    return with_parsed_extras(stored_df).select(
        F.to_variant_object(verdict).alias("message"),
        *("author", "link", "social_media", "type", "text", "preprocessed_text"),
        F.to_variant_object(documents.drop_fields(extras, [VERDICT_FIELD])).alias(
            "extras"
        ),
        times.format_seconds("created_at").alias("created_at"),
        *[
            times.format_micros(name).alias(name)
            for name in STAGE_TIMESTAMP_COLUMNS[:-1]
        ],
    )
