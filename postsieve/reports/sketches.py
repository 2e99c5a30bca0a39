"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import text, times
from postsieve.operators import stored
from postsieve.reports.latency import PERCENTILES_MS
from postsieve.schemas import BINARY, DATE, LONG, STRING

AUTHOR_SKETCH = schemas.struct(
    social_media=STRING, posts=LONG, authors=BINARY, flagged_authors=BINARY, day=DATE
)

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_LOG_REGISTERS = 14
# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Per-task sketches are pre-merged into this many groups before the final single-task merge.
_SKETCH_GROUPS = 256


def daily_latency(stored_posts: DataFrame) -> DataFrame:
    """Compute the sample count and approximate latency percentiles per storage date and hop."""
    quantiles = list(PERCENTILES_MS.values())
    daily_stats = (
        stored.explode_hops(stored_posts, stored.HOPS_AND_TOTAL)
        .groupBy(times.day("injected_to_db_at").alias("day"), "hop")
        .agg(
            F.count("*").alias("posts"),
            F.percentile_approx("micros", quantiles, _RANK_ACCURACY).alias("estimates"),
        )
    )
    percentile_cols = [
        (F.get("estimates", index) / times.MICROS_PER_MILLI).alias(name)
        for index, name in enumerate(PERCENTILES_MS)
    ]
    return daily_stats.select("day", "hop", "posts", *percentile_cols)


def author_sketches(live_posts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all authors and flagged authors per platform and post date."""
    flagged_author = F.when(F.col("flagged"), F.col("author"))
    return (
        live_posts.filter(
            F.isnotnull("created_at") & F.isnotnull(stored.known_author())
        )
        # Hash the author first, because the sketch ignores empty strings.
        .withColumn("author", F.xxhash64("author"))
        .groupBy("social_media", times.day("created_at").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg("author", _LOG_REGISTERS).alias("authors"),
            F.hll_sketch_agg(flagged_author, _LOG_REGISTERS).alias("flagged_authors"),
        )
    )


def distinct_authors(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct authors per platform and ``period`` by merging daily sketches.

    ``period`` can be any expression over the ``day`` column.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("authors", "flagged_authors")
    ]
    by_period = sketches.withColumn("period", period).groupBy("social_media", "period")
    return by_period.agg(F.sum("posts").alias("posts"), *estimates)


def frequent_flagged_words(live_posts: DataFrame, error: float = 0.001) -> DataFrame:
    """Find the most frequent words in flagged posts in a single pass, using a top-k sketch.

    Every word with a relative frequency of at least ``2 * error`` is returned, and none below
    ``error``. The sketch is sized to keep the frequency error below ``error / 2``.
    """
    word = F.explode(text.split_cleaned_text("preprocessed_text")).alias("word")
    capacity, k = round(10 / error), round(2 / error)
    # Spark cannot combine an empty set of sketches, so add a null row, which is not counted.
    words = (
        live_posts.filter("flagged")
        .select(word)
        .union(live_posts.sparkSession.sql("SELECT NULL"))
    )
    sketches = words.groupBy(
        (F.spark_partition_id() % _SKETCH_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(word, {capacity})").alias("sketch"),
        F.count("word").alias("words"),
    )
    top_words = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    )
    summary = sketches.agg(
        top_words.alias("leaders"), F.sum("words").alias("total_words")
    )
    estimates = summary.select(F.inline("leaders").alias("word", "uses"), "total_words")
    return estimates.dropna().filter(
        F.col("uses") >= 1.5 * error * F.col("total_words")
    )
