"""Recurring themes in flagged posts, found by clustering their TF-IDF vectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import text, times, vectors
from postsieve.models.clustering import with_clusters
from postsieve.models.vocabulary import Vocabulary, fit_vocabulary
from postsieve.operators.frames import top_per_group, union_all
from postsieve.scratch import stashed

# Terms outside these document frequency bounds are too rare or too common to identify a theme.
_MIN_DOC_COUNT = 3
_MAX_DOC_FRACTION = 0.08


def flagged_themes(
    live_posts: DataFrame,
    themes: int = 12,
    leading: int = 10,
    max_share: float = _MAX_DOC_FRACTION,
    width: int = 1 << 17,
) -> DataFrame:
    """Count flagged ``posts`` per ``theme`` and posting day, with their ``share`` of the daily total.

    Texts are deduplicated before clustering so that one repeated message cannot form a theme.
    Posts with no informative terms get a null theme, and posts with no timestamp get a null day.
    All informative terms are used; if there are more than ``width``, some share a centroid dimension.
    """
    texts = stashed(
        live_posts.filter(F.col("flagged") & F.isnotnull("preprocessed_text"))
        .groupBy("preprocessed_text", times.day("created_at").alias("day"))
        .agg(F.count("*").alias("posts"))
        .groupBy("preprocessed_text")
        .agg(F.collect_list(F.struct("day", "posts")).alias("days"))
    )
    text_count = texts.count()
    is_informative = F.col("doc_count").between(
        _MIN_DOC_COUNT, max(_MIN_DOC_COUNT, max_share * text_count)
    )
    terms = stashed(fit_vocabulary(texts).filter(is_informative))
    themed_texts = stashed(_with_theme(texts, Vocabulary.load(terms), themes, width))

    daily_counts = (
        themed_texts.select("theme", F.inline("days"))
        .groupBy("theme", "day")
        .agg(F.sum("posts").alias("posts"))
    )
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("day"))
    return daily_counts.join(
        _get_top_theme_words(themed_texts, terms, text_count, leading), "theme", "left"
    ).select("theme", "leading_words", "day", "posts", share.alias("share"))


def _with_theme(
    texts: DataFrame, vocabulary: Vocabulary, themes: int, width: int
) -> DataFrame:
    features_df = stashed(vocabulary.with_features(texts))
    has_terms = F.size(vectors.slots("features")) > 0
    with_terms_df = features_df.filter(has_terms)
    without_terms_df = features_df.filter(~has_terms)
    if with_terms_df.isEmpty():
        return without_terms_df.withColumn("theme", F.lit(None).cast("int")).drop(
            "features"
        )
    width = min(width, vocabulary.size)
    clustered = with_clusters(
        with_terms_df, "features", width, themes, F.col("preprocessed_text")
    )
    return union_all(
        [clustered.withColumnRenamed("cluster", "theme"), without_terms_df]
    ).drop("features")


def _get_top_theme_words(
    themed_texts: DataFrame, terms: DataFrame, text_count: int, top_n: int
) -> DataFrame:
    """Return each theme's top words, ranked by in-theme document frequency times log lift."""
    theme_sizes = themed_texts.groupBy("theme").agg(F.count("*").alias("size"))
    term = F.explode(F.array_distinct(text.terms("preprocessed_text"))).alias("term")
    term_counts = themed_texts.select("theme", term).groupBy("theme", "term").count()
    theme_freq = F.col("count") / F.col("size")
    overall_freq = F.col("doc_count") / text_count
    order_by = [(theme_freq * F.log(theme_freq / overall_freq)).desc(), "term"]
    top_terms = top_per_group(
        term_counts.join(terms, "term").join(theme_sizes, "theme"),
        ["theme"],
        order_by,
        top_n,
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("theme").agg(
        F.array_join(ranked_terms, " ").alias("leading_words")
    )
