"""Reports on text cleaning and vocabulary coverage in live traffic, for maintaining word lists."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import text, times
from postsieve.models.classifiers import LinearClassifier
from postsieve.operators.cleaning import Cleaner, with_tokens
from postsieve.operators.frames import with_pushdown_barrier


def stop_word_audit(stop_words: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Count each stop word's entries (``listed``) and check if it is reachable (``can_match``).

    A stop word can match during cleaning if it is a valid token that is not replaced as an
    abbreviation, or if it is the expansion of a valid token.
    """
    active = abbreviations.filter(text.is_token("token"))
    replaced = active.select(
        F.col("token").alias("word"), F.lit(True).alias("replaced")
    )
    expansions = active.groupBy(F.col("expansion").alias("word")).agg(
        F.lit(True).alias("produced")
    )
    can_match = (text.is_token("word") & F.isnull("replaced")) | F.isnotnull("produced")
    return (
        stop_words.groupBy("word")
        .agg(F.count("*").alias("listed"))
        .join(replaced, "word", "left")
        .join(expansions, "word", "left")
        .select("word", "listed", can_match.alias("can_match"))
    )


def retweet_marker_effect(tweets: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean tweets with the retweet marker stripped, and flag those whose result ``changed``."""
    df = tweets.filter(F.isnotnull("rendered_content"))
    stripped = replace(cleaner, strip_retweet_marker=True).clean(df, "rendered_content")
    # Only texts that may contain the marker need a second cleaning pass.
    marked = F.when(
        text.RETWEET_MARKER.may_occur("rendered_content"), F.col("rendered_content")
    )
    comparison = replace(cleaner, strip_retweet_marker=False).clean(
        stripped, marked, "with_marker"
    )
    changed = F.coalesce(
        F.col("with_marker") != F.col("preprocessed_text"), F.lit(False)
    )
    return comparison.select("url", "preprocessed_text", changed.alias("changed"))


def cleaning_effect(posts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count what each successive cleaning step removes or expands in ``text``, per ``type``."""
    df = posts.select("type", F.lower("text").alias("rest"))
    markup_patterns = dict(zip(("urls", "hashtags", "mentions"), text.REMOVED_MARKUP))
    for name, markup in markup_patterns.items():
        df = df.withColumns(
            {name: F.size(markup.find("rest")), "rest": markup.strip("rest")}
        )
    df = with_pushdown_barrier(df, "tokens", text.tokens("rest"))
    df = df.withColumns({"unlisted": F.col("tokens"), "kept": F.col("tokens")})
    df = cleaner.abbreviations.discard(df, "unlisted")
    df = cleaner.stop_words.discard(cleaner.abbreviations.replace(df, "kept"), "kept")
    return df.groupBy("type").agg(
        F.count("*").alias("posts"),
        *[F.sum(name).alias(name) for name in markup_patterns],
        F.sum(F.size("tokens")).alias("tokens"),
        F.sum(F.size("tokens") - F.size("unlisted")).alias("expanded"),
        F.sum(F.size("tokens") - F.size("kept")).alias("dropped"),
        F.count_if(text.join_tokens("kept") == "").alias("emptied"),
    )


def abbreviation_usage(
    posts: DataFrame, abbreviations: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count each abbreviation's ``uses`` in ``text`` and the ``posts`` that contain it."""
    token_counts = _word_counts(
        with_tokens(posts.select("text"), "token", "text"), "token"
    )
    stop_flags = stop_words.groupBy(F.col("word").alias("expansion")).agg(
        F.lit(True).alias("stops")
    )
    return (
        abbreviations.join(token_counts, "token", "left")
        .join(stop_flags, "expansion", "left")
        .select(
            "token",
            "expansion",
            "uses",
            "posts",
            F.isnotnull("stops").alias("is_stop_word"),
        )
        .fillna(0, ["uses", "posts"])
    )


def unknown_terms(cleaned_posts: DataFrame, model: LinearClassifier) -> DataFrame:
    """Return the out-of-vocabulary terms in ``preprocessed_text`` with their usage statistics."""
    scored_posts = model.score(cleaned_posts).withColumn(
        "term", text.terms("preprocessed_text")
    )
    term_counts = _word_counts(
        scored_posts.select("produced_at", "score", "term"),
        "term",
        F.count_if(F.col("is_first_use") & (F.col("score") > 0)).alias("flagged_posts"),
        F.min("produced_at").alias("first_seen"),
    )
    return term_counts.join(model.terms, "term", "anti")


def vocabulary_coverage(cleaned_posts: DataFrame, model: LinearClassifier) -> DataFrame:
    """Compute daily vocabulary coverage of term occurrences and count posts with no known terms."""
    exploded_terms = model.score_in_detail(cleaned_posts).select(
        times.day("produced_at").alias("day"),
        (F.col("known_terms") == 0).alias("is_blind"),
        F.posexplode_outer(text.terms("preprocessed_text")).alias("position", "term"),
    )
    # Count each post once: on its first term, or on its null row if it has no terms.
    is_first_row = F.zeroifnull("position") == 0
    term_counts = exploded_terms.groupBy("day", "term").agg(
        F.count("term").alias("uses"),
        F.count_if(is_first_row).alias("posts"),
        F.count_if(is_first_row & F.col("is_blind")).alias("blind_posts"),
    )
    is_unknown = F.isnotnull("term") & F.isnull("idf")
    daily_stats = (
        term_counts.join(model.terms, "term", "left")
        .groupBy("day")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("uses").alias("terms"),
            F.sum(F.when(is_unknown, F.col("uses")).otherwise(0)).alias("unknown_uses"),
            F.count_if(is_unknown).alias("distinct_unknown"),
            F.sum("blind_posts").alias("blind_posts"),
        )
    )
    return daily_stats.withColumn(
        "coverage", F.try_divide(F.expr("terms - unknown_uses"), "terms")
    )


def _word_counts(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Compute ``uses``, ``posts`` and ``extra_aggs`` for each word in the array ``column``.

    Sorting each array lets ``is_first_use`` mark one use per post, which avoids a distinct count.
    """
    sorted_words = with_pushdown_barrier(df, "_words", F.sort_array(column)).drop(
        column
    )
    occurrences = sorted_words.select("*", F.posexplode("_words").alias("_at", column))
    is_first_use = ~F.equal_null(F.get("_words", F.col("_at") - 1), column)
    return (
        occurrences.withColumn("is_first_use", is_first_use)
        .groupBy(column)
        .agg(
            F.count("*").alias("uses"),
            F.count_if("is_first_use").alias("posts"),
            *extra_aggs,
        )
    )
