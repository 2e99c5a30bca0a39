"""Suggest dictionary entries for unknown tokens by spelling and context similarity to known words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions import text
from postsieve.operators.frames import Lookup, top_per_group
from postsieve.scratch import checkpoint_dataframe, stashed

# Number of context words on each side of the target word.
_CONTEXT_WINDOW_SIZE = 5
# Added to the context similarity so that pairs with no shared context still rank by spelling.
_CONTEXT_FLOOR = 0.05


def suggest_abbreviations(
    cleaned_df: DataFrame,
    known_terms: DataFrame,
    abbreviations: DataFrame,
    min_count: int = 5,
) -> DataFrame:
    """Return the best ``expansion`` for each frequent unknown ``token`` that shortens a known term.

    Candidates are generated by applying common abbreviation patterns to known words and joining the
    results to the unknown tokens, which avoids a cross join. When several words share an
    abbreviation, they are ranked by spelling similarity, frequency and context similarity.
    ``confidence`` is the top candidate's score divided by the total for that token. Texts are
    deduplicated before counting.
    """
    texts = stashed(cleaned_df.select("preprocessed_text").distinct())
    texts = texts.select(text.terms("preprocessed_text").alias("words"))
    occurrences = texts.select(F.explode("words").alias("word"))
    word_counts = checkpoint_dataframe(
        occurrences.groupBy("word").agg(F.count("*").alias("uses"))
    )
    known_words = known_terms.select(F.col("term").alias("word"))
    unknown_tokens = (
        word_counts.filter(F.col("uses") >= min_count)
        .join(known_words, "word", "anti")
        .withColumnRenamed("word", "token")
        .join(abbreviations, "token", "anti")
    )
    expansions = word_counts.join(known_words, "word", "semi").toDF(
        "expansion", "expansion_uses"
    )
    pairs = checkpoint_dataframe(
        expansions.filter(F.col("expansion").rlike(r"\A[a-z]+\z"))
        .withColumn("token", F.explode(_generate_abbreviations(F.col("expansion"))))
        .join(unknown_tokens, "token")
    )
    context_scores = _context_similarity(pairs, texts, word_counts)
    features_df = pairs.join(
        context_scores, ["token", "expansion"], "left"
    ).withColumns(
        {
            "spelling_similarity": F.length("token") / F.length("expansion"),
            "context_similarity": F.zeroifnull("context_similarity"),
        }
    )
    context_weight = F.col("context_similarity") + _CONTEXT_FLOOR
    score = F.col("spelling_similarity") * context_weight * F.sqrt("expansion_uses")
    scored_df = features_df.withColumn(
        "confidence", score / F.sum(score).over(Window.partitionBy("token"))
    )
    return top_per_group(
        scored_df, ["token"], [F.desc("confidence"), "expansion"], 1
    ).select(
        *("token", "expansion", "uses", "expansion_uses"),
        *("spelling_similarity", "context_similarity", "confidence"),
    )


def _generate_abbreviations(word: Column) -> Column:
    """Generate abbreviations by dropping some or all vowels, e.g. tdk, tnpa and lncar."""
    variants = [
        F.regexp_replace(word, r"(?<!\A)[aeiou]", ""),
        F.regexp_replace(word, r"(?<!\A)[aeiou](?!\z)", ""),
        F.regexp_replace(word, r"\A(.[^aeiou]*)[aeiou]", "$1"),
    ]
    return F.array_distinct(F.array(*variants))


def _context_similarity(
    pairs: DataFrame, texts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Compute the cosine similarity of context vectors for each pair with overlapping contexts."""
    target_words = pairs.select(
        F.explode(F.array("token", "expansion")).alias("word")
    ).distinct()
    context_vectors = checkpoint_dataframe(
        _build_context_vectors(target_words, texts, word_counts)
    )
    norms = context_vectors.groupBy("word").agg(F.sqrt(F.sum(F.pow("weight", 2))))
    return (
        pairs.join(context_vectors.toDF("token", "neighbour", "own"), "token")
        .join(
            context_vectors.toDF("expansion", "neighbour", "other"),
            ["expansion", "neighbour"],
        )
        .groupBy("token", "expansion")
        .agg(F.sum(F.col("own") * F.col("other")).alias("overlap"))
        .join(norms.toDF("token", "own"), "token")
        .join(norms.toDF("expansion", "other"), "expansion")
        .select(
            "token",
            "expansion",
            F.expr("overlap / own / other").alias("context_similarity"),
        )
    )


def _build_context_vectors(
    target_words: DataFrame, texts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Return ``word, neighbour, weight`` rows, weighted by positive pointwise mutual information."""
    pos = F.col("at")
    context = F.array(
        *[
            F.get("words", pos + offset)
            for offset in range(-_CONTEXT_WINDOW_SIZE, _CONTEXT_WINDOW_SIZE + 1)
            if offset
        ]
    )
    occurrences = texts.select("words", F.posexplode("words").alias("at", "word"))
    cooccurrences = checkpoint_dataframe(
        Lookup.of(checkpoint_dataframe(target_words))
        .join(
            occurrences.select("word", context.alias("around")),
            ["word"],
            "around",
            "semi",
        )
        .select("word", F.explode("around").alias("neighbour"))
        .dropna()
        .groupBy("word", "neighbour")
        .count()
    )
    context_totals = checkpoint_dataframe(
        cooccurrences.groupBy("word").agg(F.sum("count").alias("seen"))
    )
    expected_count = F.col("seen") * (
        F.col("uses") / word_counts.agg(F.sum("uses")).scalar()
    )
    return (
        Lookup.of(context_totals)
        .join(cooccurrences, ["word"], "neighbour")
        .join(word_counts.withColumnRenamed("word", "neighbour"), "neighbour")
        .select(
            "word", "neighbour", F.log(F.col("count") / expected_count).alias("weight")
        )
        .filter(F.col("weight") > 0)
    )
