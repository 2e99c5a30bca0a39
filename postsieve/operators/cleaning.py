"""Text cleaning, shared by training and serving so that both see the same tokens."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import text
from postsieve.operators.frames import with_pushdown_barrier
from postsieve.operators.wordlists import (
    MAX_INLINE_WORDS,
    WordList,
    parse_abbreviations,
    build_word_list,
)


def with_stripped(
    rows: DataFrame, name: str, source: Column | str, until: text.Markup | None = None
) -> DataFrame:
    """Add ``source`` lower-cased and stripped of markup, stopping before the ``until`` step."""
    rows = rows.withColumn(name, F.lower(source))
    for markup in text.REMOVED_MARKUP:
        if markup == until:
            break
        rows = rows.withColumn(name, markup.strip(name))
    return rows


def with_markup(
    rows: DataFrame, name: str, source: Column | str, markup: text.Markup
) -> DataFrame:
    """Add the ``markup`` matches left by earlier cleaning steps, e.g. hashtags outside URLs."""
    return with_pushdown_barrier(
        with_stripped(rows, name, source, until=markup), name, markup.find(name)
    )


def with_tokens(rows: DataFrame, name: str, source: Column | str) -> DataFrame:
    """Add the tokens of ``source``, before abbreviation expansion and stop word removal."""
    return with_pushdown_barrier(
        with_stripped(rows, name, source), name, text.tokens(name)
    )


@dataclass(frozen=True)
class Cleaner:
    """Lower-cases, strips markup, expands abbreviations and then drops stop words.

    A multi-word expansion is matched against the stop words as a single token. The retweet marker
    is kept as the token ``rt`` unless ``strip_retweet_marker`` is set.
    """

    abbreviations: WordList
    stop_words: WordList
    strip_retweet_marker: bool = False

    @classmethod
    def load(
        cls,
        abbreviation_lines: DataFrame,
        stop_words: DataFrame,
        strip_retweet_marker: bool = False,
        max_inline: int = MAX_INLINE_WORDS,
    ) -> "Cleaner":
        """Build a cleaner, loading the abbreviation and stop word lists once."""
        expansions = parse_abbreviations(abbreviation_lines).select(
            "token", "expansion"
        )
        return cls(
            build_word_list(expansions.toDF("word", "replacement"), max_inline),
            build_word_list(
                stop_words.select("word", F.lit("").alias("replacement")), max_inline
            ),
            strip_retweet_marker,
        )

    def clean(
        self,
        rows: DataFrame,
        source: Column | str = "text",
        name: str = "preprocessed_text",
    ) -> DataFrame:
        """Add the cleaned ``source``: an empty string if no tokens remain, or null for null input."""
        if self.strip_retweet_marker:
            rows = rows.withColumn(name, text.RETWEET_MARKER.strip(source))
            source = name
        rows = with_tokens(rows, name, source)
        rows = self.abbreviations.replace(rows, name)
        rows = self.stop_words.discard(rows, name)
        return with_pushdown_barrier(rows, name, text.join_tokens(name))
