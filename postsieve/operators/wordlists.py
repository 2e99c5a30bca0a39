"""Abbreviations and stop words, and the lookups that apply them to arrays of words."""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import text
from postsieve.operators.frames import collect_if_small
from postsieve.operators.matching import with_matches
from postsieve.scratch import materialize_for_application

log = logging.getLogger(__name__)

# Lists within these limits are inlined into the query plan; larger ones are joined.
MAX_INLINE_WORDS = 5_000
MAX_INLINE_BYTES = 1 << 20

_LINE_NUMBERS_PER_WARNING = 100


def parse_abbreviations(lines_df: DataFrame) -> DataFrame:
    """Parse numbered ``token,expansion`` lines into ``token, expansion, line_no`` rows.

    Both fields are trimmed, extra fields are ignored, and duplicate tokens keep the last line.
    """
    parts = F.split("line", ",")
    entries_df = lines_df.filter(_has_comma()).select(
        text.trim_whitespace(F.get(parts, 0)).alias("token"),
        text.trim_whitespace(F.get(parts, 1)).alias("expansion"),
        "line_no",
    )
    return entries_df.groupBy("token").agg(
        F.max_by("expansion", "line_no").alias("expansion"),
        F.max("line_no").alias("line_no"),
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as abbreviations because they have no comma."""
    return lines_df.filter(~_has_comma())


def log_rejected_lines(lines_df: DataFrame) -> None:
    """Log warnings with the line numbers of all rejected lines."""
    rejected_df = rejected_lines(lines_df).select("line_no").orderBy("line_no")
    for rows in batched(rejected_df.toLocalIterator(), _LINE_NUMBERS_PER_WARNING):
        line_nos = [row.line_no for row in rows]
        log.warning(
            "ignoring %d abbreviation lines without a comma: %s",
            len(line_nos),
            line_nos,
        )


def _has_comma() -> Column:
    return F.contains("line", F.lit(","))


class WordList(Protocol):
    """Rewrites a column of word arrays in place, preserving order, duplicates and null arrays."""

    def replace(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace each word found in the list, in a single pass."""

    def discard(self, rows: DataFrame, column: str) -> DataFrame:
        """Remove each word found in the list."""


def build_word_list(
    entries_df: DataFrame, max_inline: int = MAX_INLINE_WORDS
) -> WordList:
    """Build an inline or joined word list, depending on size, from ``word, replacement`` rows."""
    collected = collect_if_small(entries_df, max_inline, MAX_INLINE_BYTES)
    if collected is None:
        return JoinedWordList(materialize_for_application(entries_df.distinct()))
    return InlineWordList(
        dict(zip(collected["word"].to_pylist(), collected["replacement"].to_pylist()))
    )


@dataclass(frozen=True)
class InlineWordList:
    """A word list inlined into the query plan as a hash set to avoid a shuffle."""

    replacements: dict[str, str]

    def replace(self, rows: DataFrame, column: str) -> DataFrame:
        # Map lookups are linear scans, so check set membership first.
        map_sql = f"from_json({_sql_string_literal(json.dumps(self.replacements))}, 'map<string,string>')"
        replace_sql = f"if({_sql_in('w', self.replacements)}, {map_sql}[w], w)"
        return rows.withColumn(
            column, F.expr(f"transform(`{column}`, w -> {replace_sql})")
        )

    def discard(self, rows: DataFrame, column: str) -> DataFrame:
        in_list_sql = _sql_in("w", self.replacements)
        return rows.withColumn(
            column, F.expr(f"filter(`{column}`, w -> NOT {in_list_sql})")
        )


def _sql_in(name: str, words: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate.

    SQL text reaches the JVM in one call, whereas ``Column.isin`` needs several per word.
    """
    literals = ", ".join(map(_sql_string_literal, sorted(words)))
    return f"({name} IN ({literals}))" if literals else "false"


def _sql_string_literal(value: str) -> str:
    """Build a SQL string literal that is safe for values with quotes, backslashes or ``${...}``."""
    return (
        f"'{value}'"
        if value.isalnum()
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


@dataclass(frozen=True)
class JoinedWordList:
    """A word list of any size, applied to batch or streaming input with a join."""

    entries: DataFrame

    def replace(self, rows: DataFrame, column: str) -> DataFrame:
        replaced = F.transform(
            "_found", lambda x: F.coalesce(x["replacement"], x["word"])
        )
        return self._rewrite(rows, column, replaced)

    def discard(self, rows: DataFrame, column: str) -> DataFrame:
        unmatched = F.filter("_found", lambda x: F.isnull(x["replacement"]))
        return self._rewrite(rows, column, unmatched["word"])

    def _rewrite(self, rows: DataFrame, column: str, words: Column) -> DataFrame:
        matched_df = with_matches(rows, F.col(column), self.entries, "_found")
        return matched_df.withColumn(column, F.when(F.isnotnull(column), words)).select(
            rows.columns
        )
