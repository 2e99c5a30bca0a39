"""Tests for collocation mining against a pure-Python reference that counts every phrase."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsieve.llm.collocations import (
    count_phrases,
    rolling_hashes,
    mine_collocations,
    score_phrases,
)
from postsieve.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS


def corpus() -> list[tuple]:
    """Generate small-vocabulary (lang, text) rows with fixed phrases, overlaps and mixed separators."""
    rng = random.Random(3)
    vocabulary = [
        "a",
        "B",
        "c",
        "é",
        "É",
        "😀",
        "￿",
        "new york",
        "a a a",
        "one two 3 four 5 six",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "\v", "?!", " "]

    def make_text() -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randint(1, 90))
        )

    rows = [(rng.choice(["en", "de", None, "und"]), make_text()) for _ in range(120)]
    return [
        *rows,
        *rows[:3],
        *(("xx", text) for _, text in EDGE_CASE_ROWS),
        ("tie", "x y. y z. " * 9),
    ]


def table(spark, rows):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("phrase", "count", "score", "block", "odd.name")
    }
    return (
        create_local_df(spark, rows, "lang string, text string")
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def reference_counts(rows, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for start in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[start : start + size])] += 1
    return {key: count for key, count in counts.items() if count >= min_count}, totals


def reference_ranking(rows, min_count, absorbed_percent, top):
    counts, totals = reference_counts(rows, min_count)
    ranked = []
    for lang, total in totals.items():
        lang_counts, scored = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang
        }, []
        for phrase, count in lang_counts.items():
            superphrase_counts = (
                lang_counts[p]
                for p in lang_counts.keys() - {phrase}
                if f" {phrase} " in f" {p} "
            )
            if (
                " " in phrase
                and 100 * max(superphrase_counts, default=0) < absorbed_percent * count
            ):
                split_points = (i for i, char in enumerate(phrase) if char == " ")
                split_counts = [
                    (lang_counts[phrase[:i]], lang_counts[phrase[i + 1 :]])
                    for i in split_points
                ]
                splits = [
                    (*pair, total, 1000 * count * total // math.prod(pair))
                    for pair in split_counts
                ]
                scored.append(
                    (phrase, count, *min(splits, key=lambda split: split[-1]))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("absorbed_percent, top", [(100, 2_000), (60, 7)])
def test_ranking_matches_reference(shuffling, absorbed_percent, top):
    collocations_df = mine_collocations(
        table(shuffling, corpus()), 4, 5, absorbed_percent, top
    )
    expected = reference_ranking(corpus(), 4, absorbed_percent, top)
    assert sorted(map(tuple, collocations_df.collect())) == expected
    assert [row[2] for row in expected if row[0] == "tie"] == ["x y", "y z"]


@pytest.mark.parametrize("bits", [1, 11])
def test_fingerprint_collisions_do_not_affect_counts(spark, bits):
    counts = count_phrases(table(spark, corpus()), 4, fingerprint_bits=bits).collect()
    assert {(row.lang, row.phrase): row["count"] for row in counts} == reference_counts(
        corpus(), 4
    )[0]


def test_counts_phrases_across_block_boundaries(spark):
    long_text = "alpha beta gamma. " * 300_000 + "no break " * 300_000
    counts = dict(
        count_phrases(table(spark, [("en", long_text)]))
        .select("phrase", "count")
        .collect()
    )
    assert counts["alpha beta gamma"] == counts["no break"] == 300_000
    assert counts["no break no break no"] == 299_998 and "gamma alpha" not in counts


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_tables_without_words_have_no_phrases(spark, rows):
    assert mine_collocations(table(spark, rows), min_count=1).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3**27
    left = 3**27 + 1
    right = 7**16
    total = 10**15 + 7
    rows = [
        ("en", "a b", count, total),
        ("en", "a", left, total),
        ("en", "b", right, total),
    ]
    phrases_df = create_local_df(
        spark, rows, "lang string, phrase string, count long, lang_words long"
    )
    (row,) = score_phrases(phrases_df).collect()
    assert row.score == 1000 * count * total // (left * right)


def test_rolling_hash_depends_on_words_and_order_but_not_offset():
    (bigram_hashes,) = rolling_hashes(np.array([5, 9, 5, 9, 9], np.uint64), [2])
    assert bigram_hashes[0] == bigram_hashes[2] and len(set(bigram_hashes)) == 3
