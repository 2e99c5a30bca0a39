"""Tests for the FM-index and benchmark search against a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import decontamination
from postsieve.llm.decontamination import find_contamination
from postsieve.llm.fm_index import FMIndex, suffix_array
from postsieve.operators.frames import create_local_df
from postsieve.scratch import stashed
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(50, 30)
ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "Über, den   FLUSS!"),
    (None, "another text"),
    (11, None),
    (12, "?!"),
    (13, generate_text(51, 13)),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 20)} {QUESTION.upper().replace(' ', ', ')} {generate_text(2, 20)}",
    ),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:25])),
    (4, "😀 Über den Fluss über den Fluss Über_den_fluss"),
    (5, f"{generate_text(3, 40_000)} {generate_text(51, 13)}"),
    *EDGE_CASE_ROWS,
]
symbols = st.lists(st.integers(1, 3), max_size=150)


@given(symbols)
@settings(deadline=None)
def test_suffixes_are_sorted(values):
    text = [*values, *values, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected


@given(symbols, st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 9))
@settings(deadline=None)
def test_index_locates_every_occurrence(values, phrase, sample_rate):
    text = [*values, 1, 2, 3]
    index = FMIndex(np.array(text), sample_rate)
    [first], [count] = index.search(
        np.array([2, *phrase]), np.array([1]), np.array([len(phrase)])
    )
    expected = [
        i
        for i, window in enumerate(plain.windows(text, len(phrase)))
        if list(window) == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 300, "block_bytes": 250},
        {"block_bytes": 1, "blocks_per_pass": 2},
    ],
)
def test_hits_match_reference_without_checkpointing_text(
    either_session, monkeypatch, sizes
):
    spark, checkpointed_dfs = either_session, []
    monkeypatch.setattr(
        decontamination,
        "stashed",
        lambda df: checkpointed_dfs.append(df) or stashed(df),
    )
    docs = documents(spark, ROWS, "item_ids", "n_hit", "item_id", "digest")
    result_df = find_contamination(
        docs, create_local_df(spark, ITEMS, BENCHMARK_SCHEMA), **sizes
    )
    assert bool(checkpointed_dfs) == ("blocks_per_pass" in sizes)
    assert not any(
        dtype == "string" for df in checkpointed_dfs for _, dtype in df.dtypes
    )
    expected = [(doc_id, *plain.benchmark_hits(text, ITEMS)) for doc_id, text in ROWS]
    actual = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_merges_and_removes_spans_by_code_point_offset(spark):
    docs = documents(spark, [(1, "é😀 A b, c d. e! a B"), (2, None)])
    benchmark_df = create_local_df(spark, [(1, "a b"), (2, "b c d")], BENCHMARK_SCHEMA)
    hit_row, null_row = (
        find_contamination(docs, benchmark_df).orderBy("doc_id").collect()
    )
    assert (hit_row.removal_spans, hit_row.clean_text) == (
        [(3, 11), (16, 19)],
        "é😀 . e! ",
    )
    assert (null_row.removal_spans, null_row.clean_text, null_row.contaminated) == (
        [],
        None,
        False,
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(
        spark,
        [(n_words, f"leak {generate_text(1, n_words - 1)}") for n_words in (20, 21)],
    )
    result_df = find_contamination(
        docs, create_local_df(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert dict(result_df.select("doc_id", "contaminated").collect()) == {
        20: True,
        21: False,
    }


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df, empty_df = (
        create_local_df(spark, rows, BENCHMARK_SCHEMA) for rows in (ITEMS, [])
    )
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    actual = find_contamination(documents(spark, ROWS), empty_df).collect()
    assert {row.n_hit for row in actual} == {0}
