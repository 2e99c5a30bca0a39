"""Test matching statistics and substring deduplication against brute-force references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm.substring_dedup import remove_repeated_spans
from postsieve.llm.suffix_automaton import SuffixAutomaton
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

PASSAGE = generate_text(70, 60).split()
TEXTS = [
    f"{generate_text(1, 30)} {' '.join(PASSAGE[:35])} end",
    "start " + " ".join(PASSAGE[20:]),
    "\n".join(PASSAGE),
    f"nineteen {' '.join(PASSAGE[:19])} only, but twenty {' '.join(PASSAGE[5:25])} go",
    " ".join(PASSAGE).upper(),
    "again " * 21,
    "and again " * 400,
    f"{generate_text(2, 25)} between {generate_text(2, 25)}",
    generate_text(3, 3_000),
    generate_text(3, 3_000).replace(" ka ", " 😀 "),
    *[generate_text(4, 40)] * 150,
    None,
]


def assert_matches_reference(session, texts, window=20, **options):
    docs_df = documents(
        session, enumerate(texts), "n_words", "doc", "position", "text_hash"
    )
    results = (
        remove_repeated_spans(docs_df, window, **options).orderBy("doc_id").collect()
    )
    expected = plain.remove_duplicate_windows(texts, window)
    assert [plain.words(row.kept_text) for row in results] == expected
    assert [row.n_words - row.n_removed for row in results] == list(map(len, expected))


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=15),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None)
def test_matching_statistics_count_only_earlier_occurrences(passages):
    automaton = SuffixAutomaton((100 * i, words) for i, words in enumerate(passages))
    *others, last = (b"".join(words) for words in passages)
    prefixes = [b" ".join([*others, last[:position]]) for position in range(len(last))]
    expected = [
        max(n for n in range(end + 1) if last[end - n : end] in prefix)
        for end, prefix in enumerate(prefixes, 1)
    ]
    assert automaton.matching_statistics(passages[-1], 100 * len(others)) == expected


def test_broadcast_automata_remove_exactly_the_repeated_windows(spark):
    assert_matches_reference(spark, TEXTS)


def test_small_shards_without_broadcast_match_reference(shuffling):
    assert_matches_reference(shuffling, TEXTS, shard_words=40, broadcast_bytes=0)


@pytest.mark.parametrize("window", [3, 12])
def test_handles_overlapping_repeats_in_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_reference(
        spark, texts, window, shard_words=100, broadcast_bytes=10_000
    )


def test_spans_use_code_point_offsets_and_preserve_surrounding_whitespace(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "é😀  a\tb c\n d")])
    _, second_row = remove_repeated_spans(docs_df, window=3).orderBy("doc_id").collect()
    assert (second_row.removal_spans, second_row.kept_text) == ([(4, 9)], "é😀  \n d")


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [*EDGE_CASE_ROWS, (999, "a row without an id")]
    result_df = remove_repeated_spans(documents(spark, rows), window=3).select(
        "doc_id", "kept_text"
    )
    expected = [
        (doc_id, "" if text and doc_id is None else text) for doc_id, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
