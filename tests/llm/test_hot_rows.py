"""Tests for shuffle joins on data skewed by heavily duplicated rows. All rows are synthetic."""

from collections import Counter

from postsieve.llm.simhash import drop_near_duplicates, find_near_duplicates
from postsieve.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import documents, generate_text

REPEATS = 400
ROWS = [
    (1, generate_text(1, 30)),
    *[(2, generate_text(1, 30))] * REPEATS,
    *[(None, generate_text(3, 30))] * REPEATS,
]


def test_near_dedup_groups_all_duplicates_and_keeps_one_row_per_group(shuffling):
    docs = documents(shuffling, ROWS, "uses", "rows")
    groups = (
        find_near_duplicates(docs).select("doc_id", "component_id", "uses").collect()
    )
    expected = {
        (1, 1, "mine"): 1,
        (2, 1, "mine"): REPEATS,
        (None, None, "mine"): REPEATS,
    }
    assert Counter(groups) == expected
    assert Counter(row.doc_id for row in drop_near_duplicates(docs).collect()) == {
        1: 1,
        None: 1,
    }


def test_span_removal_is_consistent_across_duplicate_rows(shuffling):
    result_df = remove_repeated_spans(documents(shuffling, ROWS, "uses", "start"))
    expected = {(1, 0, "mine"): 1, (2, 30, "mine"): REPEATS, (None, 0, "mine"): REPEATS}
    assert (
        Counter(result_df.select("doc_id", "n_removed", "uses").collect()) == expected
    )
