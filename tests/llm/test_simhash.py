"""Test SimHash fingerprints, pivot filtering and grouping against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from postsieve.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def make_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts by successive one-word edits, so groups form chains rather than cliques."""
    words = generate_text(seed, 300).split()
    texts = []
    for edit in range(count):
        words[edit * 37 % len(words)] = f"Edit{edit}"
        texts.append(" ".join(words))
    return texts


ROWS = [
    *enumerate(
        make_near_duplicate_chain(1, 40)[::-1]
        + make_near_duplicate_chain(2, 10)
        + [generate_text(3, 20_000)]
    ),
    *((doc_id, "A common TEXT") for doc_id in range(100, 200)),
    (99, "a  common\ntext"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def plain_groups() -> list[tuple]:
    """Return each row's ID, fingerprint, group ID and the index of its group's first row."""
    fingerprints = [plain.fingerprint(text) for _, text in ROWS]
    roots = plain.components(fingerprints)
    ids_by_root = {}
    for (doc_id, _), root in zip(ROWS, roots):
        ids_by_root.setdefault(root, []).extend([] if doc_id is None else [doc_id])
    min_ids = {root: min(ids, default=None) for root, ids in ids_by_root.items()}
    return [
        (row[0], fingerprint, min_ids[root], root)
        for row, fingerprint, root in zip(ROWS, fingerprints, roots)
    ]


@pytest.fixture(scope="module")
def expected(plain_groups) -> list[tuple]:
    return [row[:3] for row in plain_groups]


def groups(docs_df, **options) -> list[tuple]:
    results = find_near_duplicates(docs_df, **options).collect()
    return sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    )


def test_groups_match_all_pairs_reference(spark, expected):
    assert groups(
        documents(spark, ROWS, "fingerprint", "doc_order", "uses")
    ) == sort_rows(expected)


def test_splitting_oversized_cells_preserves_groups(shuffling, expected):
    assert groups(documents(shuffling, ROWS), cell_size=8) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(either_session, plain_groups):
    docs_df = documents(either_session, ROWS, "component_id", "rows")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    min_ids = {root: (min_id,) for *_, min_id, root in plain_groups}
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        min_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert groups(documents(spark, [])) == []


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_filter_keeps_all_pairs_within_max_distance(max_distance):
    rng = np.random.default_rng(max_distance)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (300, 3), np.uint64) // 5 * 5, axis=1
    )
    fingerprints = rng.integers(0, 2**64, 4, np.uint64).repeat(75) ^ flip_masks
    cell_ids = rng.integers(0, 2, len(fingerprints))
    batches = find_close_pairs(fingerprints, cell_ids, max_distance)
    actual = [sorted(pair) for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(range(len(fingerprints)), 2)
        if cell_ids[a] == cell_ids[b]
        and int(fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
