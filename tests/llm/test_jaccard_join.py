"""Tests for the Jaccard similarity join against a pure-Python all-pairs comparison."""

import random
from itertools import combinations

import pytest

from postsieve.llm import jaccard_join
from postsieve.llm.jaccard_join import (
    count_links,
    find_similar_groups,
    find_similar_pairs,
)
from postsieve.llm.segments import size_bands
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def edited(text: str, edits: int, rng: random.Random) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split()
    for _ in range(edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def generate_near_duplicates(width: int) -> list[tuple]:
    """Generate texts of varying length, each with variants above and below the similarity threshold."""
    rng, texts = random.Random(width), []
    for size in [*range(1, 14), 20, 27, 41, 60, 92, 140, 400]:
        variants = [generate_text(size, size)]
        for _ in range(14):
            edits = rng.randint(1, 1 + size // (4 * width))
            variants.append(edited(rng.choice(variants), edits, rng))
        texts += [
            *variants,
            " ".join(variants[0].split()[: 4 * size // 5 + 1]),
            variants[0].upper(),
        ]
    return list(enumerate(dict.fromkeys(rng.sample(texts, len(texts)))))


def reference_groups(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if right not in groups[left] and is_similar(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        (*row, len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def compute_groups(spark, rows: list[tuple], *settings: int) -> list[tuple]:
    docs = documents(spark, rows, "n_shingles", "component_id", "digest", "uses", "set")
    groups_df = find_similar_groups(docs, *settings)
    assert set(groups_df.columns) == set(docs.columns)
    return sort_rows(
        groups_df.select("doc_id", "text", "n_shingles", "component_id").collect()
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 80), (1, 50), (2, 100)])
def test_finds_all_similar_pairs(spark, width, percent):
    rows = generate_near_duplicates(width)
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    expected = [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if is_similar(left, right, percent)
    ]
    assert any(
        100 * intersection == percent * union for _, _, intersection, union in expected
    )
    pairs_df = find_similar_pairs(documents(spark, rows), width, percent)
    assert sort_rows(pairs_df.collect()) == sort_rows(expected)


def test_groups_match_reference_including_edge_cases(either_session):
    long_text = generate_text(7, 60_000)
    rows = [
        *generate_near_duplicates(5),
        *EDGE_CASE_ROWS,
        (950, long_text),
        (951, f"{long_text} more"),
        (None, "ONE"),
    ]
    assert compute_groups(either_session, rows) == reference_groups(rows)


def test_link_counts_match_all_pairs_comparison(either_session):
    rows = [*generate_near_duplicates(5), *EDGE_CASE_ROWS]
    hot_text = max((text for _, text in generate_near_duplicates(5)), key=len)
    rows += [(doc_id, hot_text) for doc_id in range(1_000, 1_000 + len(rows) // 2)]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    expected = []
    for (doc_id, text), shingle_set in zip(rows, shingle_sets):
        duplicate_ids = {
            other_id for other_id, other_text in rows if other_text == text
        } - {None}
        n_links = sum(
            is_similar(shingle_set, other, 80)
            for other in shingle_sets
            if other is not shingle_set
        )
        expected.append(
            (
                doc_id,
                text,
                min(duplicate_ids, default=None) if shingle_set else doc_id,
                n_links,
            )
        )
    counts_df = count_links(
        documents(either_session, rows, "class_id", "n_links", "others")
    )
    actual = counts_df.select("doc_id", "text", "class_id", "n_links").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_preserves_links_for_outliers_and_secondary_clusters(spark):
    rng = random.Random(0)
    original = " ".join(f"word{i}" for i in range(60))
    centres = [original, edited(original, 14, rng)]
    texts = [edited(rng.choice(centres), rng.randint(1, 16), rng) for _ in range(250)]
    texts += [edited(text, 6, rng) for text in texts[:100]]
    rows = list(enumerate(texts))
    expected = reference_groups(rows, 1)
    assert 3 < len({row[-1] for row in expected}) < 200
    assert compute_groups(spark, rows, 1) == expected


@pytest.mark.parametrize("edits, groups", [(1, 1), (4, 2_000)])
def test_dense_cluster_needs_linear_comparisons_above_and_below_threshold(
    spark, monkeypatch, edits, groups
):
    rng = random.Random(0)
    original = generate_text(1, 150).split()
    candidate_counts = []
    original_verified = jaccard_join.SegmentJoin.verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard_join.SegmentJoin, "verified", count_and_verify)
    edit_positions = (rng.sample(range(5, 145, 5), edits) for _ in range(2_000))
    rows = [
        (
            doc_id,
            " ".join(
                f"{doc_id}" if i in positions else word
                for i, word in enumerate(original)
            ),
        )
        for doc_id, positions in enumerate(edit_positions)
    ]
    assert len({row[-1] for row in compute_groups(spark, rows)}) == groups
    assert sum(candidate_counts) < (2 + edits) * len(rows)


def test_empty_input_returns_empty_result(spark):
    assert compute_groups(spark, []) == []
    assert count_links(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_bands_cover_all_sizes_with_enough_segments(percent):
    bands = size_bands(percent, 10_000)
    assert [band.least for band in bands] == [
        1,
        *(band.most + 1 for band in bands[:-1]),
    ]
    for band in bands:
        assert percent * (band.most + 1) >= 100 * band.least
        assert 2 * band.segments > 100 * band.most // percent - band.most
