"""Tests for recovering seeded themes and held-out abbreviations. All texts are synthetic."""

import random
from collections import Counter

import pytest

from postsieve import schemas
from postsieve.models.suggestions import suggest_abbreviations
from postsieve.models.themes import flagged_themes
from postsieve.operators import stored
from postsieve.plans import abuse_sql, scoring_sql
from postsieve.plans.dataset import Dataset
from tests import builders
from tests.builders import at, make_dataframe, stored_post
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def test_suggests_held_out_abbreviations(spark, tables):
    dataset = Dataset(spark, tables)
    expansions = dict(
        to_sorted_rows(dataset.abbreviations().select("token", "expansion"))
    )
    vocabulary = set(dataset.table("model_terms").toArrow()["term"].to_pylist())
    unexpanded_df = builders.cleaner(spark, [], []).clean(
        dataset.topic_fields("raw", "text")
    )
    empty_abbreviations_df = dataset.abbreviations().limit(0)
    suggestions_df = suggest_abbreviations(
        unexpanded_df, dataset.table("model_terms"), empty_abbreviations_df
    )
    eval_pairs = [
        row[:2]
        for row in to_sorted_rows(suggestions_df)
        if expansions.get(row[0]) in vocabulary
    ]
    assert len(eval_pairs) >= 50
    assert sum(expansions[token] == word for token, word in eval_pairs) >= 0.75 * len(
        eval_pairs
    )


@pytest.mark.parametrize("plan, dataset", [("suggest_abbreviations", "sample")])
def test_suggestions_map_new_tokens_to_known_words(result_of, tables, plan, dataset):
    def query_words(statement: str) -> set[str]:
        return {row[0] for row in to_sorted_rows(run_sql(tables, statement))}

    known_words = query_words(
        "SELECT term FROM model_terms UNION SELECT word FROM stop_words"
    )
    tokens, expansions = zip(
        *[row[:2] for row in to_sorted_rows(result_of(plan, dataset))]
    )
    assert len(set(tokens)) == len(tokens) and set(expansions) <= known_words
    assert set(tokens).isdisjoint(
        known_words | query_words(scoring_sql.LOAD_ABBREVIATIONS)
    )


def test_context_disambiguates_abbreviations(spark):
    texts = [f"lampu {word} nyala n{n}" for word in ("merah", "mrh") for n in range(6)]
    texts += [f"harga murah sekali m{n}" for n in range(12)] + ["hrg"] * 9 + ["", None]
    texts += [f"skl x{n}" for n in range(6)]
    vocabulary_df = make_dataframe(
        spark, "term string", zip("merah murah harga sekali lampu nyala".split())
    )
    abbreviations_df = make_dataframe(spark, "token string", [("skl",)])
    cleaned_df = make_dataframe(spark, "preprocessed_text string", zip(texts))
    suggestions_df = suggest_abbreviations(cleaned_df, vocabulary_df, abbreviations_df)
    assert [row[:3] for row in to_sorted_rows(suggestions_df)] == [("mrh", "merah", 6)]


def collect_flagged_themes(spark, rows, **options):
    return flagged_themes(
        stored.live(make_dataframe(spark, schemas.STORED_POST, rows)), **options
    ).collect()


def test_recovers_seeded_themes_and_counts_all_flagged_posts(spark):
    rng = random.Random(4)
    texts = [
        " ".join(["selalu", *(f"{topic}{n}" for n in rng.sample(range(8), 5))])
        for topic in ("bola", "kota", "ikan")
        for _ in range(60)
    ]
    texts += [texts[0]] * 500 + ["", "langka"]
    rows = [
        stored_post(preprocessed_text=text, created_at=at(days=n % 2))
        for n, text in enumerate(texts)
    ]
    rows += [stored_post(False, preprocessed_text="bola1"), stored_post()]
    theme_rows = collect_flagged_themes(spark, rows, themes=3, leading=8, max_share=0.5)

    post_counts = Counter()
    for row in theme_rows:
        post_counts[
            frozenset(word[:4] for word in (row.leading_words or "").split())
        ] += row.posts
    expected = {("bola",): 560, ("kota",): 60, ("ikan",): 60, (): 2}
    assert {tuple(topics): count for topics, count in post_counts.items()} == expected
    assert sum(row.share for row in theme_rows) == pytest.approx(2)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("plan", ["flagged_themes"])
def test_daily_theme_counts_sum_to_flagged_post_count(
    result_of, folders, plan, dataset
):
    daily_totals = (
        result_of(plan, dataset).group_by("day").aggregate([("posts", "sum")])
    )
    assert_same_rows(
        daily_totals, run_sql(folders[dataset], abuse_sql.FLAGGED_TEXTS_BY_DAY)
    )


def test_themes_do_not_depend_on_partitioning(spark, tables):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        *(
            flagged_themes(Dataset(session, tables).live_posts())
            for session in (spark, other_session)
        )
    )


def test_assigns_themes_when_vocabulary_exceeds_centroid_dimension(spark):
    rows = [stored_post(preprocessed_text=f"kata{n // 3} sekali{n}") for n in range(90)]
    theme_rows = collect_flagged_themes(spark, rows, themes=3, width=7)
    assert (
        None not in {row.theme for row in theme_rows}
        and sum(row.posts for row in theme_rows) == 90
    )


def test_theme_is_null_with_too_few_posts(spark):
    (row,) = collect_flagged_themes(spark, [stored_post(preprocessed_text="satu")])
    assert (row.theme, row.posts) == (None, 1)
