"""Tests for text cleaning and word lists. All texts are synthetic."""

import logging
import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import text
from postsieve.operators import wordlists
from postsieve.operators.cleaning import with_markup
from tests import builders
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows

CLEANING_CASES = {
    "Jl. Merdeka RAME bgt!!": "jalan merdeka rame banget",
    "RT @info_kota: macet #pagi https://t.example/x1": "rt macet",
    "yg ke2 dan di sini": "kedua sini",
    "otw di": "di jalan",
    "xhttp://a.b c http": "x c http",
    "#a,b c # d": "c d",
    "budi@mail.example": "budi example",
    "café naïve": "caf na ve",
    "#tag\u00a0satu #tag\u001cdua #tag\u200btiga": "satu dua",
    "@http://x.y z": "z",
    "@anihttp://x.y z": "z",
    "macet_total 24/7 macet": "macet total 24 7 macet",
    "İstanbul \u212aota": "i stanbul kota",
    "!!! 😡": "",
    "": "",
    None: None,
}


def texts(spark, values):
    return make_dataframe(spark, "text string", zip(values))


@pytest.mark.parametrize(
    "max_inline, kind", [(100, wordlists.InlineWordList), (1, wordlists.JoinedWordList)]
)
def test_inline_and_joined_word_lists_produce_same_output(spark, max_inline, kind):
    cleaner = builders.cleaner(
        spark, stop_words=builders.STOP_WORDS * 2, max_inline=max_inline
    )
    assert isinstance(cleaner.abbreviations, kind) and isinstance(
        cleaner.stop_words, kind
    )
    assert_same_rows(
        cleaner.clean(texts(spark, list(CLEANING_CASES) * 2)),
        list(CLEANING_CASES.items()) * 2,
    )


def test_cleans_long_text_without_truncation(spark):
    long_text = "yg kata #x " * 50_000 + "@" + "a" * 100_000 + " jl"
    (cleaned_row,) = builders.cleaner(spark).clean(texts(spark, [long_text])).collect()
    assert cleaned_row.preprocessed_text == "kata " * 50_000 + "jalan"


def test_strips_retweet_marker_when_enabled(spark):
    cleaner = builders.cleaner(spark, strip_retweet_marker=True)
    expected = {"RT halo": "halo", "START\u00a0now": "sta now", "rt Rt RT": "rt rt rt"}
    assert_same_rows(cleaner.clean(texts(spark, expected)), list(expected.items()))


def test_empty_word_lists_leave_tokens_unchanged(spark):
    cleaned_df = builders.cleaner(spark, [], []).clean(texts(spark, ["Jl yg"]))
    assert_same_rows(cleaned_df, [("Jl yg", "jl yg")])


def test_word_list_entries_cannot_inject_sql(spark):
    unsafe_words = ["it's", "back\\", "${spark.app.name}", '") OR true --']
    cleaner = builders.cleaner(
        spark, [f"w{n},{word}" for n, word in enumerate(unsafe_words)], unsafe_words[:2]
    )
    (cleaned_row,) = cleaner.clean(texts(spark, ["w0 w1 w2 w3"])).collect()
    assert cleaned_row.preprocessed_text == " ".join(unsafe_words[2:])


def test_tokenizer_whitespace_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x3100)]
    whitespace_df = texts(spark, characters).filter(F.size(text.tokenize("text")) == 0)
    assert_same_rows(whitespace_df, [(char,) for char in characters if char.isspace()])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("aZ9 _")), min_size=20
    )
)
def test_fused_tokenizer_matches_strip_then_tokenize(spark, values):
    lowercased = F.lower("text")
    expected_tokens = text.tokenize(text.strip_non_alphanumeric(lowercased))
    assert (
        texts(spark, values)
        .filter(text.tokens(lowercased) != expected_tokens)
        .isEmpty()
    )


def test_markup_extraction_is_consistent_with_cleaning(spark):
    df = texts(spark, ["#A! http://x/#b #c@d @E,@e", None])
    hashtags_df = with_markup(df, "tags", "text", text.HASHTAG)
    markup_df = with_markup(hashtags_df, "names", "text", text.MENTION)
    assert to_sorted_rows(markup_df.drop("text")) == [
        (["#a!", "#c@d"], ["@e", "@e"]),
        ([], []),
    ]


def test_parses_abbreviations_and_logs_rejected_lines(spark, caplog):
    lines = ["a,old", "", " a\u00a0,\tnew one\r,extra", "b;c", '"q,r"', ",", "B,"]
    lines_df = make_dataframe(spark, schemas.ABBREVIATION_LINE, enumerate(lines, 1))
    expected = [("a", "new one", 3), ('"q', 'r"', 5), ("", "", 6), ("B", "", 7)]
    assert_same_rows(wordlists.parse_abbreviations(lines_df), expected)
    with caplog.at_level(logging.WARNING):
        wordlists.log_rejected_lines(lines_df)
    assert "2 abbreviation lines without a comma: [2, 4]" in caplog.text


def test_logs_every_rejected_line_number(spark, caplog):
    with caplog.at_level(logging.WARNING):
        wordlists.log_rejected_lines(
            make_dataframe(spark, schemas.ABBREVIATION_LINE, enumerate("x" * 125))
        )
    warnings = [
        entry for entry in caplog.records if entry.thread == threading.get_ident()
    ]
    assert [line_no for entry in warnings for line_no in entry.args[1]] == list(
        range(125)
    )
