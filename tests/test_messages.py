"""Tests for JSON handling, timestamp formats and message codecs. All payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents, times
from postsieve.operators import codecs, posts, records
from tests.builders import START, make_dataframe, naive_timestamp, record
from tests.comparing import assert_same_rows, to_sorted_rows

PRINTABLE = st.text(
    st.characters(codec="utf-8", min_codepoint=32) | st.sampled_from("😡ｚ\ud7ff")
)
JSON_OBJECTS = st.dictionaries(
    PRINTABLE,
    st.recursive(
        st.none() | st.booleans() | st.integers(-(10**30), 10**30) | PRINTABLE,
        lambda children: st.lists(children) | st.dictionaries(PRINTABLE, children),
        max_leaves=6,
    ),
    max_size=5,
)


def make_posts_df(spark, *payloads):
    rows = [
        record(*offset_and_payload, "result")
        for offset_and_payload in enumerate(payloads)
    ]
    return records.usable(
        records.validate_records(make_dataframe(spark, schemas.TOPIC_RECORD, rows))
    )


def test_invalid_records_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b"\xff": "bad_utf8",
        b"oops": "bad_json",
        b"{'text': 'a'}": "bad_json",
        b'{"text": "a", "n": NaN}': "bad_json",
        b'{"text": "a", "g": {"x": 1, "x": 1}}': "bad_json",
        b'{"text": "a"} {"text": "b"}': "bad_json",
        b'{"text": "a"}, 0] trailing': "bad_json",
        b'\xef\xbb\xbf{"text": "a"}': "bad_json",
        b"[1]": "not_object",
        b"null": "not_object",
        b'"{}"': "not_object",
        b'{"text": null, "extras": 1}': "no_text",
        b'{"text": 5}': "no_text",
        b'{"text": true}': "no_text",
        b'{"text": ["a"]}': "no_text",
        b'{"text": "", "extras": "{}"}': "bad_extras",
        b'{"text": "", "extras": null}': None,
    }
    rows = [record(*pair) for pair in enumerate(expected_reasons)] + [
        record(99, b"", transport_error="x")
    ]
    validated_df = records.validate_records(
        make_dataframe(spark, schemas.TOPIC_RECORD, rows)
    )
    assert_same_rows(
        validated_df.select("value", "reason"),
        [*expected_reasons.items(), (b"", "transport")],
    )
    assert records.usable(validated_df).count() + records.dead_letters(
        validated_df
    ).count() == len(rows)


def nested(depth: int, inner_json: str = "1") -> str:
    return '{"a":' * depth + inner_json + "}" * depth


@pytest.mark.parametrize("depth", [197, 198, 199, 200, 400, 900, 997])
def test_deeply_nested_values_are_stored_as_canonical_json(spark, depth):
    inner_json = r'{"😡": [1e400, "]}\"\\"], "ｚ" : "é"}'
    posts_df = make_posts_df(spark, nested(depth, inner_json).encode())
    row = posts.to_table_rows(posts_df.repartition(2)).first()
    assert row.extras == nested(depth, r'{"ｚ":"é","😡":[1e400,"]}\"\\"]}')


def test_pathological_payloads_are_dead_lettered_without_failing_task(spark):
    deep_json = nested(900)
    payloads = [
        nested(900, '{"x": 1, "x": 2}'),
        deep_json[:-1],
        deep_json + "]",
        deep_json + '"',
        nested(100_000),
    ]
    payloads += [
        r'{"\ud800": 1, "\ud801": 2}',
        nested(1, "0" + "1" * 50),
        nested(1, "1e400x"),
    ]
    assert make_posts_df(spark, *map(str.encode, payloads)).repartition(2).isEmpty()


def test_very_long_keys_and_strings_round_trip(spark):
    key, text = 'k"😡' * 30_000, "t" * 21_000_000
    extra_fields = {
        key: {f"{key}ｚ": text, "😡": [{key: 1}], "ｚ": 2},
        "a": None,
        "z": key,
    }
    deep_json = nested(900, f'{{"{"k" * 60_000}":1}}')
    posts_df = make_posts_df(spark, {"text": text, **extra_fields}, deep_json.encode())
    wide_row, deep_row = (
        posts.to_table_rows(posts_df).orderBy(F.isnull("text")).collect()
    )
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert (
        wide_row.text == text,
        wide_row.extras == json.dumps(extra_fields, **json_options),
    ) == (True, True)
    assert deep_row.extras == deep_json
    keys_df = posts_df.select(F.explode(documents.members("message")["key"]))
    assert_same_rows(keys_df, list(zip(["a", "text", *extra_fields])))


def test_long_payloads_are_validated_as_strictly_as_short_ones(spark):
    key = "k" * 60_000
    expected_reasons = {
        f'{{"text":"","{key}":1,"{key}2":1}}': None,
        f'{{"text":"","{key}":1,"\\u006b{key[1:]}":1}}': "bad_json",
        f'{{"text":"","{key}\\x":1}}': "bad_json",
        f'{{"text":"","{key}': "bad_json",
        f'["{key}":1]': "bad_json",
        f'"{key}"': "not_object",
    }
    rows = [
        record(offset, payload.encode())
        for offset, payload in enumerate(expected_reasons)
    ]
    validated_df = records.validate_records(
        make_dataframe(spark, schemas.TOPIC_RECORD, rows)
    )
    assert_same_rows(
        validated_df.select("msg_offset", "reason"),
        list(enumerate(expected_reasons.values())),
    )


def test_numbers_exceeding_double_limits_preserve_digits_and_type(spark):
    numbers = [
        "1e400",
        "-1E-400",
        "9" * 41,
        f"0.{1:041d}",
        "1.234567890123456789e5",
        "7" * 2_000,
    ]
    payloads = [
        f'{{"link": {number}, "n": [" {number}, {number}", {number}]}}'
        for number in numbers
    ]
    posts_df = make_posts_df(spark, *map(str.encode, payloads))
    expected = [
        (None, f'{{"n":[" {number}, {number}",{number}]}}') for number in numbers
    ]
    assert_same_rows(posts.to_table_rows(posts_df).select("link", "extras"), expected)
    types_df = posts_df.select(documents.json_type(documents.member("message", "link")))
    assert set(to_sorted_rows(types_df)) == {("number",)}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_OBJECTS, min_size=3, max_size=6))
def test_canonical_text_is_sorted_compact_json(spark, objects):
    json_df = make_dataframe(
        spark, "json string", [(json.dumps(obj),) for obj in objects]
    )
    canonical_df = json_df.select(
        documents.canonical_text(documents.fields(documents.parse("json")))
    )
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert_same_rows(
        canonical_df, [(json.dumps(obj, **json_options),) for obj in objects]
    )


@pytest.mark.parametrize(
    "message, extras",
    [
        ({"extras": {}, "is_hate_speech": True}, {"is_hate_speech": True}),
        ({"extras": None, "text": "a", "injected_to_db_at": "x"}, {}),
        ({"extras": {"attempt": "a"}, "attempt": None}, {"attempt": None}),
        (
            {"extras": {"geo": {"x": 1}, "text": 1}, "geo": {"y": 2}},
            {"geo": {"y": 2}, "text": 1},
        ),
    ],
)
def test_keys_not_in_schema_are_merged_into_extras(spark, message, extras):
    assert (
        json.loads(posts.to_table_rows(make_posts_df(spark, message)).first().extras)
        == extras
    )


def test_extended_schema_promotes_prediction_from_extras_to_column(spark):
    schema = schemas.struct(schemas.STORED_POST, is_hate_speech=schemas.BOOLEAN)
    posts_df = make_posts_df(spark, {"is_hate_speech": True, "likes": 1})
    table_df = posts.to_table_rows(posts_df, schema, clock=F.lit(START))
    actual_df = table_df.select("is_hate_speech", "extras", "injected_to_db_at")
    assert_same_rows(actual_df, [(True, '{"likes":1}', naive_timestamp())])


def test_stage_output_columns_are_merged_into_message(spark):
    original = {
        "text": "old",
        "author": 7,
        "geo": {"x": None},
        "key": [1.5],
        "extras": None,
    }
    added_columns = {
        "text": F.lit("new"),
        "empty": F.lit(None).cast("string"),
        "nested": F.struct(F.array(F.lit(1)).alias("ones")),
    }
    tagged_df = posts.tag_run(
        make_posts_df(spark, original).withColumns(added_columns), None
    )
    encoded_row = records.encode(
        posts.with_stage_timestamps(tagged_df, "next", clock=F.lit(START))
    ).first()
    assert json.loads(encoded_row.value) == {
        **original,
        "text": "new",
        "empty": None,
        "nested": {"ones": [1]},
        "extras": {"attempt": None},
        "injected_to_next_at": "2024-03-09 22:00:00.000000",
    }
    assert encoded_row.key is None and encoded_row.headers["source_msg_offset"] == "0"


@pytest.mark.parametrize(
    "codec", [codecs.JSON, codecs.csv(["a", "b"])], ids=["json", "csv"]
)
def test_codec_round_trip(spark, codec):
    values = [
        None,
        "",
        "null",
        '"',
        '""',
        ",",
        '","',
        "\\",
        " a\r\n",
        "é😡\x00",
        'x"' * 100_000,
    ]
    rows = [(left, right) for left in values for right in values[:-1]]
    encoded_df = records.encode(
        make_dataframe(spark, "a string, b string", rows), codec
    )
    decoded_df = records.with_message(encoded_df, codec)
    assert_same_rows(
        decoded_df.select(documents.string_columns("message", "a", "b")), rows
    )


def test_malformed_csv_record_decodes_to_null(spark):
    malformed = [b'"a"', b'"a","b","c"', b'a,"b"', b'"a","b', b"\xff,"]
    malformed_df = make_dataframe(spark, "value binary", zip(malformed))
    assert records.with_message(malformed_df, codecs.csv(["a", "b"])).dropna().isEmpty()


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1_000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
        datetime(9999, 12, 31, 23, 59, 59, 999_999, UTC),
    ],
)
def test_timestamps_are_formatted_in_utc(spark, moment):
    columns = [
        formatter("at")
        for formatter in (times.format_seconds, times.format_micros, times.format_iso)
    ]
    formatted_df = make_dataframe(spark, "at timestamp", [(moment,)]).select(
        *columns, times.day("at")
    )
    patterns = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%SZ"]
    assert to_sorted_rows(formatted_df) == [
        (*map(moment.strftime, patterns), moment.date())
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59.000001", "0001-01-01 00:00:00"]
    invalid = [
        *[None, "", "2024-03-10", "2024-3-10 02:30:00", " 2024-03-10 02:30:00"],
        *["2024-03-10 02:30:00\n", "2024-03-10 02:30:00.123", "2023-02-29 00:00:00"],
        *["2024-03-10 24:00:00", "2024-03-10 23:59:60", "0000-01-01 00:00:00"],
    ]
    parsed_df = make_dataframe(spark, "text string", zip(valid + invalid)).select(
        "text", times.parse("text")
    )
    expected = [(text, datetime.fromisoformat(text)) for text in valid]
    assert_same_rows(parsed_df, expected + [(text, None) for text in invalid])
