"""JSON documents as variant columns, so that unknown keys keep their types and nulls.

A missing key is SQL null and a JSON null is a variant null. Objects are edited as a *field map*:
their top-level entries as a ``map<string, variant>``.

Variants round very long or large numbers, and deeply nested variants overflow Spark's stack.
``parse`` therefore *escapes* such a value by storing its JSON text in an array between two escape
markers. The parser rejects very long keys, so such a member is escaped as two adjacent members with
shorter keys, one holding the key and one the value. ``restore_escaped_values`` reverses the
escaping and must be applied to all JSON serialized from a variant.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark JSON parser option that removes the string length limit.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}
_FIELD_MAP_TYPE = "map<string,variant>"

# The marker never leaves this process, so it cannot appear in an input message.
_ESCAPE_MARKER = uuid.uuid4().hex
_CARRIED_START = f'["{_ESCAPE_MARKER}",'
_CARRIED_END = f',"{_ESCAPE_MARKER}"]'
_SAFE_DEPTH = 200
_MAX_PARSER_DEPTH = 1_000
# The parser accepts keys of up to 50,000 UTF-16 code units, and a character may need two.
_SAFE_KEY_LENGTH = 24_000
_KEY_END = f"{_ESCAPE_MARKER}k"
_VALUE_END = f"{_ESCAPE_MARKER}v"
# Posts have no built-in numeric fields, and any number a variant cannot hold has over three digits.
_FAST_PATH_JSON_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "maxNumLen": "3",
    "maxNestingDepth": str(_SAFE_DEPTH),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = rf'(?="(?:[^"\\]|\\.){{{_SAFE_KEY_LENGTH}}}+){_STRING_PATTERN}\s*+:'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# A variant stores up to 38 digits exactly, and stores a number with an exponent as a double.
_UNSUPPORTED_NUMBER_PATTERN = r"-?(?:[\d.]{39}|[\d.]{17,}+[eE]|[\d.]++[eE][-+]?\d{3})"


def parse(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one standard JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first of two array elements and accepted only if the second is the sentinel marker.

    Scanning for values that need escaping costs more than parsing. A fast path therefore parses
    with limits that reject all such values, and only the rejected texts are scanned.
    """

    def parse_with_sentinel(json_text: Column) -> Column:
        prefix = F.lit("[")
        suffix = F.lit(f',"{_ESCAPE_MARKER}"]')
        fast_path = _value(prefix, json_text, suffix, options=_FAST_PATH_JSON_OPTIONS)
        slow_path = _value(
            prefix,
            _evaluate_once(_escape_long_keys(json_text), _escape_unsupported_values),
            suffix,
        )
        return F.coalesce(
            F.when(F.octet_length(json_text) <= _SAFE_KEY_LENGTH, fast_path), slow_path
        )

    def unwrap_if_valid(values: Column) -> Column:
        sentinel = F.try_variant_get(F.get(values, 1), "$", "string")
        return F.when(sentinel == _ESCAPE_MARKER, F.get(values, 0))

    return _evaluate_once(
        _evaluate_once(text, parse_with_sentinel).try_cast("array<variant>"),
        unwrap_if_valid,
    )


def restore_escaped_values(json_text: Column) -> Column:
    """Restore all escaped keys and values in JSON that was serialized from variants."""

    def unescape_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, segment).otherwise(_value(segment).cast("string"))

    def restore(text: Column) -> Column:
        escaped_key_pattern = rf'(?<=[{{,]){_STRING_PATTERN}(?<={_KEY_END}"):({_STRING_PATTERN}),{_STRING_PATTERN}:'
        keys_restored = F.regexp_replace(text, escaped_key_pattern, "$1:")
        segments = F.split(keys_restored, rf"\Q{_CARRIED_START}\E|\Q{_CARRIED_END}\E")
        restored = F.array_join(F.transform(segments, unescape_segment), "")
        return F.when(text.contains(_ESCAPE_MARKER), restored).otherwise(text)

    return _evaluate_once(json_text, restore)


def replace_unquoted_values(
    text: Column | str, pattern: str, replacement: str
) -> Column:
    """Replace whole values outside string literals; ``$2`` refers to the matched value."""
    skip_pattern = rf'(?:{_STRING_PATTERN}|(?!{pattern})[-+.\w]++|[^-+.\w"]++)*+'
    return F.regexp_replace(text, rf"\G({skip_pattern})({pattern})", f"$1{replacement}")


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if conditional branches use it."""
    return F.get(F.transform(F.array(value), func), 0)


def _value(*text: Column, options: Mapping[str, str] = _STRICT_JSON_OPTIONS) -> Column:
    """Parse the concatenated text like ``try_parse_json``, but with no string length limit."""
    # Parser options only apply to values nested in an array or object.
    wrapped = F.concat(F.lit("["), *text, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<variant>", options), 0)


def _escape_long_keys(text: Column) -> Column:
    """Escape long JSON keys, keeping their prefixes to preserve sort order."""

    def to_json_string(*parts: Column) -> Column:
        return F.to_json(F.concat(*parts).cast("variant"))

    def escape_key(key: Column) -> Column:
        prefix_parts = (F.left(key, F.lit(_SAFE_KEY_LENGTH)), F.sha2(key, 256))
        key_field, value_field = (
            to_json_string(*prefix_parts, F.lit(suffix))
            for suffix in (_KEY_END, _VALUE_END)
        )
        escaped = F.format_string(
            "%s:%s,%s:", key_field, to_json_string(key), value_field
        )
        return F.when(F.length(key) > _SAFE_KEY_LENGTH, escaped)

    def escape_segment(segment: Column) -> Column:
        key = _value(F.left(segment, F.length(segment) - 1)).cast("string")
        return F.coalesce(
            F.when(
                segment.rlike(rf"\A{_LONG_KEY_PATTERN}"),
                _evaluate_once(key, escape_key),
            ),
            segment,
        )

    segment_pattern = rf'(?s)(?:(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN}|[^"]++)++|{_LONG_KEY_PATTERN}|.+'
    segments = F.regexp_extract_all(text, F.lit(segment_pattern), 0)
    rewritten = F.array_join(F.transform(segments, escape_segment), "")
    return F.when(F.octet_length(text) > _SAFE_KEY_LENGTH, rewritten).otherwise(text)


def _escape_unsupported_values(text: Column) -> Column:
    """Escape JSON values that a variant cannot represent. Most inputs are unchanged."""
    unsupported_pattern = f"(?={_UNSUPPORTED_NUMBER_PATTERN}){_NUMBER_PATTERN}"
    escaped = replace_unquoted_values(
        text, unsupported_pattern, f'{_CARRIED_START}"$2"{_CARRIED_END}'
    )
    with_safe_numbers = F.when(
        text.rlike(rf"[:,\[]\s*+{_UNSUPPORTED_NUMBER_PATTERN}"), escaped
    ).otherwise(text)
    return F.when(_exceeds_safe_depth(text), _escape_deep_values(escaped)).otherwise(
        with_safe_numbers
    )


def _exceeds_safe_depth(text: Column) -> Column:
    """Check whether the text parses, but fails once padded so that only the safe depth remains."""

    def is_parseable(padding: int) -> Column:
        padded = F.concat(F.lit("[" * padding), text, F.lit("]" * padding))
        return F.isnotnull(F.json_array_length(padded))

    size = F.octet_length(text)
    open_bracket_count = size - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    may_be_too_deep = (size > 2 * _SAFE_DEPTH) & (open_bracket_count > _SAFE_DEPTH)
    return (
        may_be_too_deep
        & ~is_parseable(_MAX_PARSER_DEPTH - _SAFE_DEPTH)
        & is_parseable(1)
    )


def _escape_deep_values(text: Column) -> Column:
    """Escape the values at every multiple of the safe depth, innermost first, in a single pass.

    ``layers`` is a stack with the accumulated text of each such unclosed value, innermost first.
    """

    def consume_segment(acc: Column, segment: Column) -> Column:
        depth, layers = acc["depth"], acc["layers"]
        delta = (
            F.when(segment.isin("[", "{"), 1)
            .when(segment.isin("]", "}"), -1)
            .otherwise(0)
        )
        innermost = F.concat(F.get(layers, 0), segment)
        outer = F.slice(layers, 2, _MAX_PARSER_DEPTH)
        serialized = restore_escaped_values(
            _sort_keys_by_code_point(F.to_json(_value(innermost)))
        )
        escaped = F.regexp_replace(serialized, r'["\\]', r"\\$0")
        wrapped = F.concat(
            F.lit(f'{_CARRIED_START}"'), escaped, F.lit(f'"{_CARRIED_END}')
        )
        parent = F.concat(F.get(outer, 0), wrapped)
        ancestors = F.slice(outer, 2, _MAX_PARSER_DEPTH)
        is_boundary = F.greatest(depth, depth + delta) % _SAFE_DEPTH == 0
        layers = (
            F.when(is_boundary & (delta > 0), F.array_prepend(layers, segment))
            .when(is_boundary & (delta < 0), F.array_prepend(ancestors, parent))
            .otherwise(F.array_prepend(outer, innermost))
        )
        return F.struct((depth + delta).alias("depth"), layers.alias("layers"))

    segments = F.regexp_extract_all(
        text, F.lit(rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'), 0
    )
    initial_state = F.expr(
        "named_struct('depth', 0, 'layers', CAST(array('') AS array<string>))"
    )
    return F.aggregate(
        segments,
        initial_state,
        consume_segment,
        lambda acc: F.when(acc["depth"] == 0, acc["layers"][0]),
    )


def eager_when(condition: Column, value: Column) -> Column:
    """Evaluate ``when(condition, value)`` eagerly, for arguments sharing a costly subexpression.

    Spark's subexpression elimination only applies outside conditional branches.
    """
    return F.get(F.array(value), F.when(condition, 0))


def member(document: Column | str, key: str) -> Column:
    """Return the value of a top-level key, or null for a missing key or a non-object document."""
    return F.try_variant_get(document, _path(key), "variant")


def string(document: Column | str, key: str) -> Column:
    """Return the JSON string at a top-level key. Other types yield null and are not coerced."""
    # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
    return F.try_variant_get(document, _path(key), "binary").cast("string")


def string_columns(document: Column | str, *keys: str) -> list[Column]:
    """Extract each key with ``string``, aliasing each column to its key."""
    return [string(document, key).alias(key) for key in keys]


def object_text(document: Column | str, key: str) -> Column:
    """Serialize the object at a top-level key with ``canonical_text``, aliased to the key."""
    return canonical_text(
        F.try_variant_get(document, _path(key), _FIELD_MAP_TYPE)
    ).alias(key)


def boolean(document: Column | str, key: str) -> Column:
    """Return the JSON boolean at a top-level key. Other types yield null and are not coerced."""
    is_boolean = F.schema_of_variant(member(document, key)) == "BOOLEAN"
    return F.when(is_boolean, F.try_variant_get(document, _path(key), "boolean"))


def is_object(value: Column | str) -> Column:
    """Check whether ``value`` is a JSON object, the only type that can be cast to a struct."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<_:boolean>"))


def json_type(value: Column | str) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(F.try_variant_get(value, "$[0]", "string") == _ESCAPE_MARKER, "number")
        .when(sql_type.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), F.lower(sql_type))
        .when(F.is_variant_null(value), "null")
        .when(F.isnotnull(value), "number")
    )


def fields(value: Column | str) -> Column:
    """Return an object's field map, or an empty map for any other value."""
    return F.coalesce(
        F.try_variant_get(value, "$", _FIELD_MAP_TYPE), build_field_map({})
    )


def members(value: Column | str) -> Column:
    """Return an object's ``key, value`` entries. Unlike ``fields``, this restores long keys."""

    def restore_long_keys(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            original_key = F.get(entries, index - 1)["value"].cast("string")
            key = F.when(entry["key"].endswith(_VALUE_END), original_key).otherwise(
                entry["key"]
            )
            return entry.withField("key", key)

        return F.filter(
            F.transform(entries, restore_key),
            lambda entry: ~entry["key"].endswith(_KEY_END),
        )

    return _evaluate_once(F.map_entries(fields(value)), restore_long_keys)


def build_field_map(values: Mapping[str, Column]) -> Column:
    """Build a field map from scalar or variant columns, converting SQL null to JSON null."""
    json_null = F.parse_json(F.lit("null"))
    pairs = [
        (F.lit(key), F.coalesce(value.cast("variant"), json_null))
        for key, value in values.items()
    ]
    return F.create_map(*chain.from_iterable(pairs)).cast(_FIELD_MAP_TYPE)


def build_object(values: Mapping[str, Column]) -> Column:
    """Build a variant object from regular columns, converting SQL null to JSON null."""
    return F.to_variant_object(
        F.struct([value.alias(key) for key, value in values.items()])
    )


def drop_fields(base: Column, keys: Iterable[str]) -> Column:
    """Return the map ``base`` without the given ``keys``."""
    return F.map_filter(base, lambda key, _: ~key.isin(*keys))


def merged(base: Column, overrides: Column) -> Column:
    """Shallow-merge two field maps. Values in ``overrides`` take precedence, even JSON nulls."""
    return F.map_zip_with(base, overrides, lambda _, old, new: F.coalesce(new, old))


def canonical_text(object_fields: Column) -> Column:
    """Serialize to compact JSON, with non-ASCII unescaped and all keys sorted by code point."""
    return restore_escaped_values(
        _sort_keys_by_code_point(F.to_json(F.to_variant_object(object_fields)))
    )


def _sort_keys_by_code_point(json_text: Column) -> Column:
    """Re-sort JSON keys by Unicode code point.

    Variants sort keys by UTF-16 code unit, which puts U+E000 to U+FFFF after emoji. The rare text
    containing such characters is re-sorted with each one prefixed by U+D7FF, the last code unit
    before the surrogates.
    """

    def sort_keys(text: Column) -> Column:
        prefixed = F.regexp_replace(text, r"[퟿-￿]", "퟿$0")
        sorted_json = F.regexp_replace(F.to_json(_value(prefixed)), r"퟿(.)", "$1")
        return F.when(text.rlike(r"[-￿]"), sorted_json).otherwise(text)

    return _evaluate_once(json_text, sort_keys)


def _path(key: str) -> str:
    return f"$['{key}']"
