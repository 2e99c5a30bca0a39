"""Text span helpers. Spans have a code point ``start``, exclusive ``end`` and optional ``kind``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"

# A fixed-width encoding allows slicing by code point without scanning the preceding text.
_WIDE, _WIDTH = "UTF-32", 4
_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def replace_spans(
    docs: DataFrame, spans_col: str, output_col: str, placeholder: str = ""
) -> DataFrame:
    """Add ``output_col``: ``text`` with each span replaced by a placeholder. Nulls are preserved.

    Spans must be sorted by start. ``{kind}`` in the placeholder expands to the span's kind.
    Overlapping spans share a single placeholder, using the kind of the first span.
    """

    def render_placeholder(span: Column) -> Column:
        if "{kind}" not in placeholder:
            return F.lit(placeholder)
        return F.replace(F.lit(placeholder), F.lit("{kind}"), span["kind"])

    def rebuild_text(prepared: Column) -> Column:
        encoded, ends = prepared["wide"], prepared["ends"]

        def decode_slice(start: Column, num_bytes: Column) -> Column:
            segment = F.substring(encoded, _WIDTH * start + 1, num_bytes)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), _WIDE)

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(ends, index - 1))
            gap = span["start"] - prev_end
            return F.when(
                gap >= 0,
                F.concat(
                    decode_slice(prev_end, _WIDTH * gap), render_placeholder(span)
                ),
            )

        suffix = decode_slice(F.array_max(ends), F.length(encoded))
        return F.concat(
            F.array_join(F.transform(spans_col, render_segment), ""), suffix
        )

    encoded = F.encode(F.make_valid_utf8("text"), _WIDE).alias("wide")
    precomputed = F.array(
        F.struct(encoded, F.sort_array(F.col(spans_col)["end"]).alias("ends"))
    )
    result = F.when(
        F.size(spans_col) > 0, F.transform(precomputed, rebuild_text)[0]
    ).otherwise(F.col("text"))
    return docs.withColumn(output_col, result)
