"""Wire formats for topic messages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions import documents
from postsieve.operators import posts


@dataclass(frozen=True)
class Codec:
    """An encoder and decoder for one wire format.

    ``encode`` serialises each row of a posts DataFrame to bytes. ``decode`` deserialises those
    bytes to a variant message, or to null if they are malformed.
    """

    encode: Callable[[DataFrame], Column]
    decode: Callable[[Column], Column]


JSON = Codec(
    encode=lambda posts_df: posts.as_json(posts_df).cast("binary"),
    decode=lambda value: documents.parse(F.try_validate_utf8(value.cast("string"))),
)

_CSV_CELL_PATTERN = r'\G("(?:[^"]++|"")*+"|),'


def csv(field_names: Sequence[str]) -> Codec:
    """Build a codec that encodes the given string fields as one UTF-8 CSV record.

    Every string is quoted and null is an empty cell. ``from_csv`` cannot decode this format
    because it also parses a quoted empty string as null.
    """

    def encode(posts_df: DataFrame) -> Column:
        cells = [
            _quote_csv_cell(posts.string_field(posts_df, name)) for name in field_names
        ]
        return F.array_join(F.array(*cells), ",", null_replacement="").cast("binary")

    def decode(value: Column) -> Column:
        record = F.try_validate_utf8(value.cast("string"))
        cells = F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(_CSV_CELL_PATTERN), 1
        )
        is_valid = (F.size(cells) == len(field_names)) & (
            F.array_join(cells, ",") == record
        )
        values = {
            name: _unquote_csv_cell(F.get(cells, index))
            for index, name in enumerate(field_names)
        }
        return documents.eager_when(is_valid, documents.build_object(values))

    return Codec(encode, decode)


def _quote_csv_cell(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def _unquote_csv_cell(cell: Column) -> Column:
    unquoted = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(cell != "", F.replace(unquoted, F.lit('""'), F.lit('"')))
