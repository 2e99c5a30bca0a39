"""Landing zone readers for search results (JSON Lines or Parquet) and word lists (text)."""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.functions import documents
from postsieve.operators import forum
from postsieve.operators.frames import create_empty_df, union_all, with_pushdown_barrier
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable, Sink

JSON_LINES, PARQUET = "json", "parquet"
# Holds the raw line when it does not match the schema; null for valid records.
CORRUPT_RECORD_COLUMN = "line"
CORRUPT_RECORD = schemas.struct(file=schemas.STRING, line=schemas.STRING)


@dataclass(frozen=True)
class LandedData:
    """All ingested ``lines``, both valid and corrupt, each with its source ``file``."""

    lines: DataFrame

    @property
    def located(self) -> DataFrame:
        """Valid records, including the source ``file`` column."""
        return self.lines.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(
            CORRUPT_RECORD_COLUMN
        )

    @property
    def rows(self) -> DataFrame:
        """Valid records, without the source ``file`` column."""
        return self.located.drop("file")

    @property
    def unreadable(self) -> DataFrame:
        """Corrupt records, in the ``CORRUPT_RECORD`` schema."""
        return self.lines.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)).select(
            CORRUPT_RECORD.names
        )

    def report_unreadable(self, table: AppendTable) -> None:
        """Append corrupt records to ``table``, skipping files already recorded there."""
        table.append(
            self.unreadable.join(table.read().select("file").distinct(), "file", "anti")
        )


def detect_format(path: str) -> str:
    """Return ``PARQUET`` if the path ends in ``.parquet``, otherwise ``JSON_LINES``."""
    return PARQUET if path.rstrip("/").endswith(".parquet") else JSON_LINES


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> LandedData:
    """Read one JSON object per line. Unknown fields are ignored and missing ones are null.

    Timestamps without an offset are parsed as UTC. Blank lines are skipped.
    """
    return LandedData(_parse_json_lines(spark.read.text(path), schema))


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream all files under a path, with the same columns as ``LandedData.lines``."""
    if detect_format(path) == PARQUET:
        return _add_source_columns(Location(spark, path).stream(schema))
    return _parse_json_lines(Location(spark, path).stream_lines(), schema)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as ``file, folder`` rows without opening them."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path", F.lit(folder)).toDF("file", "folder")


def read_files(files_df: DataFrame, schema: StructType) -> LandedData:
    """Read only the files listed in the given ``file, folder`` rows.

    As in any scan, the file names are held on the driver. For partitioned Parquet tables,
    partition columns are derived from the file paths.
    """
    spark = files_df.sparkSession
    paths_by_folder = defaultdict(list)
    for file, folder in files_df.select("file", "folder").distinct().collect():
        # Spark reports paths as URLs but reads them as globs, so decode and then escape them.
        paths_by_folder[folder].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)))

    def read_paths(folder: str, paths: list[str]) -> DataFrame:
        if detect_format(folder) == JSON_LINES:
            return _parse_json_lines(spark.read.text(paths), schema)
        options = (
            {"basePath": folder} if Location(spark, folder).is_partitioned() else {}
        )
        return _add_source_columns(spark.read.load(paths, PARQUET, schema, **options))

    empty_df = create_empty_df(spark, schemas.struct(schema, CORRUPT_RECORD))
    return LandedData(
        union_all([empty_df, *(read_paths(*item) for item in paths_by_folder.items())])
    )


def _add_source_columns(df: DataFrame) -> DataFrame:
    file_col = F.col("_metadata.file_path").alias("file")
    return df.select(
        "*", file_col, F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN)
    )


def _parse_json_lines(text_df: DataFrame, schema: StructType) -> DataFrame:
    lines_df = text_df.select(F.col("_metadata.file_path").alias("file"), "value")
    options = {
        "columnNameOfCorruptRecord": "_unfit",
        "timeZone": "UTC",
        **documents.UNLIMITED_STRING_OPTIONS,
    }
    row_col = F.from_json(
        "value", schemas.struct(schema, _unfit=schemas.STRING), options
    )
    parsed_df = with_pushdown_barrier(
        lines_df.filter(F.col("value").rlike(r"\S")), "row", row_col
    )
    corrupt_record = F.when(F.isnull("row") | F.isnotnull("row._unfit"), F.col("value"))
    fields = [f"row.{name}" for name in schema.names]
    return parsed_df.select(
        *fields, "file", corrupt_record.alias(CORRUPT_RECORD_COLUMN)
    )


def scan_pages(
    spark: SparkSession, folders: Mapping[str, str], corrupt_sink: Sink
) -> DataFrame:
    """Read forum records from one JSON Lines directory per page kind, quarantining corrupt lines."""
    data_by_kind = {
        kind: read_json_lines(spark, folder, forum.PAGE_SCHEMAS[kind])
        for kind, folder in folders.items()
    }
    corrupt_sink.append(union_all(data.unreadable for data in data_by_kind.values()))
    return forum.records({kind: data.rows for kind, data in data_by_kind.items()})


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained text file, such as the abbreviation list, as ``line_no, line``."""
    content = F.regexp_replace("value", r"\n\z", "")
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(content, "\n"))
    )
    return lines_df.selectExpr("bigint(pos + 1) AS line_no", "col AS line")


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one ``word`` per line, such as the stop-word list."""
    return spark.read.text(path).toDF("word")
