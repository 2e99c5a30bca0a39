"""Tests for the lifecycle of temporary tables in a ``with`` block and in a streaming query."""

from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from postsieve.operators.frames import create_local_df
from postsieve.scratch import (
    materialize_and_clean_up,
    materialize_for_application,
    stashed,
    working_tables,
)
from postsieve.sources.files import Location
from postsieve.streaming.runs import Run
from tests import builders


def get_table_dir(table: DataFrame) -> Path:
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_temp_tables_on_error(spark):
    df = spark.range(3)
    retained_tables = [stashed(df)]
    with pytest.raises(KeyError), working_tables():
        retained_tables.append(materialize_for_application(df))
        scoped_dirs = [
            get_table_dir(stashed(df)),
            get_table_dir(materialize_and_clean_up(lambda: stashed(df))),
        ]
        assert all(table_dir.exists() for table_dir in scoped_dirs)
        raise KeyError("made-up failure")
    assert not any(table_dir.exists() for table_dir in scoped_dirs)
    assert [table.count() for table in retained_tables] == [3, 3]


def test_stream_retains_word_lists_and_deletes_temp_tables_after_each_batch(
    spark, tmp_path, monkeypatch
):
    written_locations = []
    retained_counts = []
    cleaned_rows = []
    original_write = Location.write_temporary

    def spy_write_temporary(location: Location, rows: DataFrame):
        if spark.sparkContext.getLocalProperty("recorded"):
            written_locations.append(location)
        return original_write(location, rows)

    # The word lists exceed the inline limit and are loaded lazily during a micro-batch.
    get_cleaner = cache(lambda: builders.cleaner(spark, max_inline=0))

    def process_batch(batch_df: DataFrame, _: str) -> None:
        spark.sparkContext.setLocalProperty("recorded", "yes")
        retained_counts.append(sum(location.exists() for location in written_locations))
        cleaned_rows.extend(get_cleaner().clean(batch_df).collect())

    monkeypatch.setattr(Location, "write_temporary", spy_write_temporary)
    texts_df = create_local_df(
        spark, [("yg satu",), ("dan dua",), ("gak tiga",)], "text string"
    )
    texts_df.write.option("maxRecordsPerFile", 1).parquet(
        input_dir := str(tmp_path / "texts")
    )
    stream_df = (
        spark.readStream.schema(texts_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    Run(str(tmp_path / "progress")).start(stream_df, process_batch).awaitTermination()
    assert sorted(cleaned_rows) == sorted(
        builders.cleaner(spark).clean(texts_df).collect()
    )
    assert retained_counts == [0, 2, 2] and len(written_locations) > 2
