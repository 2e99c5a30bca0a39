"""Tests for table overwrite and compaction with a failure or crash injected at each rename."""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import times
from postsieve.jobs.compaction import compact
from postsieve.scratch import materialize_and_clean_up, stashed
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable, OverwriteTable
from tests.builders import at, make_dataframe, stored_post
from tests.comparing import assert_same_rows, to_sorted_rows

COUNTS = schemas.struct(total=schemas.LONG, name=schemas.STRING)


def inject_rename_failures(
    monkeypatch, job: Callable[[], object], is_fatal: bool
) -> Iterator[None]:
    """Rerun the job, failing its first rename, then its second and so on, until it succeeds.

    Yields after each failed run. If `is_fatal` is set, all later renames in that run also fail,
    simulating a killed process that cannot roll back.
    """
    original_move_to = Location.move_to
    for fail_index in count():
        move_counter = count()

        def failing_move(source: Location, target: Location) -> bool:
            if (index := next(move_counter)) == fail_index or (
                is_fatal and index > fail_index
            ):
                raise OSError("made-up outage")
            return original_move_to(source, target)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(Location, "move_to", failing_move)
                job()
        except OSError:
            yield
        else:
            assert fail_index > 2
            return


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_failed_overwrite_preserves_old_rows(
    spark, tmp_path, monkeypatch, partition_by
):
    path = str(tmp_path / "t")
    old = [(1, "a"), (1, "b")]
    new = [(2, "a"), (2, "b"), (2, "c")]
    table = OverwriteTable(spark, path, COUNTS, partition_by)
    table.replace(make_dataframe(spark, COUNTS, old))
    for _ in inject_rename_failures(
        monkeypatch, lambda: table.replace(make_dataframe(spark, COUNTS, new)), False
    ):
        assert_same_rows(spark.read.parquet(path), old)
    assert_same_rows(spark.read.parquet(path), new)


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_crashed_overwrite_is_recovered_on_open(
    spark, tmp_path, monkeypatch, partition_by
):
    path, versions, latest_versions = str(tmp_path / "t"), count(), Counter()

    def overwrite() -> None:
        rows = [(version := next(versions), "a"), (version, "b")]
        OverwriteTable(spark, path, COUNTS, partition_by).replace(
            make_dataframe(spark, COUNTS, rows)
        )

    overwrite()
    for _ in inject_rename_failures(monkeypatch, overwrite, is_fatal=True):
        OverwriteTable(spark, path, COUNTS, partition_by)
        rows = to_sorted_rows(spark.read.parquet(path))
        assert sorted(name for _, name in rows) == ["a", "b"]
        assert all(version >= latest_versions[name] for version, name in rows)
        latest_versions = Counter({name: version for version, name in rows})


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="more than a table"):
        OverwriteTable(spark, str(tmp_path), COUNTS).replace(
            make_dataframe(spark, COUNTS, [])
        )


@pytest.fixture
def posts(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "posts"), schemas.STORED_POST)


def store(table: AppendTable, batch_key: str, *hours: float) -> None:
    rows = [
        stored_post(injected_to_db_at=at(hours=hour, microseconds=1)) for hour in hours
    ]
    table.append(make_dataframe(table.spark, table.schema, rows), batch_key)


def count_rows_per_file(table: AppendTable) -> list[tuple]:
    group_keys = (
        times.day("injected_to_db_at").cast("string"),
        F.col("_metadata.file_path"),
    )
    return to_sorted_rows(table.read().groupBy(*group_keys).count())


def test_compaction_merges_by_day_and_rewrites_only_days_with_new_files(spark, posts):
    for batch_id in range(6):
        store(posts, str(batch_id), 0, 1, 3, 3, 3)
    expected = to_sorted_rows(posts.read())
    assert compact(posts, max_rows=16) == ["2024-03-09", "2024-03-10"]
    file_stats = count_rows_per_file(posts)
    assert to_sorted_rows(posts.read()) == expected and len(
        {file for _, file, _ in file_stats}
    ) == len(file_stats)
    assert (
        file_stats[0][2] == 12
        and len(file_stats) == 3
        and max(row_count for *_, row_count in file_stats) <= 16
    )

    store(posts, "5", 0, 1, 3, 3, 3)
    assert compact(posts) == []
    store(posts, "6", 4)
    assert spark.read.parquet(posts.location.path).count() == 31
    assert compact(posts) == ["2024-03-10"]
    untouched, rewritten = count_rows_per_file(posts)
    assert untouched == file_stats[0] and rewritten[2] == 19


@pytest.mark.parametrize("is_fatal", [False, True])
def test_interrupted_compaction_causes_no_duplicates_or_data_loss(
    posts, monkeypatch, is_fatal
):
    store(posts, "old", 0, 3)
    compact(posts)
    store(posts, "new", 3)
    expected = to_sorted_rows(posts.read())
    for _ in inject_rename_failures(monkeypatch, lambda: compact(posts), is_fatal):
        store(posts, "new", 3)
        assert to_sorted_rows(posts.read()) == expected
    assert [row_count for *_, row_count in count_rows_per_file(posts)] == [1, 2]


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    intermediates = []

    def compute():
        intermediates.append(materialize_and_clean_up(lambda: spark.range(3)))
        intermediates.append(stashed(intermediates[0].union(intermediates[0])))
        intermediates[:] = [file for df in intermediates for file in df.inputFiles()]
        return spark.read.parquet(*intermediates)

    result_df = materialize_and_clean_up(compute)
    assert result_df.count() == 9
    assert not any(Location(spark, file).exists() for file in intermediates)
