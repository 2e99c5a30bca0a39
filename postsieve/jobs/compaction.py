"""Compact the small files left by frequent batches into a few files per day.

Batches are first moved one at a time into a single directory of the table, where they stay
readable. Spark rewrites that directory to a staging location, and the result is then swapped in.
An interruption at any point leaves each row in the table exactly once, and the next run resumes
the unfinished work.
"""

import logging
import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions import times
from postsieve.operators.frames import Lookup, create_local_df
from postsieve.sources.files import BATCH_PREFIX, Location
from postsieve.sources.tables import AppendTable

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 1_000_000

_MERGED_PREFIX = f"{BATCH_PREFIX}merged-"
_DAY_PREFIX = "day-"
# Leave headroom in each file so that uneven partitions rarely overflow into a small extra file.
_FILE_FILL_RATIO = 0.8


def compact(
    table: AppendTable,
    max_rows: int = MAX_ROWS_PER_FILE,
    time_column: str = "injected_to_db_at",
) -> list[str]:
    """Compact the UTC days that have new files since the last run, and return those days.

    Rows are unchanged, and each file holds at most ``max_rows`` rows from a single day. Services
    may append concurrently, and retrying a compacted batch is a no-op. Run one compaction at a
    time, and never on a streaming source: the stream would read the compacted files as new rows.
    """
    table.swap.repair()
    run_name = _MERGED_PREFIX + uuid.uuid4().hex
    dir_names = table.location.children()
    run_dir = table.location / run_name
    batches = [
        name
        for name in dir_names
        if name.startswith(BATCH_PREFIX) and not name.startswith(_MERGED_PREFIX)
    ]
    previous_parts = [
        (part, table.location / run / part)
        for run in dir_names
        if run.startswith(_MERGED_PREFIX)
        for part in (table.location / run).children()
    ]
    for batch in batches:
        table.remember(batch.removeprefix(BATCH_PREFIX))
    _move_folders((table.location / batch for batch in batches), run_dir)
    _move_folders(
        (folder for part, folder in previous_parts if not part.startswith(_DAY_PREFIX)),
        run_dir,
    )
    if not run_dir.exists():
        return []

    def read_with_day() -> DataFrame:
        day = F.coalesce(times.day(time_column).cast("string"), F.lit("unknown"))
        return run_dir.read(table.schema).withColumn("merged_day", day)

    days = {day for (day,) in read_with_day().select("merged_day").distinct().collect()}
    _move_folders(
        (
            folder
            for part, folder in previous_parts
            if part.removeprefix(_DAY_PREFIX) in days
        ),
        run_dir,
    )
    with table.location.draft() as staging_dir:
        _write_by_day(read_with_day(), staging_dir / run_name, max_rows)
        table.swap.put(staging_dir, [run_name])
    log.info(
        "merged %d batches of %s into %d days",
        len(batches),
        table.location.path,
        len(days),
    )
    return sorted(days)


def _move_folders(folders: Iterable[Location], target: Location) -> None:
    for folder in folders:
        folder.move_to(target / uuid.uuid4().hex)


def _write_by_day(df: DataFrame, target: Location, max_rows: int) -> None:
    """Write partitioned by day, salting each day across one task per planned file to avoid skew."""
    counts = df.groupBy("merged_day").count().collect()
    files_per_day = {
        day: math.ceil(count / (_FILE_FILL_RATIO * max_rows)) for day, count in counts
    }
    file_counts_df = create_local_df(
        df.sparkSession, files_per_day.items(), "merged_day string, _files long"
    )
    salted_df = df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
    joined_df = Lookup.of(file_counts_df).join(salted_df, ["merged_day"], "_draw")
    repartitioned_df = joined_df.repartition(
        max(sum(files_per_day.values()), 1), "merged_day", F.pmod("_draw", "_files")
    )
    writer = repartitioned_df.select(df.columns).write.option(
        "maxRecordsPerFile", max_rows
    )
    writer.partitionBy("merged_day").parquet(target.path)
    # Rename the directories, or partition discovery would add a column that other batches lack.
    for folder in target.children():
        (target / folder).move_to(target / (_DAY_PREFIX + folder.partition("=")[2]))
