"""Ingestion cursors (high-water marks) for each kind of forum record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.operators.forum import KINDS
from postsieve.sources.tables import KeyedTable, make_column_reducer


def cursor_values(cursors: DataFrame) -> dict[str, int]:
    """Return the last fetched epoch second for each kind, or 0 if it is missing or null."""
    by_kind = dict(
        cursors.filter(F.col("kind").isin(*KINDS))
        .select(schemas.CURSOR.names)
        .collect()
    )
    return {kind: by_kind.get(kind) or 0 for kind in KINDS}


class CursorStore(KeyedTable):
    """Table of ingestion cursors. Cursors only move forward, so writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schemas.CURSOR,
            ["kind"],
            make_column_reducer(last_created_utc=F.max),
        )

    def values(self) -> dict[str, int]:
        """Return the cursor for each kind, defaulting to 0 if the store is missing or empty."""
        return cursor_values(self.read())

    def advance(self, forum_records: DataFrame) -> None:
        """Advance each kind's cursor to its latest record; kinds with no records are unchanged."""
        self.merge(
            forum_records.select("kind", F.col("created_utc").alias("last_created_utc"))
        )
