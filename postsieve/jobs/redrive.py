"""Redrive dead letters that were rejected only because of strict JSON parsing."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsieve import schemas
from postsieve.functions import documents
from postsieve.operators import posts, records
from postsieve.operators.frames import join_null_safe, union_all
from postsieve.scratch import stashed
from postsieve.sources.files import Location
from postsieve.sources.tables import AppendTable
from postsieve.sources.topics import Topic

OUTCOME_SCHEMA = schemas.struct(
    schemas.DEAD_LETTER, reason_after=schemas.STRING, repaired=schemas.BINARY
)

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_NON_FINITE_PATTERN = r"(?:NaN|-?Infinity)\b"
_DEAD_LETTER_COLUMNS = [*posts.POSITION_COLUMNS, "value"]


@dataclass(frozen=True)
class RedriveStore:
    """A directory that tracks redrive attempts and stores unrecoverable dead letters."""

    spark: SparkSession
    path: str

    def run(self, dead_letters: DataFrame, topics: Topic) -> None:
        """Repair unprocessed dead letters and republish the recovered ones to their source topics.

        Outcomes are committed before anything is published, so the next run completes an
        interrupted one under the same batch key.
        """
        outcome_table = self._table("outcomes", OUTCOME_SCHEMA)
        runs_dir = Location(self.spark, self.path) / "runs"
        job_id = uuid.uuid5(uuid.NAMESPACE_URL, self.path)
        while True:
            batch_key = f"redrive-{job_id}-{len(outcome_table.location.children())}"
            pending_df = join_null_safe(
                dead_letters.dropDuplicates(_DEAD_LETTER_COLUMNS),
                outcome_table.read(),
                _DEAD_LETTER_COLUMNS,
                "anti",
            )
            is_new_run = not (runs_dir / batch_key).exists()
            if is_new_run and (pending_df := stashed(pending_df)).isEmpty():
                return
            runs_dir.commit(
                batch_key, lambda path: repair(pending_df).write.parquet(path)
            )
            outcomes_df = (runs_dir / batch_key).read(OUTCOME_SCHEMA)
            is_recovered = F.isnull("reason_after")
            recovered_df = outcomes_df.filter(is_recovered).withColumn(
                "value", F.col("repaired")
            )
            topics.append(
                recovered_df.withColumn(
                    "headers", records.outgoing_headers(recovered_df)
                ),
                batch_key,
            )
            self._table("remaining", schemas.DEAD_LETTER).append(
                outcomes_df.filter(~is_recovered), batch_key
            )
            outcome_table.append(outcomes_df, batch_key)
            if is_new_run:
                return

    def outcomes(self) -> DataFrame:
        """Return all attempted dead letters; ``reason_after`` is null for those recovered."""
        return self._table("outcomes", OUTCOME_SCHEMA).read()

    def remaining(self) -> DataFrame:
        """Return unrecoverable dead letters with their original payload, position and reason."""
        return self._table("remaining", schemas.DEAD_LETTER).read()

    def _table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}", schema)


def repair(dead_letters: DataFrame) -> DataFrame:
    """Add the ``repaired`` payload, if any, and the remaining failure reason, ``reason_after``.

    Only ``bad_json`` records are repaired. Two rules apply at any depth: duplicate keys keep their
    last value, and ``NaN``, ``Infinity`` and ``-Infinity`` become null.
    """
    spark = dead_letters.sparkSession
    is_candidate = F.col("reason").eqNullSafe("bad_json")
    lenient_session = spark.newSession()
    lenient_session.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)
    sanitized_json = documents.replace_unquoted_values(
        F.col("value").cast("string"), _NON_FINITE_PATTERN, "null"
    )
    repaired_payload = documents.restore_escaped_values(
        F.to_json(documents.parse(sanitized_json))
    ).cast("binary")
    repaired_df = stashed(
        dead_letters.filter(is_candidate), into=lenient_session
    ).withColumn("repaired", repaired_payload)
    materialized_df = stashed(repaired_df, into=spark).withColumnsRenamed(
        {"value": "original", "reason": "before"}
    )
    validated_df = records.validate_records(
        materialized_df.withColumn("value", F.coalesce("repaired", "original"))
    )
    column_renames = {"reason": "reason_after", "before": "reason", "original": "value"}
    outcomes_df = validated_df.drop("value").withColumnsRenamed(column_renames)
    skipped_df = dead_letters.filter(~is_candidate).withColumn(
        "reason_after", F.col("reason")
    )
    return union_all([outcomes_df, skipped_df]).select(OUTCOME_SCHEMA.names)
