"""Replay historical traffic, tagged with a run name, for load testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions import documents
from postsieve.operators import posts, records
from postsieve.sources.topics import Topic

COPY_HEADER = "copy_no"


def read_replayable_posts(source: Topic) -> DataFrame:
    """Read all parseable messages as posts, keeping those without text to match real traffic."""
    return records.usable(
        records.validate_records(source.read(), source.codec, required={})
    )


def replay(
    source: Topic, target: Topic, copies: int = 1, run_name: str | None = None
) -> None:
    """Publish ``copies`` tagged copies of each post currently in ``source``, with new timestamps.

    The source is read as a batch, so the job terminates even if it writes to the topic it reads.
    Each message is encoded once, and its copies differ only in the ``copy_no`` header.
    """
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    tagged_df = posts.with_stage_timestamps(
        posts.tag_run(read_replayable_posts(source), run_name), target.name
    )
    encoded_df = records.encode(tagged_df, target.codec)
    replicated_df = encoded_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    )
    copy_header = F.create_map(F.lit(COPY_HEADER), F.col("copy").cast("string"))
    other_headers = documents.drop_fields(F.col("headers"), [COPY_HEADER])
    target.append(
        replicated_df.withColumn("headers", F.map_concat(other_headers, copy_header))
    )
