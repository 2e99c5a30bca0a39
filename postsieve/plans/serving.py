"""Shared logic for plans that serve a saved model."""

from pyspark.sql import DataFrame

from postsieve.functions import documents
from postsieve.models.moderator import Moderator
from postsieve.operators import records
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.plans.dataset import Workspace
from postsieve.sources.topics import Source
from postsieve.streaming import services


def serve_saved_model(
    workspace: Workspace,
    raw_source: Source,
    model_path: str,
    cleaner: Cleaner | None = None,
) -> DataFrame:
    """Classify the raw stream, write to the result topic and read back each post's prediction."""
    moderator = Moderator.load(workspace.spark, model_path, cleaner)
    result_topic = workspace.topic("result")
    services.judge(
        workspace.consumer("judge", raw_source), moderator, result_topic
    ).awaitTermination()
    return result_topic.messages().select(
        *records.source_position(),
        documents.member("message", "predicted_label")
        .cast("int")
        .alias("predicted_label"),
        documents.member("message", "probability").cast("double").alias("probability"),
        documents.boolean("message", VERDICT_FIELD).alias(VERDICT_FIELD),
    )
