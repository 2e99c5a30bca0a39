"""Model evaluation against human labels. Both reports require ``score`` and ``actual`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.models.training import confusion_counts
from postsieve.operators.running import running_sums
from postsieve.scratch import checkpoint_dataframe

_LEVELS_PER_BLOCK = 1_000


def evaluate(scored_df: DataFrame, group_col: str = "type") -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at threshold 0, and ROC AUC, per group.

    AUC is the exact fraction of correctly ranked positive-negative pairs, with ties at six decimals
    counting as half. It uses a cumulative count of negatives to avoid materializing the pairs.
    """
    score_counts_df = (
        scored_df.withColumn("predicted", F.col("score") > 0)
        .groupBy(group_col, F.round("score", 6).alias("level"))
        .agg(*confusion_counts())
        .withColumns({"hateful": F.expr("tp + fn"), "harmless": F.expr("fp + tn")})
    )
    block = F.floor(F.col("level") * 1e6 / _LEVELS_PER_BLOCK)
    cumulative_df = running_sums(
        score_counts_df, [group_col], "level", block, {"harmless_so_far": "harmless"}
    )
    concordant_pairs = F.sum(F.expr("hateful * (harmless_so_far - harmless / 2)"))
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    return cumulative_df.groupBy(group_col).agg(
        *[F.sum(name).alias(name) for name in ("tp", "fp", "fn", "tn")],
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(
            F.try_divide(concordant_pairs, F.sum("hateful")), F.sum("harmless")
        ).alias("auc"),
    )


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute metrics for flagging rows at or above each ``level`` (the score in hundredths)."""
    score_counts_df = checkpoint_dataframe(
        scored_df.groupBy(
            F.round(F.col("score") * 100).cast("long").alias("level")
        ).agg(
            F.count_if("actual").alias("hateful"),
            F.count_if(~F.col("actual")).alias("harmless"),
        )
    )

    def sum_column(name: str) -> Column:
        return score_counts_df.agg(F.sum(name)).scalar()

    with_sort_key_df = score_counts_df.withColumn("depth", -F.col("level"))
    block = F.floor(F.col("depth") / _LEVELS_PER_BLOCK)
    cumulative_df = running_sums(
        with_sort_key_df, [], "depth", block, {"tp": "hateful", "fp": "harmless"}
    )
    return cumulative_df.select(
        "level",
        F.expr("tp + fp").alias("flagged"),
        "tp",
        F.expr("tp / (tp + fp)").alias("precision"),
        F.try_divide("tp", sum_column("hateful")).alias("recall"),
        F.try_divide("fp", sum_column("harmless")).alias("false_alarm_rate"),
    )
