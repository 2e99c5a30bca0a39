"""Calibrate classifier scores into probabilities using human labels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.models.classifiers import sigmoid
from postsieve.models.tuning import log_loss

_STEP_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Calibration:
    """Sigmoid calibration (Platt scaling): ``1 / (1 + exp(-(slope * score + offset)))``."""

    slope: float
    offset: float

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Calibration":
        """Fit ``score`` to ``actual`` by minimising the total log loss with L2 regularisation.

        The penalty is half the sum of the squared parameters. Uses Newton's method with one
        aggregation per iteration, halving any step that increases the loss.
        """
        params = np.zeros(2)
        loss, step = _newton_step(scored_df, params)
        while np.abs(step).max() > _STEP_TOLERANCE:
            trial_loss, trial_step = _newton_step(scored_df, params + step)
            if trial_loss <= loss * (1 + 1e-12):
                params = params + step
                loss = trial_loss
                step = trial_step
            else:
                step = step / 2
        return cls(*params.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(
            *spark.read.schema("slope double, offset double").parquet(path).first()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        param_cols = F.lit(self.slope).alias("slope"), F.lit(self.offset).alias(
            "offset"
        )
        spark.range(1, numPartitions=1).select(*param_cols).write.parquet(path)

    def log_odds(self, score: Column) -> Column:
        return score * self.slope + self.offset

    def probability(self, score: Column) -> Column:
        return sigmoid(self.log_odds(score))


def _newton_step(scored_df: DataFrame, params: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the regularised loss and the Newton step at ``params``."""
    margin = Calibration(*params.tolist()).log_odds(F.col("score"))
    loss_df = scored_df.withColumns({"loss": log_loss(margin), "p": sigmoid(margin)})
    error = "(p - int(actual))"
    variance = "p * (1 - p)"
    gradient = [f"{error} * score", error]
    hessian = [
        f"{variance} * score * score",
        f"{variance} * score",
        f"{variance} * score",
        variance,
    ]
    agg_exprs = [f"coalesce(sum({term}), 0)" for term in ("loss", *gradient, *hessian)]
    loss, *derivatives = loss_df.selectExpr(agg_exprs).first()
    reg_hessian = np.reshape(derivatives[2:], (2, 2)) + np.eye(2)
    return loss + params @ params / 2, -np.linalg.solve(
        reg_hessian, derivatives[:2] + params
    )
