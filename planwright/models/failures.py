"""Predict the probability that a generate run fails, using features known at its start.

Failures depend more on the user than the pillar, occur in streaks, and are more common after hours.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.logic import null_as_false
from planwright.functions.times import timestamp_literal, time_bucket
from planwright.models.logistic import LogisticModel, weights_table
from planwright.operators.joins import lookup_join
from planwright.operators.ordering import with_running_aggregates
from planwright.operators.runs import attempts
from planwright.sources import schemas
from planwright.sources.schemas import RUN_OWNER_KEY
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

MODEL_TABLE = weights_table("run_failure_model")
RETRY_WINDOW = timedelta(hours=6)


def attempts_with_history(runs_df: DataFrame) -> DataFrame:
    """Return attempts with the user's prior counts and ``previous`` attempt for the same pillar."""
    time_col = "inserted_at"
    bucket = time_bucket(F.col("inserted_at"))
    attempts_df = attempts(runs_df).withColumn("attempt", F.struct(time_col, "failed"))
    counts_df = attempts_df.groupBy("uid", time_col).agg(
        F.count("*").alias("tries"), F.count_if("failed").alias("failures")
    )
    count_aggs = {"tries": (F.sum, "tries"), "failures": (F.sum, "failures")}
    history_df = with_running_aggregates(
        counts_df, ["uid"], time_col, bucket, count_aggs, inclusive=False
    )
    lag_agg = {"previous": (F.max, "attempt")}
    lagged_df = with_running_aggregates(
        attempts_df, RUN_OWNER_KEY, time_col, bucket, lag_agg, inclusive=False
    )
    return (
        lookup_join(lagged_df, history_df, ["uid", time_col])
        .drop("attempt")
        .fillna(0, list(count_aggs))
    )


def _features() -> dict[str, Column]:
    failures = F.col("failures")
    successes = F.col("tries") - F.col("failures")
    last_failed = F.col("previous.failed")
    in_retry_window = (
        F.col("inserted_at") - F.col("previous.inserted_at") < RETRY_WINDOW
    )
    hour = F.hour("inserted_at")
    return {
        "user_log_odds": F.log((failures + 1) / (successes + 2)),
        "last_failed": null_as_false(last_failed),
        "last_succeeded": null_as_false(~last_failed),
        "retry_after_failure": null_as_false(last_failed & in_retry_window),
        "afternoon": hour.between(12, 16),
        "after_hours": ~hour.between(8, 16),
    }


def run_failure_risk(
    warehouse: Warehouse, since: datetime, train: bool = True
) -> DataFrame:
    """Predict failure probability for attempts from ``since`` on, using point-in-time features.

    The model is trained on earlier attempts and saved to ``run_failure_model``.
    If ``train`` is false, the saved model is used without retraining.
    """
    history_df = materialize(attempts_with_history(warehouse.read(schemas.RUN_LOG)))
    should_score = F.col("inserted_at") >= timestamp_literal(since)
    features = _features()
    if train:
        LogisticModel.fit(history_df.filter(~should_score), "failed", features).save(
            warehouse, MODEL_TABLE
        )
    risk = LogisticModel.load(warehouse, MODEL_TABLE).chance(features)
    return history_df.filter(should_score).select(
        *RUN_OWNER_KEY, "inserted_at", "failed", risk.alias("risk")
    )


def rehearse_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_failure_risk`` from the worked example's backtest start, in a scratch directory."""
    return run_failure_risk(Warehouse.scratch(spark, data_dir), example.BACKTEST_START)
