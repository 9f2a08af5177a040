"""Predict the closed value of targets from historical forecast errors.

The error is ``log(closed / planned)``. Its spread grows with the horizon, and each pillar has a
systematic bias towards planning too high or too low::

    error = (base_spread + spread_per_period * horizon) * (pillar's bias + noise)

The noise's 10th, 50th and 90th percentiles give the prediction interval and the expected value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.amounts import clamp, safe_divide
from planwright.functions.periods import validate_label
from planwright.operators.joins import lookup_join
from planwright.operators.targets import CELL_KEYS, plans_with_outcomes
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

# One row per pillar with history, plus a fallback row with a null pillar for unseen pillars.
MODEL_TABLE = schemas.unpartitioned(
    "calibration_model",
    pillar="string",
    base_spread="double",
    spread_per_period="double",
    low="double",
    expected="double",
    high="double",
)
PERCENTILES = {"low": 0.1, "expected": 0.5, "high": 0.9}

# Clipping bounds, in log units and in spreads, that limit the effect of mistyped amounts on the fit.
MAX_ERROR = 1.0
MAX_SCALED_ERROR = 3.0

# Shrinkage strength: with this many observations, a pillar's own bias and the global bias are
# weighted equally.
PRIOR_SAMPLE_SIZE = 5


def fit_calibration(plans: DataFrame) -> DataFrame:
    """Fit the calibration model on plans with known outcomes and return the model table's rows."""
    errors = plans.filter(
        (F.col("planned_gsv") > 0) & (F.col("closed_gsv") > 0)
    ).select(
        "pillar",
        "horizon",
        F.log(safe_divide(F.col("closed_gsv"), F.col("planned_gsv"))).alias("miss"),
    )
    base_spread, spread_per_period, global_bias = _fit_spread(errors)
    scaled_error = F.col("miss") / (base_spread + spread_per_period * F.col("horizon"))
    pillar_effect = F.sum(clamp(scaled_error - global_bias, MAX_SCALED_ERROR)) / (
        F.count("*") + PRIOR_SAMPLE_SIZE
    )
    biases = materialize(
        errors.groupBy("pillar").agg(
            F.round(global_bias + pillar_effect, 6).alias("bias")
        )
    )

    # With only 4,001 distinct values, an exact percentile needs little memory and is order-independent.
    noise = F.round(clamp(scaled_error - F.col("bias"), 20) * 100)
    quantiles = lookup_join(errors, biases, ["pillar"]).agg(
        F.percentile(noise, list(PERCENTILES.values()))
    )
    offsets = zip(PERCENTILES, quantiles.first()[0] or [0, 0, 0])

    fallback_row = plans.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(global_bias)
    )
    return biases.union(fallback_row).withColumns(
        {
            "base_spread": F.lit(base_spread),
            "spread_per_period": F.lit(spread_per_period),
        }
        | {name: F.col("bias") + offset / 100 for name, offset in offsets}
    )


def _fit_spread(errors: DataFrame) -> tuple[float, float, float]:
    """Regress absolute error on horizon and return the intercept, slope and ``mean error / MAE``."""
    error = clamp(F.col("miss"), MAX_ERROR)
    moments = errors.agg(
        F.avg(error),
        F.avg(F.abs(error)),
        F.avg("horizon"),
        F.regr_slope(F.abs(error), "horizon"),
    )
    mean_error, mae, mean_horizon, slope = (
        round(value or 0.0, 6) for value in moments.first()
    )
    mae, slope = max(mae, 0.001), max(slope, 0.0)
    return max(mae - slope * mean_horizon, mae / 10), slope, mean_error / mae


def apply_calibration(plans: DataFrame, model: DataFrame) -> DataFrame:
    """Return each positive plan with its ``expected_gsv`` and an 80% prediction interval."""
    terms = F.struct(*model.columns[1:]).alias("terms")
    fallback_terms = model.filter(F.isnull("pillar")).select(terms).scalar()
    spread = F.col("terms.base_spread") + F.col("terms.spread_per_period") * F.col(
        "horizon"
    )

    def predict_gsv(name: str) -> Column:
        factor = F.exp(clamp(spread * F.col(f"terms.{name}"), 10))
        return (F.col("planned_gsv") * factor).alias(f"{name}_gsv")

    return (
        lookup_join(
            plans.filter(F.col("planned_gsv") > 0),
            model.select("pillar", terms),
            ["pillar"],
        )
        .withColumn("terms", F.coalesce("terms", fallback_terms))
        .select(
            *CELL_KEYS,
            "planned_gsv",
            "closed_gsv",
            *map(predict_gsv, ("expected", "low", "high")),
        )
    )


def calibrate_targets(
    warehouse: Warehouse, snapshot: str, train: bool = True
) -> DataFrame:
    """Predict the closed value of each target in a snapshot, with an 80% prediction interval.

    The model is trained on the periods closed as of that snapshot and saved to
    ``calibration_model``. If ``train`` is false, the stored model is used without retraining.
    """
    validate_label(snapshot)
    landing = warehouse.read(schemas.TARGET_LANDING)
    snapshot_col = F.col("snapshot_period")
    target_col = F.col("target_period")
    if train:
        history = materialize(
            plans_with_outcomes(landing.filter(target_col <= snapshot))
        )
        warehouse.open(MODEL_TABLE).overwrite(fit_calibration(history))
    future_targets = landing.filter(
        (target_col > snapshot)
        & ((snapshot_col == snapshot) | (snapshot_col == target_col))
    )
    return apply_calibration(
        plans_with_outcomes(future_targets), warehouse.read(MODEL_TABLE)
    )


def rehearse_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calibrate_targets`` on the example's backtest snapshot in a scratch warehouse."""
    return calibrate_targets(
        Warehouse.scratch(spark, data_dir), example.BACKTEST_SNAPSHOT
    )
