"""A statistical baseline sales forecast, independent of the planners' targets.

Each customer-category pair is forecast at its smoothed level: an exponentially weighted mean of
the logarithms of all its closed values to date. Values far from the recent median are clipped
first, because duplicate uploads and amounts entered in cents are common. The decay factor is
tuned on the latest closed periods.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright import example, rules
from planwright.functions.amounts import clamp
from planwright.functions.periods import (
    is_period_label,
    period_ordinal,
    label_to_ordinal,
    validate_label,
    shift_period,
)
from planwright.operators.targets import closed_values
from planwright.sources.exports import publish_export
from planwright.sources.location import literal_path
from planwright.sources.schemas import FILE_REGISTRY, PRICE_SERIES_KEY, TARGET_LANDING
from planwright.sources.scratch import materialize
from planwright.sources.stored import Batch
from planwright.sources.warehouse import Warehouse

# Candidate decay factors: the fraction of weight retained per period. Ties go to the first listed.
DECAYS = (0.7, 0.3, 0.5, 0.85, 1.0)

# Values are clipped to within a factor of about 1.4 of the median of the last five periods.
RECENT_PERIODS = 5
MAX_LOG_DEVIATION = 0.35


def _clip_outliers(history_df: DataFrame, origin: int) -> DataFrame:
    """Add ``tamed``: log GSV clipped around the recent median, for periods up to ``origin``."""
    age = F.col("age") - origin
    log_gsv = F.when((age >= 0) & (F.col("closed_gsv") > 0), F.log("closed_gsv"))
    median = F.median(F.when(age < RECENT_PERIODS, log_gsv)).over(
        Window.partitionBy(*PRICE_SERIES_KEY)
    )
    clipped = F.col("centre") + clamp(log_gsv - F.col("centre"), MAX_LOG_DEVIATION)
    return history_df.withColumn("centre", median).withColumn("tamed", clipped)


def _smoothed_level(decay: float) -> Column:
    """Return a series' exponentially smoothed level, or 0 if it has no recent sales."""
    weight = F.when(F.isnotnull("tamed"), F.pow(F.lit(decay), "age"))
    return F.coalesce(F.exp(F.sum(weight * F.col("tamed")) / F.sum(weight)), F.lit(0.0))


def choose_decay(history_df: DataFrame, horizon: int) -> float:
    """Return the decay with the lowest backtest error on the last ``horizon`` closed periods."""
    actual = F.median(F.when(F.col("age") < horizon, F.col("closed_gsv")))
    errors = (
        _clip_outliers(history_df, origin=horizon)
        .groupBy(*PRICE_SERIES_KEY)
        .agg(
            F.array(
                *(F.abs(_smoothed_level(decay) - actual) for decay in DECAYS)
            ).alias("miss")
        )
        .agg(*(F.sum(F.col("miss")[index]) for index in range(len(DECAYS))))
        .first()
    )
    return min(zip(DECAYS, errors), key=lambda candidate: round(candidate[1] or 0, 2))[
        0
    ]


def forecast_sales(
    closed_df: DataFrame, last_closed: str, horizon: int = 3
) -> DataFrame:
    """Forecast the periods after ``last_closed`` for each pair with a closed value in that period.

    Later closed values are returned alongside the forecast for evaluation only.
    """
    age = F.col("age")
    with_age_df = closed_df.filter(is_period_label("target_period")).withColumn(
        "age", label_to_ordinal(last_closed) - period_ordinal("target_period")
    )
    series_df = with_age_df.filter(age >= -horizon)
    decay = choose_decay(series_df.filter(age >= 0), horizon)
    forecast_structs = (
        F.struct(
            F.lit(shift_period(last_closed, step)).alias("target_period"),
            F.round(_smoothed_level(decay), 2).alias("forecast_gsv"),
            F.max(F.when(age == -step, F.col("closed_gsv"))).alias("closed_gsv"),
        )
        for step in range(1, horizon + 1)
    )
    return (
        _clip_outliers(series_df, origin=0)
        .groupBy(*PRICE_SERIES_KEY)
        .agg(
            F.array(*forecast_structs).alias("ahead"),
            F.bool_or(age == 0).alias("active"),
        )
        .filter("active")
        .select(*PRICE_SERIES_KEY, F.inline("ahead"))
    )


def forecast_gsv(
    warehouse: Warehouse, last_closed: str, now: datetime | None = None
) -> DataFrame:
    """Forecast sales three periods ahead, write the forecast and add it to the file registry."""
    validate_label(last_closed)
    spark = warehouse.spark
    output_dir = warehouse.root / f"forecasts/{last_closed}"
    closed_df = materialize(
        closed_values(warehouse.read(TARGET_LANDING), PRICE_SERIES_KEY)
    )
    forecast_df = materialize(forecast_sales(closed_df, last_closed))
    export = publish_export(
        output_dir, forecast_df, lambda df: df.write.format("parquet")
    )

    export_name = export.qualified()
    entry_df = FILE_REGISTRY.of_rows(
        spark, [(export_name, rules.FORECAST_FILE, now or datetime.now())]
    )
    warehouse.open(FILE_REGISTRY).append(entry_df, Batch(export_name))
    return spark.read.schema(forecast_df.schema).parquet(literal_path(export.path))


def rehearse_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``forecast_gsv`` on the worked example's backtest snapshot, in a scratch directory."""
    return forecast_gsv(
        Warehouse.scratch(spark, data_dir), example.BACKTEST_SNAPSHOT, example.NOW
    )
