"""Price list models: price index, price elasticity and imputation of missing prices."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright.functions.amounts import safe_divide
from planwright.functions.periods import is_period_label, period_ordinal
from planwright.operators.joins import lookup_join
from planwright.operators.medians import group_medians
from planwright.operators.targets import period_prices, priced_sales
from planwright.sources import schemas
from planwright.sources.schemas import PRICE_SERIES_KEY
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import read_table

PRICE_INDEX = schemas.unpartitioned(
    "price_index", price_period="string", pairs="bigint", price_index="double"
)

INDEX_TOLERANCE = 1e-13

# Prior weights, in pseudo-observations, that shrink effects with little data towards zero.
CATEGORY_PRIOR = 0.1
CUSTOMER_PRIOR = 0.5


def fit_price_index(prices_df: DataFrame) -> DataFrame:
    """Fit a price index (first period = 100) by regressing log price on pair and period effects.

    Demeaning log prices within each customer-category pair eliminates the pair fixed effects. This
    leaves one sparse least-squares equation per period, aggregated across the cluster. The system
    scales with the number of periods, not the number of prices.
    """
    observation = F.struct(
        period_ordinal("price_period").alias("at"), "price_period", "price"
    )
    series_df = materialize(
        period_prices(prices_df)
        .filter(is_period_label("price_period"))
        .groupBy(*PRICE_SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(observation)).alias("series"),
            F.avg(F.log("price")).alias("mean"),
        )
    )
    period_stats = (
        series_df.select(F.inline("series"), "mean")
        .groupBy("at", "price_period")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.log("price") - F.col("mean")).alias("excess"),
        )
        .toArrow()
        .sort_by("at")
    )
    earlier, later, weights = (
        column.to_numpy()
        for column in _period_pair_weights(series_df).toArrow().columns
    )
    edge_indices = np.searchsorted(period_stats["at"].to_numpy(), [earlier, later])
    effects = _solve_period_effects(
        *edge_indices, weights, period_stats["excess"].to_numpy()
    )
    price_index = [
        None if np.isnan(effect) else 100 * float(np.exp(effect)) for effect in effects
    ]
    rows = zip(
        period_stats["price_period"].to_pylist(),
        period_stats["pairs"].to_pylist(),
        price_index,
    )
    return PRICE_INDEX.of_rows(prices_df.sparkSession, rows)


def _period_pair_weights(series_df: DataFrame) -> DataFrame:
    """Weight each pair of periods by their shared series, grouping series with the same periods."""
    patterns_df = series_df.groupBy(F.col("series.at").alias("pattern")).count()
    later_periods = F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    return (
        patterns_df.select("*", F.posexplode("pattern").alias("place", "earlier"))
        .select(
            "earlier",
            later_periods.alias("after"),
            (F.col("count") / F.size("pattern")).alias("weight"),
        )
        .withColumn("later", F.explode("after"))
        .groupBy("earlier", "later")
        .agg(F.sum("weight"))
    )


def _solve_period_effects(
    earlier: np.ndarray, later: np.ndarray, weights: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve for effects relative to the first period by conjugate gradient; NaN if disconnected."""
    n_periods = len(rhs)
    is_connected = np.arange(n_periods) == 0
    while (frontier := is_connected[earlier] != is_connected[later]).any():
        is_connected[earlier[frontier]] = is_connected[later[frontier]] = True
    is_free = is_connected & (np.arange(n_periods) > 0)
    degrees = np.bincount(earlier, weights, n_periods) + np.bincount(
        later, weights, n_periods
    )
    preconditioner = np.divide(1, degrees, out=np.zeros(n_periods), where=is_free)

    effects, residual = np.zeros(n_periods), rhs
    direction = preconditioner * residual
    error = initial_error = residual @ direction
    while error > INDEX_TOLERANCE**2 * initial_error:
        flows = weights * (direction[earlier] - direction[later])
        matvec = np.bincount(earlier, flows, n_periods) - np.bincount(
            later, flows, n_periods
        )
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / prev_error * direction
    return np.where(is_connected, effects, np.nan)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index per period, unaffected by pairs entering or leaving the list."""
    return fit_price_index(read_table(spark, data_dir, schemas.PRODUCT_PRICE))


def fit_elasticity(landing_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Regress log volume on log price per category, with an intercept for each customer."""
    log_price = F.log("price")
    log_volume = F.log(safe_divide(F.col("closed_gsv"), F.col("price")))
    price_varies = F.min("price") != F.max("price")
    return (
        priced_sales(landing_df, prices_df)
        .filter(F.col("closed_gsv") > 0)
        .groupBy(*PRICE_SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.when(price_varies, F.regr_sxy(log_volume, log_price)).alias(
                "covariation"
            ),
            F.when(price_varies, F.regr_sxx(log_volume, log_price)).alias("variation"),
        )
        .groupBy("category_code")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("customers"),
            safe_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from within-customer variation."""
    return fit_elasticity(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.PRODUCT_PRICE),
    )


def estimate_prices(landing_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return each landed pair's median ``known_price`` and an estimate based on other pairs.

    The estimate is the category's typical price multiplied by the customer's price premium in its
    other categories. All means are leave-one-out, so the estimates for priced pairs give an
    out-of-sample measure of the accuracy for unpriced pairs.
    """
    valid_prices_df = prices_df.filter(F.col("price") > 0).dropna(
        subset=PRICE_SERIES_KEY
    )
    medians_df = group_medians(
        valid_prices_df, PRICE_SERIES_KEY, "price", "known_price"
    )
    landed_df = (
        landing_df.select(*PRICE_SERIES_KEY, F.lit(True).alias("landed"))
        .dropna()
        .distinct()
    )
    pairs_df = materialize(
        landed_df.join(medians_df, PRICE_SERIES_KEY, "full").withColumn(
            "level", _to_decimal(F.log("known_price"))
        )
    )

    def sum_and_count(value_col: str, stats_col: str) -> Column:
        return F.struct(
            F.sum(value_col).alias("total"), F.count(value_col).alias("count")
        ).alias(stats_col)

    def leave_one_out(stats_col: str, value_col: str) -> tuple[Column, Column]:
        total = F.zeroifnull(f"{stats_col}.total") - F.zeroifnull(value_col)
        return total.cast("double"), F.col(f"{stats_col}.count") - F.isnotnull(
            value_col
        ).cast("int")

    category_stats_df = pairs_df.groupBy("category_code").agg(
        sum_and_count("level", "in_category")
    )
    category_total, category_count = leave_one_out("in_category", "level")
    premiums_df = lookup_join(
        pairs_df, category_stats_df, ["category_code"]
    ).withColumn(
        "premium",
        _to_decimal(F.col("level") - safe_divide(category_total, category_count)),
    )
    customer_stats_df = premiums_df.groupBy("customer").agg(
        sum_and_count("premium", "of_customer")
    )
    premium_total, premium_count = leave_one_out("of_customer", "premium")

    global_mean = safe_divide(*leave_one_out("overall", "level"))
    category_mean = (category_total + CATEGORY_PRIOR * global_mean) / (
        category_count + CATEGORY_PRIOR
    )
    premium = premium_total / (premium_count + CUSTOMER_PRIOR)
    return (
        lookup_join(premiums_df.filter("landed"), customer_stats_df, ["customer"])
        .withColumn("overall", pairs_df.agg(sum_and_count("level", "overall")).scalar())
        .select(
            *PRICE_SERIES_KEY,
            F.col("known_price").cast("double"),
            F.exp(category_mean + premium).alias("estimated_price"),
        )
    )


def _to_decimal(log_value: Column) -> Column:
    """Cast to decimal so that subtracting a pair's own term from a sum has no rounding error."""
    return log_value.cast("decimal(14,10)")


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, including estimates for priced pairs to evaluate accuracy."""
    return estimate_prices(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.PRODUCT_PRICE),
    )
