"""Segment customers by the seasonality of their closed sales, for phasing targets."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.amounts import safe_divide
from planwright.functions.periods import is_closing_period, shift_period
from planwright.rules import PERIODS_PER_YEAR
from planwright.session import run_concurrently
from planwright.sources import schemas
from planwright.sources.scratch import materialize
from planwright.sources.warehouse import Warehouse

# k-means|| initialisation favours outlying customers; random initialisation does not.
KMEANS_INITS = [(mode, seed) for mode in ("k-means||", "random") for seed in range(3)]
# Quality thresholds: maximum unexplained variance ratio and minimum customer share per segment.
MAX_SPREAD_LEFT, MIN_SEGMENT_SHARE = 0.8, 0.02
PROFILES = schemas.unpartitioned(
    "segment_profiles",
    segment="int",
    customers="bigint",
    periods="array<string>",
    mean_profile="array<double>",
)


def seasonal_profiles(landing_df: DataFrame, periods: list[str]) -> DataFrame:
    """Return period shares of ``year_gsv`` for customers with positive closed GSV in all periods."""
    target_period = F.col("target_period")
    period_totals = F.array(
        *(F.sum(F.when(target_period == period, F.col("gsv"))) for period in periods)
    )
    profile = F.transform("sums", lambda amount: safe_divide(amount, F.col("year_gsv")))
    return (
        landing_df.filter(
            is_closing_period() & target_period.isin(periods) & F.isnotnull("customer")
        )
        .groupBy("customer")
        .agg(F.sum("gsv").alias("year_gsv"), period_totals.alias("sums"))
        .filter(F.forall("sums", lambda amount: amount > 0))
        .select("customer", "year_gsv", profile.alias("profile"))
    )


def assign_segments(profiles_df: DataFrame, segments: int) -> DataFrame:
    """Assign each profile a ``segment`` using k-means.

    The result depends on the random initialisation, so several are tried. Among models that explain
    enough variance, the one with the fewest undersized segments is selected, with ties broken by
    training cost. A customer with an extreme data entry error may still form a singleton segment.
    """
    if len(profiles_df.select("profile").distinct().take(2)) < 2:
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(init_mode: str, seed: int) -> KMeansModel:
        kmeans = KMeans(k=segments, predictionCol="segment", maxIter=100)
        return kmeans.setInitMode(init_mode).setSeed(seed).fit(features_df)

    by_period = profiles_df.select(F.posexplode("profile")).groupBy("pos")
    sum_squares_df = by_period.agg((F.var_pop("col") * F.count("*")).alias("squares"))
    total_sum_squares = sum_squares_df.agg(F.sum("squares")).first()[0]

    def selection_key(model: KMeansModel) -> tuple:
        sizes = model.summary.clusterSizes
        cost = model.summary.trainingCost
        n_undersized = sum(size < MIN_SEGMENT_SHARE * sum(sizes) for size in sizes)
        return max(cost, MAX_SPREAD_LEFT * total_sum_squares), n_undersized, cost

    models = run_concurrently(
        profiles_df.sparkSession, *(partial(fit_kmeans, *init) for init in KMEANS_INITS)
    )
    return min(models, key=selection_key).transform(features_df).drop("features")


def customer_segments(
    warehouse: Warehouse, last_period: str, segments: int = 4
) -> DataFrame:
    """Cluster customers by their seasonal sales profile for the year ending in ``last_period``.

    Each segment's mean profile is saved to ``segment_profiles``. Returns each customer's segment
    and its Euclidean distance from that mean.
    """
    periods = [
        shift_period(last_period, -age) for age in reversed(range(PERIODS_PER_YEAR))
    ]
    profiles_df = materialize(
        seasonal_profiles(warehouse.read(schemas.TARGET_LANDING), periods)
    )
    assigned_df = assign_segments(profiles_df, segments)

    centroid = F.array(
        *(F.avg(F.col("profile")[index]) for index in range(len(periods)))
    )
    centroids_df = assigned_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.lit(periods).alias("periods"),
        centroid.alias("mean_profile"),
    )
    profiles_table = warehouse.open(PROFILES)
    profiles_table.overwrite(centroids_df)

    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    broadcast_centroids_df = F.broadcast(profiles_table.read())
    return assigned_df.join(broadcast_centroids_df, "segment").select(
        "customer", "year_gsv", "segment", distance.alias("distance")
    )


def rehearse_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``customer_segments`` for the year before the worked example's snapshot."""
    return customer_segments(
        Warehouse.scratch(spark, data_dir), shift_period(example.SNAPSHOT, -1)
    )
