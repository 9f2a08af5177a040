"""Data quality checks for mistyped keys and amounts, and sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwright.functions.digests import row_digest
from planwright.operators.medians import with_median
from planwright.operators.spellings import find_spelling_variants
from planwright.sources import schemas
from planwright.sources.warehouse import read_table

PRODUCT_KEY = ["customer", "category_code", "bag_size"]
OUTLIER_MIN_ROWS = 8
OUTLIER_DEVIATIONS = 10


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pillar and customer keys that fail to match because of inconsistent spelling."""
    return find_spelling_variants(
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.PRODUCT_PRICE),
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
        read_table(spark, data_dir, schemas.ACTION_LOG),
    )


def find_outliers(landing: DataFrame) -> DataFrame:
    """Return rows more than ten median absolute deviations from their product's median GSV.

    The medians are exact, and large product groups are distributed across many tasks.
    """
    targets = landing.filter(F.isnotnull("gsv")).select(
        "snapshot_period", "pillar", *PRODUCT_KEY, "target_period", "gsv"
    )
    scored = with_median(targets, PRODUCT_KEY, "gsv", "median_gsv")
    scored = scored.withColumn("deviation", F.abs(F.col("gsv") - F.col("median_gsv")))
    mad = F.col("mad")
    return (
        with_median(scored, PRODUCT_KEY, "deviation", "mad")
        .filter((F.col("group_rows") >= OUTLIER_MIN_ROWS) & (mad > 0))
        .filter(F.col("deviation") > mad * OUTLIER_DEVIATIONS)
        .select(
            *targets.columns, F.col("median_gsv").cast("double"), mad.cast("double")
        )
    )


def target_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag per-product GSV outliers in the landing table, such as amounts entered in cents."""
    return find_outliers(read_table(spark, data_dir, schemas.TARGET_LANDING))


def draw_weighted_sample(integrated: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows per slice without replacement, weighted by GSV.

    Each row gets an exponentially distributed sort key (``arrival``) with its GSV as the rate,
    and the smallest keys are selected (Efraimidis and Spirakis, 2006). Keys are derived from a
    row hash, so the sample is deterministic regardless of row order or task retries. Among
    duplicate rows only the ``size`` smallest keys matter, so these are generated directly as
    cumulative sums of exponential spacings.
    """
    stratum_keys = ["snapshot_period", "pillar"]
    sample_cols = ["customer", "category_code", "target_period", "gsv"]
    population = integrated.dropna(subset=stratum_keys).filter(F.col("gsv") > 0)
    totals = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows"), F.sum("gsv").alias("stratum_gsv")
    )

    def draw_spacing(index: int):
        bits = F.shiftrightunsigned(F.xxhash64("identity", F.lit(index)), 12)
        rate = F.col("gsv").cast("double") * (F.col("count") - index)
        return F.when(
            F.col("copy") >= index, -F.log((bits + 0.5) / 2**52) / rate
        ).otherwise(0)

    row_hash = F.xxhash64(F.lit(seed), row_digest(stratum_keys + sample_cols))
    duplicate_index = F.explode(F.sequence(F.lit(0), F.least("count", F.lit(size)) - 1))
    rank_window = Window.partitionBy(*stratum_keys).orderBy("arrival", *sample_cols)
    sampled = (
        population.groupBy(*stratum_keys, *sample_cols)
        .count()
        .select("*", row_hash.alias("identity"), duplicate_index.alias("copy"))
        .withColumn("arrival", sum(map(draw_spacing, range(size))))
        .withColumn("draw_no", F.row_number().over(rank_window))
        .filter(F.col("draw_no") <= size)
    )
    return sampled.select(*stratum_keys, "draw_no", *sample_cols).join(
        totals, stratum_keys
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, GSV-weighted sample of each slice's promoted rows for manual review."""
    return draw_weighted_sample(
        read_table(spark, data_dir, schemas.TARGET_INTEGRATED), size, seed
    )
