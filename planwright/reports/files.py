"""Catalogs of files generated by runs and uploaded by planners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import rules
from planwright.operators.actions import filter_actions
from planwright.operators.joins import lookup_join
from planwright.operators.ordering import asof_join_backward
from planwright.sources import schemas
from planwright.sources.warehouse import read_table

FOLDER_KEY = ["pillar", "fiscal_year", "period"]
FILES_PER_PAGE = 10_000


def _collect_file_names(files: DataFrame, keys: list[str]) -> DataFrame:
    # collect_list drops nulls, so count the null file names and prepend them to the array.
    null_names = F.array_repeat(
        F.lit(None), F.count_if(F.isnull("file_name")).cast("int")
    )
    return files.groupBy(*keys).agg(
        F.concat(null_names, F.sort_array(F.collect_list("file_name"))).alias("files"),
        F.count("*").alias("file_count"),
    )


def build_file_catalog(files: DataFrame) -> DataFrame:
    """Collect sorted file names per pillar, year and period, including duplicates and nulls.

    Each array is a single value and must fit in one task. ``paginate_files`` has no such limit.
    """
    return _collect_file_names(files, FOLDER_KEY)


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all generated files by pillar, fiscal year and period."""
    return build_file_catalog(read_table(spark, data_dir, schemas.GENERATED_FILE))


def paginate_files(files: DataFrame, page_size: int = FILES_PER_PAGE) -> DataFrame:
    """Split the catalog into pages of about ``page_size`` names to support folders of any size.

    Each name appears once, with its count in ``copies``. Names are assigned to pages by hash, so
    pages are built independently of each other.
    """
    name_counts = files.groupBy(*FOLDER_KEY, "file_name").agg(
        F.count("*").alias("copies")
    )
    page_counts = name_counts.groupBy(*FOLDER_KEY).agg(
        F.ceil(F.count("*") / page_size).alias("pages")
    )
    page = F.pmod(F.xxhash64("file_name"), F.col("pages")) + 1
    return (
        lookup_join(name_counts, page_counts, FOLDER_KEY)
        .groupBy(*FOLDER_KEY, page.alias("page"), "pages")
        .agg(
            F.sort_array(F.collect_list(F.struct("file_name", "copies"))).alias(
                "files"
            ),
            F.sum("copies").alias("file_count"),
        )
    )


def file_catalog_pages(
    spark: SparkSession, data_dir: str, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """List all generated files in pages of bounded size, regardless of the count per period."""
    return paginate_files(
        read_table(spark, data_dir, schemas.GENERATED_FILE), page_size
    )


def nest_catalog(catalog: DataFrame) -> DataFrame:
    """Nest ``years``, ``periods`` and ``files`` into one document per pillar, sorted ascending."""
    return (
        catalog.groupBy("pillar", "fiscal_year")
        .agg(F.sort_array(F.collect_list(F.struct("period", "files"))).alias("periods"))
        .groupBy("pillar")
        .agg(
            F.sort_array(F.collect_list(F.struct("fiscal_year", "periods"))).alias(
                "years"
            )
        )
    )


def file_catalog_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pillar's generated files as one nested document."""
    return nest_catalog(file_catalog(spark, data_dir))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per pillar, breaking ties by greatest name, then year, then period."""
    latest_file = F.max(F.struct("inserted_at", "file_name", "fiscal_year", "period"))
    return (
        files.dropna(subset=["pillar", "inserted_at"])
        .groupBy("pillar")
        .agg(latest_file.alias("newest"))
        .select("pillar", "newest.*")
        .select(*FOLDER_KEY, "inserted_at", "file_name")
    )


def latest_file_per_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pillar's latest generated file."""
    return get_latest_files(read_table(spark, data_dir, schemas.GENERATED_FILE))


def _filter_forecasts(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("kind") == rules.FORECAST_FILE).select(
        "file_name", "inserted_at"
    )


def get_latest_forecast(registry: DataFrame) -> DataFrame:
    """Return the latest registered forecast file, breaking ties by greatest name. Empty if none."""
    return (
        _filter_forecasts(registry)
        .orderBy(F.desc("inserted_at"), F.desc("file_name"))
        .limit(1)
    )


def latest_forecast_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered sales forecast file."""
    return get_latest_forecast(read_table(spark, data_dir, schemas.FILE_REGISTRY))


def trace_lineage(
    files: DataFrame, registry: DataFrame, actions: DataFrame
) -> DataFrame:
    """Join each file to the latest forecast and its pillar's sales upload as of ``inserted_at``."""
    generated = files.select("pillar", "file_name", "inserted_at")
    forecasts = _filter_forecasts(registry).toDF("forecast_file", "forecast_at")
    uploads = filter_actions(actions, rules.SALES_UPLOAD).select(
        "pillar", F.col("created_at").alias("upload_at")
    )
    forecast_as_of = asof_join_backward(
        generated, [], "inserted_at", forecasts, "forecast_at"
    )
    upload_as_of = asof_join_backward(
        generated, ["pillar"], "inserted_at", uploads, "upload_at"
    )
    lineage = lookup_join(generated, forecast_as_of, ["inserted_at"])
    lineage = lookup_join(lineage, upload_as_of, ["pillar", "inserted_at"])
    return lineage.select(
        *generated.columns, "forecast_file", "forecast_at", "upload_at"
    )


def generated_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each generated file to the forecast and sales upload current at generation time."""
    return trace_lineage(
        read_table(spark, data_dir, schemas.GENERATED_FILE),
        read_table(spark, data_dir, schemas.FILE_REGISTRY),
        read_table(spark, data_dir, schemas.ACTION_LOG),
    )
