"""Build the workbook that a generate run produces for each pillar.

Each workbook has a cover sheet, then one tab per view in the pillar's account mapping, in display
order. A standard view aggregates the whole pillar. Any other tab is named after a customer and
shows that customer's plan, or is empty if it has none. Customers without their own tab go to a
final catch-all tab, so the customer tabs together always cover the whole plan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from planwright import example
from planwright.functions.periods import validate_label
from planwright.operators.joins import lookup_join, semi_join
from planwright.operators.ordering import with_running_aggregates
from planwright.plans.sheets import AMOUNT_COLUMNS, register_files, pivot_periods
from planwright.reports.files import get_latest_forecast
from planwright.rules import STANDARD_VIEWS
from planwright.sources import schemas
from planwright.sources.exports import (
    folder_name,
    repartition_by_folder,
    list_files,
    publish_export,
)
from planwright.sources.scratch import materialize
from planwright.sources.spreadsheets import (
    number_cell,
    sheet_row,
    text_cell,
    workbook_writer,
    worksheet,
)
from planwright.sources.warehouse import Warehouse

# The final catch-all tab has a null tab_name.
TAB_KEY = ["pillar", "tab_name"]
LAST_TAB_TITLE = "Other customers"
LABEL_COLUMNS = ["customer", "category_code", "fiscal_year"]

# Larger pillars are split into volumes (separate files) so each opens easily and fits in a task.
ROWS_PER_VOLUME = 20_000


def build_tab_rows(sheets: DataFrame, views: DataFrame) -> DataFrame:
    """Build all tab rows, adding a ``blank`` placeholder per mapped tab to preserve empty tabs."""
    tab = F.col("tab_name")
    is_standard = tab.isin(*STANDARD_VIEWS)
    customer_tabs = views.filter(~is_standard).select(*TAB_KEY, tab.alias("customer"))
    by_customer = lookup_join(sheets, customer_tabs, ["pillar", "customer"])

    def label_or_null(label: str) -> Column:
        views_with_label = [
            view for view, labels in STANDARD_VIEWS.items() if label in labels
        ]
        return F.when(tab.isin(views_with_label), F.col(label)).alias(label)

    by_view = (
        lookup_join(
            sheets, views.filter(is_standard).select(*TAB_KEY), ["pillar"], "inner"
        )
        .groupBy(
            *TAB_KEY,
            label_or_null("customer"),
            label_or_null("category_code"),
            "fiscal_year",
        )
        .agg(
            *(F.sum(name).cast("decimal(35,6)").alias(name) for name in AMOUNT_COLUMNS)
        )
    )
    mapped_tabs = semi_join(
        views.select(*TAB_KEY), sheets.select("pillar").distinct(), ["pillar"]
    )
    placeholders = mapped_tabs.withColumn("blank", F.lit(True))
    return by_customer.unionByName(by_view).unionByName(
        placeholders, allowMissingColumns=True
    )


def assign_volumes(
    rows: DataFrame, views: DataFrame, rows_per_volume: int
) -> DataFrame:
    """Add ``tab_no`` and ``volume``, splitting oversized tabs across volumes in row order."""
    is_catch_all = F.isnull("tab_name").alias("last")
    tabs = lookup_join(rows.groupBy(*TAB_KEY).count(), views, TAB_KEY).withColumns(
        {"place": F.struct(is_catch_all, "sort_index", "tab_name"), "one": F.lit(1)}
    )
    tab_bucket = F.struct(
        is_catch_all,
        "sort_index",
        F.left(F.col("tab_name"), F.lit(2)).alias("initials"),
    )
    totals = {"tab_no": (F.sum, "one"), "ends_at": (F.sum, "count")}
    numbered_tabs = with_running_aggregates(
        tabs, ["pillar"], "place", tab_bucket, totals
    ).select(*TAB_KEY, "count", *totals)

    sort_key = F.struct(*LABEL_COLUMNS, "blank")
    keyed_rows = rows.withColumns(
        {"line": sort_key, "one": F.isnull("blank").cast("int")}
    )
    row_bucket = F.left(F.col("customer"), F.lit(4))
    numbered_rows = with_running_aggregates(
        keyed_rows,
        TAB_KEY,
        "line",
        row_bucket,
        {"above": (F.sum, "one")},
        inclusive=False,
    )

    first_volume = F.floor((F.col("ends_at") - F.col("count")) / rows_per_volume) + 1
    offset = F.when(F.col("blank"), 0).otherwise(
        F.floor(F.zeroifnull("above") / rows_per_volume)
    )
    volume = (first_volume + offset).alias("volume")
    return lookup_join(numbered_rows, numbered_tabs, TAB_KEY).select(
        *rows.columns, "tab_no", volume
    )


def _volume_folder() -> Column:
    return F.concat_ws("-", folder_name("pillar"), "volume").alias("folder")


def _sheet_columns(sheet_no: Column, title: Column, content: Column) -> list[Column]:
    return [
        _volume_folder(),
        sheet_no.alias("sheet_no"),
        *worksheet(sheet_no, title, content),
    ]


def _caption_row(name: str, value: Column) -> Column:
    return sheet_row(text_cell(F.lit(name)), text_cell(value))


def _build_tab_sheets(rows: DataFrame) -> DataFrame:
    def build_row(values: Column) -> Column:
        label_cells = (text_cell(values[name]) for name in LABEL_COLUMNS)
        return sheet_row(
            *label_cells, *(number_cell(values[name]) for name in AMOUNT_COLUMNS)
        )

    header = F.struct(
        F.transform(F.lit(LABEL_COLUMNS + AMOUNT_COLUMNS), text_cell).alias("Cell")
    )
    content = F.concat(
        F.array(_caption_row("Tab", F.col("title")), header),
        F.transform("body", build_row),
    )
    body = F.collect_list(
        F.when(F.isnull("blank"), F.struct(*LABEL_COLUMNS, *AMOUNT_COLUMNS))
    )
    return (
        rows.groupBy("pillar", "volume", "tab_no", "title")
        .agg(F.sort_array(body).alias("body"))
        .select(_sheet_columns(F.col("tab_no"), F.col("title"), content))
    )


def _build_cover_sheets(rows: DataFrame) -> DataFrame:
    fields = {
        "Pillar": "pillar",
        "Snapshot": "snapshot_period",
        "Volume": "volume",
        "Forecast file": "forecast_file",
    }
    content = F.array(
        *(_caption_row(caption, F.col(name)) for caption, name in fields.items())
    )
    volumes = rows.select(*fields.values()).distinct()
    return volumes.select(_sheet_columns(F.lit(0), F.lit("Cover"), content))


def _volume_writer(rows: DataFrame) -> DataFrameWriter:
    worksheets = repartition_by_folder(
        _build_cover_sheets(rows).union(_build_tab_sheets(rows)), order=["sheet_no"]
    )
    return workbook_writer(worksheets.drop("sheet_no")).partitionBy("folder")


def generate_workbooks(
    warehouse: Warehouse,
    snapshot: str,
    pillars: list[str] | None = None,
    rows_per_volume: int = ROWS_PER_VOLUME,
    now: datetime | None = None,
) -> DataFrame:
    """Write and register a snapshot's workbooks for the given pillars, or all that have a plan.

    Unchanged workbooks are neither written nor registered again. Returns their table of
    contents: one row per tab and volume, with its row count, total GSV and file name.
    """
    validate_label(snapshot)
    targets = warehouse.read_snapshot(schemas.TARGET_INTEGRATED, snapshot)
    if pillars is not None:
        targets = targets.filter(F.col("pillar").isin(pillars))
    views = (
        warehouse.read(schemas.ACCOUNT_MAPPING)
        .dropna(subset=["account", "tab_name"])
        .groupBy(F.col("account").alias("pillar"), "tab_name")
        .agg(F.min("sort_index").alias("sort_index"))
    )
    forecast = get_latest_forecast(warehouse.read(schemas.FILE_REGISTRY)).select(
        "file_name"
    )
    headings = {
        "title": F.coalesce("tab_name", F.lit(LAST_TAB_TITLE)),
        "snapshot_period": F.lit(snapshot),
        "forecast_file": forecast.scalar(),
    }
    tab_rows = materialize(build_tab_rows(materialize(pivot_periods(targets)), views))
    rows = materialize(
        assign_volumes(tab_rows, views, rows_per_volume).withColumns(headings)
    )

    export = publish_export(
        warehouse.root / f"workbooks/{snapshot}", rows, _volume_writer
    )
    measures = {
        "row_count": F.count_if(F.isnull("blank")),
        "gsv": F.sum("total").cast("decimal(35,6)"),
    }
    contents = (
        rows.groupBy("pillar", "volume", "tab_no", "title", _volume_folder())
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(list_files(export), "folder")
        .drop("folder")
    )
    register_files(warehouse, contents, snapshot, now)
    return contents


def dry_run_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``generate_workbooks`` for the example snapshot, writing to a scratch folder.

    File names are dropped from the result because they vary with the scratch folder.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    return generate_workbooks(warehouse, example.SNAPSHOT, now=example.NOW).drop(
        "file_name"
    )
