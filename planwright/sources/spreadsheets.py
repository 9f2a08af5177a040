"""Write workbooks in the XML Spreadsheet 2003 format, supported by Excel and LibreOffice.

A workbook is a single XML file with one element per sheet, so Spark's built-in XML writer can
produce it on the executors. These helpers build the nested structs that map to those elements.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

NAMESPACE = "urn:schemas-microsoft-com:office:spreadsheet"
MAX_SHEET_NAME = 31

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"
_INVALID_SHEET_NAME_CHARS = r"[\x00-\x1F￾￿\[\]:*?/\\']"


def _cell(cell_type: str, value: Column) -> Column:
    data = F.struct(F.lit(cell_type).alias("_ss:Type"), value.alias("_VALUE"))
    return F.struct(F.when(value.isNotNull(), data).alias("Data"))


def text_cell(value: Column) -> Column:
    return _cell(
        "String", F.regexp_replace(value.cast("string"), _INVALID_XML_CHARS, "�")
    )


def number_cell(value: Column) -> Column:
    return _cell("Number", value.cast("string"))


def sheet_row(*cells: Column) -> Column:
    return F.struct(F.array(*cells).alias("Cell"))


def worksheet(sheet_number: Column, title: Column, rows: Column) -> list[Column]:
    """Build the columns for a worksheet. The number prefix keeps truncated names unique."""
    name = F.concat_ws(
        " ", sheet_number, F.regexp_replace(title, _INVALID_SHEET_NAME_CHARS, "_")
    )
    return [
        F.left(name, F.lit(MAX_SHEET_NAME)).alias("_ss:Name"),
        F.struct(rows.alias("Row")).alias("Table"),
    ]


def workbook_writer(sheets_df: DataFrame) -> DataFrameWriter:
    """Return a writer that produces one workbook per output file, preserving sheet order."""
    return sheets_df.write.format("xml").options(
        rootTag=f'Workbook xmlns="{NAMESPACE}" xmlns:ss="{NAMESPACE}"',
        rowTag="Worksheet",
        validateName=False,
        indent="",
    )
