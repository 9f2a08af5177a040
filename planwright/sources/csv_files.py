"""The CSV dialect used for uploads and plan sheets.

Files are UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal, and
whitespace is preserved. An unquoted empty field is null, while ``""`` is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.format("csv")
    return writer.options(**_DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def csv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    # Spark reads any field matching nullValue as null, even if quoted. A random sentinel that
    # appears in no file ensures that only unquoted empty fields become null.
    reader = spark.read.format("csv").schema(schema)
    return reader.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
