"""Helpers for adding columns to a DataFrame with arbitrary existing column names.

All operators handle name collisions the same way: a result column replaces an input column of the
same name, and all other input columns pass through unchanged.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from planwright.llm.memory import release_freed_memory
from planwright.sources.location import literal_path
from planwright.sources.scratch import materialize

DOCUMENT_INPUTS = ("doc_id", "text", "source")
SLICE_BYTES = 2 * 2**20
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        literal_path(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with small inputs."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` uses it inside array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def row_key_columns() -> list[Column]:
    """Return a composite key that identifies documents even with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if within the row and byte thresholds."""
    rows = materialize(rows)
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_rows, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    is_small = n_rows <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES
    return F.broadcast(rows) if is_small else rows


def unique_column_name(rows: DataFrame) -> str:
    """Return a name that no column name in ``rows`` equals or starts with."""
    return "_" * (1 + max(map(len, rows.columns)))


def null_safe_join(
    rows: DataFrame, keys: Sequence[Column], values: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``keys`` to the leading columns of ``values`` and add its remaining columns.

    Null keys compare equal. ``values`` is broadcast if small. Otherwise both sides are shuffled for
    this join alone, which lets adaptive query execution split a skewed key across tasks. The join
    keys are computed first, so text that is only hashed is not shuffled.
    """
    value_cols = values.columns[len(keys) :]
    temp_cols = [
        f"{unique_column_name(rows)}{index}" for index in range(len(values.columns))
    ]
    left_keys = {f"{name}key": key for name, key in zip(temp_cols, keys)}
    on = [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(left_keys, temp_cols)
    ]
    joined = rows.withColumns(left_keys).join(
        broadcast_if_small(values.toDF(*temp_cols)), on, how
    )
    joined = joined.drop(*value_cols, *left_keys, *temp_cols[: len(keys)])
    return joined.withColumnsRenamed(dict(zip(temp_cols[len(keys) :], value_cols)))


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], verdict: Column
) -> DataFrame:
    """Return the documents, unchanged, whose operator output satisfies ``verdict``."""
    safe_names = [
        name if name.lower() in DOCUMENT_INPUTS else f"extra{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*safe_names))
        .where(verdict)
        .select(*safe_names)
        .toDF(*docs.columns)
    )


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of ``schema``, computed in Python from Arrow arrays of ``inputs``.

    ``compute`` receives batches sized to a few megabytes of the first input, and returns one
    sequence per new column. Columns named in ``drop`` are excluded from the result.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    excluded = {name.lower() for name in [*new_schema.names, *drop]}
    retained = {
        i: name for i, name in enumerate(rows.columns) if name.lower() not in excluded
    }
    input_cols = [f"input{i}" for i in range(len(inputs))]
    passthrough = [f"column{i}" for i in retained]
    aliased = rows.select(*inputs, "*").toDF(
        *input_cols, *(f"column{i}" for i in range(len(rows.columns)))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, input_cols[0]):
            results = compute(*batch.select(input_cols).columns)
            arrays = [
                pa.array(values, dtype) for values, dtype in zip(results, arrow_types)
            ]
            release_freed_memory()
            yield pa.record_batch(
                batch.select(passthrough).columns + arrays,
                passthrough + new_schema.names,
            )

    output_schema = StructType(
        aliased.select(*passthrough).schema.fields + new_schema.fields
    )
    computed = aliased.select(*input_cols, *passthrough).mapInArrow(
        process_batches, output_schema
    )
    return computed.toDF(*retained.values(), *new_schema.names)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_sizes = length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // size
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
