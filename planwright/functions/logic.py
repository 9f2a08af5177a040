"""Null-safe boolean helpers for SQL's three-valued logic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false, so that the condition and its negation cover all rows."""
    return F.coalesce(condition, F.lit(False))
