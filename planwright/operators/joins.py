"""Null-safe equi-joins.

These also handle skewed keys. Adaptive query execution splits a skewed join only if it does not
share its partitioning with an upstream or downstream aggregate, as a plain join on the grouping
keys would. The null-safe comparison gives the join its own partitioning. If null keys must not
match, drop them from the right DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which has one or a few rows per key, to ``df``."""
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other_df``."""
    return lookup_join(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not occur in ``other_df``."""
    return lookup_join(df, other_df.select(*keys), keys, "left_anti")


def replace_matching(
    df: DataFrame, scope_df: DataFrame, keys: Sequence[str], replacements_df: DataFrame
) -> DataFrame:
    """Remove the rows whose keys occur in ``scope_df`` and append ``replacements_df``."""
    return anti_join(df, scope_df, keys).unionByName(replacements_df)
