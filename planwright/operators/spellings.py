"""Detect and standardize key spellings that differ only in case or leading and trailing spaces."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.operators.joins import lookup_join
from planwright.rules import GATE_SCOPES, PROMOTION

# String columns compared during promotion. Each is treated as a separate domain.
PERIOD_KEYS = ("period", "target_period", "snapshot_period", "share_period")
PROMOTION_KEYS = ("pillar", "customer", "category_code", "product_type", *PERIOD_KEYS)
_NORMALIZED_PERIOD_PATTERN = r"^([0-9]{4}p[0-9]{2}|p[0-9]{2}(y[0-9]{2})?)\z"


def extract_spellings(rows: DataFrame, **columns: str) -> DataFrame:
    """Unpivot each ``domain=column`` pair into ``domain`` and ``spelling`` rows."""
    aliased = rows.select(
        *(F.col(name).alias(domain) for domain, name in columns.items())
    )
    return aliased.unpivot([], list(columns), "domain", "spelling")


def count_spellings(*occurrences: DataFrame) -> DataFrame:
    """Return each spelling's ``row_count``, variant count (``spellings``) and most common variant."""
    counts = (
        reduce(DataFrame.union, occurrences)
        .filter(F.isnotnull("spelling"))
        .groupBy("domain", "spelling")
        .agg(
            F.lower(F.trim("spelling")).alias("folded"), F.count("*").alias("row_count")
        )
    )
    most_common = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    variant_groups = counts.groupBy("domain", "folded").agg(
        F.count("*").alias("spellings"), most_common.alias("preferred")
    )
    return lookup_join(counts, variant_groups, ["domain", "folded"], "inner")


def find_spelling_variants(
    landing: DataFrame, prices: DataFrame, mapping: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return each pillar or customer ``spelling`` that has variants, with the ``preferred`` one."""
    counts = count_spellings(
        extract_spellings(landing, pillar="pillar", customer="customer"),
        extract_spellings(prices, customer="customer"),
        extract_spellings(mapping, pillar="account"),
        extract_spellings(actions, pillar="account"),
    )
    return counts.filter(F.col("spellings") > 1).drop("spellings")


def promotion_keys(rows: DataFrame) -> list[str]:
    return [name for name in PROMOTION_KEYS if name in rows.columns]


def find_noncanonical_spellings(
    keyed_dfs: list[DataFrame], account_dfs: list[DataFrame]
) -> DataFrame:
    """Find spellings to replace, preferring the business rules' spelling, then the most common."""
    counts = count_spellings(
        *(
            extract_spellings(df, **{key: key for key in promotion_keys(df)})
            for df in keyed_dfs
        ),
        *(extract_spellings(df, pillar="account") for df in account_dfs),
    )
    resolved = counts.withColumn(
        "preferred", F.coalesce(_declared_spelling(), "preferred")
    )
    return resolved.filter(F.col("spelling") != F.col("preferred"))


def standardize_spellings(rows: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace each promotion key value in ``rows`` with its preferred spelling."""
    for domain in promotion_keys(rows):
        lookup = replacements.filter(F.col("domain") == domain)
        joined = lookup_join(
            rows, lookup.select(F.col("spelling").alias(domain), "preferred"), [domain]
        )
        rows = joined.withColumn(domain, F.coalesce("preferred", domain)).drop(
            "preferred"
        )
    return rows


def _declared_spelling() -> Column:
    domain = F.col("domain")
    normalized = F.col("folded")
    spellings_by_domain = {
        "pillar": [
            PROMOTION.split_pillar,
            *(name for scope in GATE_SCOPES for name in scope.members),
        ],
        "customer": [PROMOTION.split_customer, PROMOTION.remainder_customer],
        "product_type": [*PROMOTION.priced_types, *PROMOTION.passed_types],
    }
    declared = F.when(
        domain.isin(*PERIOD_KEYS) & normalized.rlike(_NORMALIZED_PERIOD_PATTERN),
        F.upper(normalized),
    )
    for key, spellings in spellings_by_domain.items():
        for spelling in spellings:
            declared = declared.when(
                (domain == key) & (normalized == spelling.lower()), spelling
            )
    return declared
