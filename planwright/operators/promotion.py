"""Promotion: transform landing targets into rows of the integrated plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.functions.amounts import volume_from_gsv
from planwright.functions.periods import is_future_period, share_period
from planwright.operators.joins import semi_join
from planwright.operators.spreading import prepare_shuffle_hash_join
from planwright.rules import PROMOTION, PromotionRules
from planwright.sources.schemas import PRICE_KEY, PRICE_SERIES_KEY, TARGET_INTEGRATED
from planwright.sources.scratch import BROADCAST_ROWS, materialize


def normalize_key(text: Column | str, rules: PromotionRules) -> Column:
    """Lowercase a string column for comparison if the rules are case-insensitive."""
    text = F.col(text) if isinstance(text, str) else text
    return F.lower(text) if rules.case_blind else text


def _is_one_of(column: str, values: tuple[str, ...], rules: PromotionRules) -> Column:
    return normalize_key(column, rules).isin(
        *(normalize_key(F.lit(value), rules) for value in values)
    )


def is_split_customer(rules: PromotionRules = PROMOTION) -> Column:
    return _is_one_of("customer", (rules.split_customer,), rules)


def is_split_row(rules: PromotionRules = PROMOTION) -> Column:
    """Return whether an integrated row belongs to the split customer or its remainder customer."""
    return _is_one_of(
        "customer", (rules.split_customer, rules.remainder_customer), rules
    )


def is_promoted(rules: PromotionRules = PROMOTION) -> Column:
    """Return whether a landing line is eligible for promotion. Treat a null result as false."""
    is_listed_type = _is_one_of(
        "product_type", rules.priced_types + rules.passed_types, rules
    )
    is_future = normalize_key("target_period", rules) > normalize_key(
        "snapshot_period", rules
    )
    return (
        is_future
        & F.isnotnull("customer")
        & (is_split_customer(rules) | is_listed_type)
    )


def is_priced(rules: PromotionRules = PROMOTION) -> Column:
    """Return whether a promoted line's volume is derived from the price list."""
    return is_split_customer(rules) | _is_one_of(
        "product_type", rules.priced_types, rules
    )


def loaded_with(
    pillar: Column, split: Column, rules: PromotionRules = PROMOTION
) -> Column:
    """Return whether loading ``pillar`` includes a landing line. ``split`` flags split lines."""
    matches_pillar = F.col("pillar") == pillar
    return F.when(pillar == rules.split_pillar, matches_pillar | split).otherwise(
        matches_pillar & ~split
    )


def replaced_with(
    pillar: Column, split: Column, rules: PromotionRules = PROMOTION
) -> Column:
    """Return whether loading ``pillar`` deletes a stored row. ``split`` flags split rows."""
    return (F.col("pillar") == pillar) | ((pillar == rules.split_pillar) & split)


def fate(rules: PromotionRules = PROMOTION) -> Column:
    """Classify a landing line by how it is promoted or why it is excluded."""
    future_outcome = (
        F.when(F.isnull("customer"), "no_customer")
        .when(is_split_customer(rules), "split")
        .when(is_priced(rules), "priced")
        .when(F.col("product_type").isin(*rules.passed_types), "passed")
        .otherwise("unlisted_type")
    )
    return F.when(is_future_period(), future_outcome).otherwise("not_future")


def landed_customer(rules: PromotionRules = PROMOTION) -> Column:
    """Return an integrated row's original customer, before any split."""
    customer = F.col("customer")
    return F.when(customer == rules.remainder_customer, rules.split_customer).otherwise(
        customer
    )


def prune_prices(
    lines: DataFrame, prices: DataFrame, keys: Sequence[str] = ("customer",)
) -> DataFrame:
    """Filter prices to the distinct ``keys`` in ``lines``, if there are few enough to broadcast.

    For a single pillar or micro-batch, this avoids shuffling most of the price list.
    """
    required_keys = materialize(lines.select(*keys).distinct())
    if required_keys.count() > BROADCAST_ROWS:
        return prices
    return semi_join(prices, F.broadcast(required_keys), keys)


def with_prices(
    lines: DataFrame, prices: DataFrame, rules: PromotionRules = PROMOTION
) -> DataFrame:
    """Left-join ``price`` to the priced lines, producing one row per matching price entry.

    A large price list is never broadcast. It compresses to a few bytes per row on disk, so Spark's
    size estimate would have it collect millions of rows in one process. A shuffle hash join is
    used instead, with the prices as the build side.
    """
    if (price_count := prices.count()) > BROADCAST_ROWS:
        partition_keys = [
            *(normalize_key(name, rules) for name in PRICE_SERIES_KEY),
            "fiscal_year",
        ]
        prices = prepare_shuffle_hash_join(prices, partition_keys, price_count)
    join_key = {name: F.col(name) for name in PRICE_KEY}
    return _conditional_left_join(
        lines, is_priced(rules), prices, join_key, "price", rules, unhashed="period"
    )


def promote(
    landing: DataFrame,
    prices: DataFrame,
    shares: DataFrame,
    rules: PromotionRules = PROMOTION,
) -> DataFrame:
    """Build the integrated rows in a single pass over ``landing``.

    Lines with no price or share are kept with nulls so that missing data stays visible. Duplicate
    price or share keys produce one output row per match.
    """
    share_key = {
        "snapshot_period": F.col("snapshot_period"),
        "share_period": share_period(),
    }
    # Volume is recomputed for priced lines, so null it out to shuffle less data in the price join.
    lines = landing.filter(is_promoted(rules))
    lines = lines.withColumn("volume", F.when(~is_priced(rules), F.col("volume")))
    lines = with_prices(lines, prices, rules)
    shares = shares.filter(is_split_customer(rules))
    lines = _conditional_left_join(
        lines, is_split_customer(rules), shares, share_key, "share", rules
    )

    # Explode each split line into two rows, the second of which is the remainder.
    remainder_flags = F.when(is_split_customer(rules), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_remainder, gsv, price, share = map(
        F.col, ("is_remainder", "gsv", "price", "share")
    )
    portion = F.when(is_remainder, 1 - share).otherwise(share)
    volume = (
        F.when(is_split_customer(rules), volume_from_gsv(gsv, price, portion))
        .when(is_priced(rules), volume_from_gsv(gsv, price))
        .otherwise(F.col("volume"))
    )
    promoted = lines.withColumn("is_remainder", F.explode(remainder_flags)).withColumns(
        {
            "customer": F.when(is_remainder, rules.remainder_customer).otherwise(
                F.col("customer")
            ),
            "gsv": F.when(is_split_customer(rules), gsv * portion).otherwise(gsv),
            "volume": volume,
        }
    )
    return TARGET_INTEGRATED.conform(promoted)


def _conditional_left_join(
    lines: DataFrame,
    condition: Column,
    table: DataFrame,
    key: dict[str, Column],
    value: str,
    rules: PromotionRules,
    unhashed: str | None = None,
) -> DataFrame:
    """Left-join ``value`` where ``condition`` holds, so duplicate keys cannot fan out other lines.

    The key column ``unhashed`` must also match, but uses a range predicate to keep it out of the
    shuffle key. Otherwise similar lines then stay colocated and compress much better.
    """
    aliases = {name: f"_{value}_{name}" for name in key}
    string_columns = {name for name, dtype in table.dtypes if dtype == "string"}

    def key_matches(name: str) -> Column:
        left, right = key[name], F.col(aliases[name])
        if name in string_columns:
            left = normalize_key(left, rules)
            right = normalize_key(right, rules)
        return left.between(right, right) if name == unhashed else left == right

    lookup = table.select(*key, value).withColumnsRenamed(aliases)
    return lines.join(lookup, [condition, *map(key_matches, key)], "left").drop(
        *aliases.values()
    )
