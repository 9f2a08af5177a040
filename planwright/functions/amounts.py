"""Arithmetic on monetary amounts. Amounts stay exact decimals; ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would round the result to six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def volume_from_gsv(gsv: Column, price: Column, share: Column | None = None) -> Column:
    """Convert GSV to unit volume, optionally scaled by ``share``. A zero price always returns 0."""
    units = safe_divide(gsv, price)
    if share is not None:
        units = units * share.cast("double")
    return F.when(price == 0, 0.0).otherwise(units)


def magnitude_bucket(amount: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``amount``. Buckets span about 0.1%."""
    value = amount.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1000)


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
