"""Period labels such as ``2024P09``. Valid labels sort lexicographically in calendar order."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from planwright.rules import PERIODS_PER_YEAR

PERIOD_CODES = tuple(f"P{number:02d}" for number in range(1, PERIODS_PER_YEAR + 1))
_LABEL_PATTERN = "[0-9]{4}P(?:0[1-9]|1[0-3])"


def period_label(year: Column, number: Column) -> Column:
    """Build a label from a year and period number. Returns null if either is null."""
    return F.concat(
        year.cast("string"),
        F.when(number.between(0, 9), "P0").otherwise("P"),
        number.cast("string"),
    )


def previous_period_label(year: Column, number: Column) -> Column:
    """Return the previous period's label, or null if the period number is not positive."""
    return F.when(number > 1, period_label(year, number - 1)).when(
        number == 1, period_label(year.cast("long") - 1, F.lit(PERIODS_PER_YEAR))
    )


def is_period_label(column: str) -> Column:
    """Check whether the value is exactly a four-digit year followed by ``P01`` to ``P13``."""
    return F.col(column).rlike(rf"^{_LABEL_PATTERN}\z")


def period_ordinal(column: str) -> Column:
    """Convert valid labels to ordinals. Consecutive periods differ by one, even across years."""
    year = F.substring(column, 1, 4).try_cast("int")
    number = F.substring(column, 6, 2).try_cast("int")
    return year * PERIODS_PER_YEAR + number - 1


def fiscal_period_label() -> Column:
    """Concatenate ``fiscal_year`` and ``period`` into a label, without validating it."""
    return F.concat(F.col("fiscal_year").cast("string"), "period")


def share_period() -> Column:
    """Return a row's period in the share table's format: ``P06`` of 2024 becomes ``P06Y24``."""
    return F.concat(
        "period", F.lit("Y"), F.substring(F.col("fiscal_year").cast("string"), 3, 2)
    )


def is_future_period() -> Column:
    """Check whether a row is a target, i.e. its target period is after its snapshot period."""
    return F.col("target_period") > F.col("snapshot_period")


def is_closing_period() -> Column:
    """Check whether a row holds the closing value for its own snapshot period."""
    return F.col("target_period") == F.col("snapshot_period")


def in_snapshot(snapshot: str, pillar: str | None = None) -> Column:
    """Check whether a row belongs to ``snapshot`` and, if given, to ``pillar``."""
    same_snapshot = F.col("snapshot_period") == snapshot
    return (
        same_snapshot if pillar is None else same_snapshot & (F.col("pillar") == pillar)
    )


def is_valid_label(label: str | None) -> bool:
    """Check whether a string is a valid label. Scalar version of ``is_period_label``."""
    return label is not None and re.fullmatch(_LABEL_PATTERN, label) is not None


def validate_label(label: str) -> None:
    if not is_valid_label(label):
        raise ValueError(f"{label!r} is not a period label such as 2024P09")


def split_label(label: str) -> tuple[int, str]:
    """Validate a label and split it into fiscal year and period code."""
    validate_label(label)
    return int(label[:4]), label[4:]


def label_to_ordinal(label: str) -> int:
    """Convert a label to its ordinal. Scalar version of ``period_ordinal``."""
    year, period = split_label(label)
    return year * PERIODS_PER_YEAR + PERIOD_CODES.index(period)


def shift_period(label: str, periods: int) -> str:
    """Shift a label forward by ``periods``, or backward if negative."""
    year, index = divmod(label_to_ordinal(label) + periods, PERIODS_PER_YEAR)
    return f"{year:04d}{PERIOD_CODES[index]}"
