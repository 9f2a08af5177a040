"""Text and URL column expressions shared by multiple operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_between(text: Column, separators: str) -> Column:
    """Split text into non-empty words on the regex character class ``separators``.

    Null yields an empty array. Splitting is used because Java matches the separator class five
    times faster than its negation.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{separators}+"), "")


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)
