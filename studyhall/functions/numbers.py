"""Percentage calculations that use exact integer arithmetic to avoid floating-point error at thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when


def truncated_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, truncated to an integer, or null if ``total`` is 0."""
    return when(total > 0, call_function("div", part * 100, total))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to an integer, or null if ``total`` is 0."""
    return when(total > 0, call_function("div", part * 200 + total, total * 2))


def reaches_percent(part: Column, total: Column, min_percent: int) -> Column:
    """Check whether ``part`` is at least ``min_percent`` percent of ``total``."""
    return part.cast("bigint") * 100 >= total.cast("bigint") * min_percent
