"""Predicates on the ``state`` column of review, auto-check and badge events."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from studyhall.schema import ENTRY, EXIT, FAILURE, START, SUCCESS


def is_start() -> Column:
    return col("state") == START


def is_success() -> Column:
    return col("state") == SUCCESS


def is_failure() -> Column:
    return col("state") == FAILURE


def is_verdict() -> Column:
    return col("state").isin(SUCCESS, FAILURE)


def is_entry() -> Column:
    return col("state") == ENTRY


def is_exit() -> Column:
    return col("state") == EXIT
