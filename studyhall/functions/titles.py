"""Expressions that extract the curriculum block from a task title."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr


def extract_block_prefix(title: Column | str) -> Column:
    """Extract the shortest non-empty prefix followed by a digit (``CPP`` from ``CPP3_x``), or null if there is none."""
    return regexp_substr(title, lit(r"(?s)\A.[^0-9]*+(?=[0-9])"))
