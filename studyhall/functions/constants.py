"""Complex-type literals for use in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a typed literal from nested lists and dicts in a single call, regardless of the element count."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
