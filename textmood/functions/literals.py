"""Pass large constants to Spark as a single literal."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal column from nested lists and dictionaries.

    ``lit`` needs a JVM call and a plan node per element. A single JSON literal needs only one of
    each, and the optimizer constant-folds it during planning.
    """
    return from_json(
        lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )
