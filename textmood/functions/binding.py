"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how many times ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or lambda invocations,
    so an expensive expression repeated there is re-evaluated on every use.
    """
    return transform(array(value), lambda bound: body(bound))[0]
