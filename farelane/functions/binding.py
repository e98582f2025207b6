"""Let-binding for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark does not eliminate common subexpressions across conditional branches, so an expensive
    parse that is referenced three times would otherwise run three times.
    """
    return F.transform(F.array(value), body)[0]
