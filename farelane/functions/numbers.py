"""Parse, clean and format numeric columns."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept literals such as "1d" and "0x1p3", which are not valid numbers in a data file.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(col: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN and +/-infinity, and null for null."""
    column = F.col(col) if isinstance(col, str) else col
    # Spark orders NaN above infinity, and a range predicate can be pushed down to the file scan.
    return column.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and +/-infinity with null."""
    column = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(column) <= sys.float_info.max, column)


def parse_integer(text: Column) -> Column:
    """Parse decimal digits as a bigint, or return null. A sign and surrounding spaces are allowed."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null. Surrounding spaces are allowed."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_money(amount: Column) -> Column:
    """Format an amount like `$1,234.50`, applying half-even rounding to its exact binary value."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))
