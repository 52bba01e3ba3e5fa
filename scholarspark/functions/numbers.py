"""Numeric column expressions used by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places using double arithmetic, so 201 / 200 gives 1.0.

    ``round(value, 2)`` rounds the double's decimal representation instead and gives 1.01.
    """
    return F.round(value * 100) / 100


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    value_col = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value_col)), lit(0))
