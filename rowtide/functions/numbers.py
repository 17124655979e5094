"""Exact arithmetic on integers and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_divide

MONEY_TOTAL_TYPE = "decimal(20,2)"
MONEY_MEAN_TYPE = "decimal(14,6)"


def floor_to(value: Column, width: int) -> Column:
    """Round `value` down to a multiple of `width`, towards negative infinity."""
    return value - pmod(value, lit(width))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, without casting to double."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(total: Column) -> Column:
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def money_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to six decimal places.

    Spark's built-in `avg` uses doubles for low-precision decimals, which can change the last digit.
    """
    return try_divide(total, count).cast(MONEY_MEAN_TYPE)
