"""Exact arithmetic that avoids floating-point errors at boundary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

_TWO_POW_32 = 2**32


def to_wide_decimal(count: Column | str) -> Column:
    """Cast an integer to a decimal wide enough to hold the product of two counts."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or intervals, truncating the quotient toward zero."""
    return call_function("div", dividend, lit(divisor))


def exact_mean(column: str) -> Column:
    """Return the mean of a bigint column as a decimal that is safe to cast to a small scale.

    `avg` uses doubles, which lose precision on large sums, and summing wide decimals is several
    times slower than summing integers. Instead, the high and low 32 bits of the values are summed
    separately and combined by long division.
    """
    count = F.count(column)
    high_sum = F.sum(integer_divide(col(column), _TWO_POW_32))
    low_sum = F.sum(col(column) % _TWO_POW_32)
    remainder = high_sum % count * _TWO_POW_32 + low_sum
    quotient = integer_divide(high_sum, count) * _TWO_POW_32 + integer_divide(
        remainder, count
    )
    return quotient + (remainder % count / count).cast("decimal(17,16)")
