"""Column expressions for number parsing and exact arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    nullif,
    try_divide,
    when,
)

from basketflow.schema import MONEY

_DIGITS = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = rf"\A\s*+{_DIGITS}\s*+\z"
NUMBER_PATTERN = rf"\A\s*+{_DIGITS}(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def read_number(text: Column, decimal_type: str = MONEY) -> Column:
    """Parse a string such as ' 12.9' or '125E-2' as a decimal. Return null for '12,90', 'NaN' and overflows."""
    value = text.try_cast(decimal_type)
    # Check the magnitude as a double first, because a decimal cast would expand every digit of an extreme exponent.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-39, lit(0).cast(decimal_type)).when(
        magnitude < 1e38, value
    )
    return when(text.rlike(_PLAIN_NUMBER), value).when(
        text.rlike(NUMBER_PATTERN), scientific_value
    )


def normalize_id(text: Column) -> Column:
    """Normalize an ID for comparison across types: '2.0' and ' 2' become '2', while 'x' is unchanged."""
    number = read_number(text, "decimal(38,18)")
    integer_id = when(number == floor(number), floor(number).cast("string"))
    return coalesce(integer_id, number.cast("double").cast("string"), text)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator * 100` as a double, or null if the denominator is 0."""
    return ratio(numerator, denominator) * 100


def meets_min_share(
    count: Column | str, total: Column | str, min_share: Fraction
) -> Column:
    """Check whether `count` is at least `min_share` of `total`, using integer arithmetic to avoid rounding."""
    return (
        _to_column(count).cast("bigint") * min_share.denominator
        >= _to_column(total).cast("bigint") * min_share.numerator
    )


def fraction_sort_keys(numerator_col: str, denominator_col: str) -> list[Column]:
    """Return two sort keys that order ratios of counts exactly, for counts up to 8 * 10^12.

    A single double cannot distinguish adjacent fractions once the counts exceed 10^8. The first key
    holds the first 40 fractional bits as an integer, computed by long division, and the second
    holds the remainder as a double.
    """
    radix = 2**20
    carry_sql = f"{numerator_col} * {radix} % {denominator_col} * {radix}"
    high_bits_sql = f"{numerator_col} * {radix} DIV {denominator_col} * {radix} + {carry_sql} DIV {denominator_col}"
    return [
        expr(high_bits_sql),
        expr(f"{carry_sql} % {denominator_col} / {denominator_col}"),
    ]


def multiply_exact(amount: Column, count: Column) -> Column:
    """Multiply an amount by a count, preserving all seven decimal places.

    Direct multiplication exceeds Spark's maximum decimal precision and would reduce the scale to six.
    """
    fractional_part = (amount % 1).cast("decimal(7,7)")
    integer_part = (amount - fractional_part).cast("decimal(30,0)")
    return when(count == 1, amount).otherwise(
        (integer_part * count).cast("decimal(30,0)") + fractional_part * count
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide by a count and round half to even at `scale` decimal places (1 to 6). Return 0 if the count is 0."""
    scaled = F.abs(numerator).cast("decimal(38,7)") * 10**scale
    divisor = nullif(denominator, lit(0))
    remainder = scaled % divisor
    quotient = (scaled - remainder) / divisor
    should_round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (quotient % 2 == 1)
    )
    magnitude = (quotient + should_round_up.cast("int")) / 10**scale
    return coalesce(when(numerator < 0, -magnitude).otherwise(magnitude), lit(0))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
