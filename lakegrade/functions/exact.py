"""Decimal arithmetic for money and percentages, so that results do not depend on row order.

Values are stored as doubles. They are converted to decimals matching their string representation, combined exactly and
rounded once. Amounts of magnitude 1e22 or more have no cent precision and are summed separately, so that smaller
amounts are not lost to floating-point absorption.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    btrim,
    coalesce,
    concat,
    count,
    length,
    lit,
    nanvl,
    regexp_replace,
    replace,
    substring_index,
    transform,
    try_divide,
    when,
)

Rounding = Callable[[Column, int], Column]

HALF_EVEN: Rounding = bround
HALF_AWAY: Rounding = F.round

_COUNT_TYPE = "decimal(19,0)"
_MONEY_TYPE = "decimal(24,2)"
_MONEY_LIMIT = 1e22
_ROUNDING_EPSILON = Decimal("0.00001")


def percentage(
    numerator: Column, denominator: Column, scale: int, rounding: Rounding
) -> Column:
    """Return the ratio of two counts as a percentage, rounded from the exact quotient. Null if `denominator` is 0."""
    ratio = try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE))
    return (rounding(ratio, scale + 2) * 100).cast("double")


def to_money_decimal(amount: Column) -> Column:
    """Cast an amount to a decimal with scale 2, returning null on overflow."""
    return amount.try_cast(_MONEY_TYPE)


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null. The modulo maps infinity to NaN while evaluating `number` only once."""
    return nanvl(number % float("inf"), lit(None))


def significant_digits(number: Column) -> Column:
    """Return the digits of a numeric string, without its sign, decimal point, exponent or leading/trailing zeros."""
    return btrim(regexp_replace(number, "[eE].*|[^0-9]", ""), lit("0"))


def decimal_digits(number: Column) -> Column:
    """Return the digits of a decimal column, without its sign, decimal point or leading/trailing zeros."""
    return btrim(replace(number.cast("string"), lit(".")), lit("-0"))


def to_cents(number: Column) -> Column:
    """Round a numeric string of any length to two decimal places (half-even) without double rounding.

    The decimal cast retains only the leading digits. The remaining digits show whether the exact value is above or
    below the cast value, which breaks ties.
    """
    double_value = number.try_cast("double")
    decimal_value = number.try_cast("decimal(35,4)")
    input_digits = significant_digits(number)
    cast_digits = decimal_digits(decimal_value)
    tiebreaker = (
        when(input_digits == cast_digits, 0)
        .when((input_digits > cast_digits) == (double_value > 0), _ROUNDING_EPSILON)
        .otherwise(-_ROUNDING_EPSILON)
    )
    rounded = HALF_EVEN(decimal_value + tiebreaker, 2).cast("double")
    return when(F.abs(double_value) < 1e-3, 0.0).otherwise(
        coalesce(rounded, finite_or_null(double_value))
    )


def money_sum(amount: Column) -> Column:
    """Aggregate amounts with two decimal places into their exact sum. Null if there are no non-null amounts."""
    regular_sum = F.sum(to_money_decimal(amount)).cast("double")
    oversized_sum = _sum_oversized_amounts(amount)
    return coalesce(regular_sum + oversized_sum, regular_sum, oversized_sum)


def money_mean(amount: Column) -> Column:
    """Aggregate amounts with two decimal places into their exact mean, rounded half away from zero to two places."""
    total = when(
        coalesce(_sum_oversized_amounts(amount), lit(0)) == 0,
        to_money_decimal(F.sum(to_money_decimal(amount))),
    )
    exact_mean = HALF_AWAY(try_divide(total, count(amount)), 2)
    return coalesce(
        exact_mean.cast("double"), try_divide(money_sum(amount), count(amount))
    )


def money_product(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate at full precision, then round once to two decimal places (half-even)."""
    (digits, exponent), (rate_digits, rate_exponent) = _digits_and_exponent(
        amount
    ), _digits_and_exponent(rate)
    product = concat(
        (digits * rate_digits).cast("string"),
        lit("E"),
        (exponent + rate_exponent).cast("string"),
    )
    # Transforming a single-element array evaluates the product once, however often `to_cents` references it.
    return coalesce(transform(array(product), to_cents)[0], amount * rate)


def money_difference(amount: Column, other: Column) -> Column:
    """Return the exact difference between two amounts with two decimal places."""
    return coalesce(
        (to_money_decimal(amount) - to_money_decimal(other)).cast("double"),
        amount - other,
    )


def _sum_oversized_amounts(amount: Column) -> Column:
    return F.sum(
        when(F.abs(amount.cast("double")) >= _MONEY_LIMIT, amount.cast("double"))
    )


def _digits_and_exponent(number: Column) -> tuple[Column, Column]:
    """Split a double's string representation into an integer of at most 18 digits and a base-10 exponent."""
    number_str = number.cast("string")
    mantissa = substring_index(number_str, "E", 1)
    exponent_str = substring_index(number_str, "E", -1)
    exponent = when(number_str.contains("E"), exponent_str.try_cast("int")).otherwise(0)
    digits = replace(mantissa, lit(".")).try_cast("decimal(18,0)")
    return digits, exponent - length(substring_index(mantissa, ".", -1))
