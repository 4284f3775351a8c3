"""Exact arithmetic on money, counts and percentages.

Thresholds are strict and real values often fall exactly on them, so all rounding and comparisons
use decimals. Doubles are used only for unrounded results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, try_divide, when

from tenderloom.schemas import MONEY, PERCENT
from tenderloom.settings import Rules

# Starting prices may have sub-cent precision. This is the widest type for which `dumping_pct`
# stays within Spark's 38-digit precision limit.
START_PRICE_TYPE = "decimal(30,12)"
_LEAST_START_PRICE = "1e-12"
_GREATEST_START_PRICE = "9" * 18 + "." + "9" * 12

# Exclusive upper bound on the absolute value of a stored percentage, in tenths of a percent.
_PERCENT_LIMIT_TENTHS = 100_000


def in_price_band(price_col: str, rules: Rules) -> Column:
    """Check whether a price is within the configured bidding range, inclusive."""
    return col(price_col).between(rules.min_price, rules.max_price)


def parse_start_price(price_str: Column) -> Column:
    """Parse a numeric string as a starting price, returning null for zero.

    Out-of-range values are clamped to the nearest nonzero value with the same sign. Cast to money,
    these still round to 0.00 or overflow, and they give the same rounded discount for any price in
    the bidding range.
    """
    magnitude = when(
        F.abs(price_str.try_cast("double")) < 1, _LEAST_START_PRICE
    ).otherwise(_GREATEST_START_PRICE)
    clamped = concat(
        when(price_str.startswith("-"), "-").otherwise(""), magnitude
    ).cast(START_PRICE_TYPE)
    parsed = price_str.try_cast(START_PRICE_TYPE)
    return when(parsed != 0, parsed).when(price_str.rlike("^[^eE]*[1-9]"), clamped)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio of two positive integers, rounded half up to `scale` decimal places."""
    scale_factor = 10**scale
    return (
        integer_divide(
            numerator * (2 * scale_factor) + denominator, denominator * 2
        ).cast("decimal(19,0)")
        / scale_factor
    )


def share_pct(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to one decimal place."""
    return rounded_ratio(count * 100, total, 1).cast(PERCENT)


def _mean(total: Column, count: Column) -> Column:
    # These precisions give the quotient a scale of 15, enough to avoid double-rounding errors. `avg`
    # adds only four decimal places, which can push a large group's mean across a rounding boundary.
    return try_divide(total.try_cast("decimal(25,2)"), count.cast("decimal(12,0)"))


def mean_price(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to the cent, or null for an empty group."""
    return _mean(total, count).try_cast(MONEY)


def mean_pct(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to one decimal place, or null for an empty group."""
    return _mean(total, count).try_cast(PERCENT)


def discount_pct(price: Column, start_price: Column) -> Column:
    """Return the unrounded percentage discount from `start_price`, or null if `start_price` is not positive."""
    return when(
        start_price > 0,
        (start_price - price).cast("double") * 100 / start_price.cast("double"),
    )


def dumping_pct(price: Column, start_price: Column) -> Column:
    """Return the percentage discount of a positive price to one decimal place, rounding ties toward positive infinity.

    Returns null if the starting price is not positive or the result would be below -9999.9.
    """
    # The result in tenths is floor(1000 * (1 - price / start) + 1/2). Offsetting by the limit makes
    # every representable result positive, so truncation is equivalent to floor.
    numerator = start_price * (2001 + 2 * _PERCENT_LIMIT_TENTHS) - price * 2000
    denominator = start_price * 2
    tenths = integer_divide(numerator, denominator) - _PERCENT_LIMIT_TENTHS
    return when((start_price > 0) & (numerator >= denominator), tenths / 10).try_cast(
        PERCENT
    )
