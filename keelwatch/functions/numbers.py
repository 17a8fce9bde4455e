"""Rounding and time-difference expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VELTKAMP_SPLITTER = float(2**27 + 1)
_MAX_EXACT_INTEGER = float(2**53)


def round_half_even(number: Column, places: int) -> Column:
    """Round a double by its exact binary value, breaking exact ties to the even digit.

    Spark's `round` and `bround` use the decimal string representation, so they round 2.675, stored
    as 2.67499..., to 2.68. This scales the number and rounds it to an integer. If the scaled value
    is a tie, the exact error of the multiplication (Dekker, 1971) decides the rounding direction.
    """
    scale = float(10**places)
    scaled = number * scale
    split_product = number * _VELTKAMP_SPLITTER
    upper_bits = split_product - (split_product - number)
    error = (upper_bits * scale - scaled) + (number - upper_bits) * scale
    tie_adjustment = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    rounded = F.rint(scaled + tie_adjustment) / scale
    return F.when(F.abs(scaled) < _MAX_EXACT_INTEGER, rounded).otherwise(number)


def truncate(number: Column) -> Column:
    """Truncate a double toward zero. The result stays a double, so large values cannot overflow."""
    return number - number % 1


def to_wide_decimal(number: Column) -> Column:
    """Convert a rounded double to DECIMAL(18,2), exactly even if it prints with under two decimals."""
    integer_part = truncate(number)
    fraction = round_half_even(number - integer_part, 2).cast("decimal(3,2)")
    return (integer_part.try_cast("bigint") + fraction).try_cast("decimal(18,2)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional hours from `start` to `end`."""
    return seconds_between(start, end) / 3600


def days_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional days from `start` to `end`."""
    return seconds_between(start, end) / 86400
