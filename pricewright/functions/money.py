"""Exact decimal arithmetic for prices and amounts.

Null operands are treated as zero. Every result is rounded once to cents, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricewright.schema import MONEY, TOTAL

CENT = Decimal("0.01")

# Sentinel that replaces a null price in comparisons.
MISSING_PRICE = -1

_OVERFLOW_MESSAGE = "Arithmetic overflow"


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or zero if it is null."""
    return F.coalesce(value, F.lit(0))


def extended_price(price: Column | str, quantity: Column | str) -> Column:
    """Return ``price`` times ``quantity``, rounded to cents."""
    return F.round(zero_if_null(price) * zero_if_null(quantity), 2)


def percent_of(amount: Column | str, percent: Column | str) -> Column:
    """Return the given percentage of ``amount``, rounded to cents.

    The raw product is already in cents. Dividing it by 100 before rounding would exceed the maximum
    precision of 38 digits, so Spark would reduce the scale and the result would be rounded twice.
    """
    return F.round(zero_if_null(amount) * zero_if_null(percent), 0) * F.lit(CENT)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning zero if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def is_overflow(error: Exception) -> bool:
    """Check whether ``error`` is a numeric overflow from ``checked_cast`` or an intermediate calculation."""
    return any(
        text in str(error)
        for text in (
            _OVERFLOW_MESSAGE,
            "ARITHMETIC_OVERFLOW",
            "NUMERIC_VALUE_OUT_OF_RANGE",
        )
    )


def checked_cast(value: Column, column: str, data_type: DecimalType = MONEY) -> Column:
    """Cast a non-null ``value`` to the storage type of ``column``, raising an error on overflow.

    A plain cast would silently produce null when ANSI mode is disabled.
    """
    overflow_error = F.raise_error(
        f"{_OVERFLOW_MESSAGE}: {column} does not fit {data_type.simpleString()}"
    )
    return F.coalesce(value.try_cast(data_type), overflow_error)


def fill_missing_price(price: Column | str) -> Column:
    """Replace a null price with ``MISSING_PRICE`` for comparison."""
    return F.coalesce(price, F.lit(MISSING_PRICE))


def prices_differ(left: Column | str, right: Column | str) -> Column:
    """Check whether two prices differ; the result is never null."""
    return fill_missing_price(left) != fill_missing_price(right)
