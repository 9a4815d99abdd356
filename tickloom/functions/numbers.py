"""Validation, parsing and rounding for prices."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide, when

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_finite(number: Column) -> Column:
    """Return whether `number` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (number > -math.inf) & (number < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse decimal `text` as a double, or null if invalid. A plain cast would also accept `1d` or `0x1p3`."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_half_even(number: Column, digits: int) -> Column:
    """Round half to even on the scaled double, as NumPy does; `bround` rounds the decimal representation instead."""
    scale = 10.0**digits
    return rint(number * scale) / scale


def exceeds_tolerance(price: Column, baseline: Column, tolerance: float) -> Column:
    """Return whether `price` deviates from a positive `baseline` by more than the relative `tolerance`."""
    ratio = try_divide(price, baseline)
    return (ratio > 1 + tolerance) | (ratio < 1 - tolerance)
