"""Numeric column functions: NaN handling, strict parsing and rounding to cents."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, regexp_extract, when

_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"
_PADDING = r"\p{IsWhite_Space}*+"
# Group 1 captures the number. It is empty for NaN, which is valid input but is treated as missing.
_NUMBER_TEXT = (
    rf"(?i)\A{_PADDING}(?:([+-]?(?:{_DECIMAL}|infinity|inf))|[+-]?nan){_PADDING}\z"
)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as greater than any other value."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def exceeds(value: Column, limit: float) -> Column:
    """Return ``value > limit``, or false if the value is NaN."""
    return (value > limit) & ~isnan(value)


def product(factors: Iterable[Column]) -> Column:
    """Multiply the factors from left to right."""
    return reduce(operator.mul, factors)


def round_to_cents(amount: Column) -> Column:
    """Round to two decimals, with ties away from zero. Return null if infinite or at least 1e22 in magnitude.

    Casting to six decimals first prevents floating-point error from deciding half-cent ties.
    """
    return F.round(amount.try_cast("decimal(28,6)"), 2).cast("double")


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is null, empty, NaN or malformed."""
    return regexp_extract(text, _NUMBER_TEXT, 1).try_cast("double")


def is_bad_number(text: Column) -> Column:
    """Return true for a non-empty string that is not a valid number. Stricter than a cast, which accepts ``5d``."""
    return text.isNotNull() & (text != "") & ~text.rlike(_NUMBER_TEXT)
