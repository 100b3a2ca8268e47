"""Parse numbers from text. Invalid values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstar.functions.text import strip

# Stricter than a cast, which also accepts "1d", "NaN", "Infinity" and hexadecimal floats.
_DECIMAL_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"

# Fast path: nearly all values match one of these patterns and need no stripping or range check.
_PLAIN_NUMBER = r"\A-?+\d{1,18}+\.\d*+\z"
_PLAIN_INTEGER = r"\A\d{1,18}+\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    number = _parse_double(text)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        F.abs(number) < float("inf"), number
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integral value, such as ``3`` or ``3.0``, as a bigint without losing precision."""
    magnitude = F.abs(_parse_double(text))
    decimal_value = strip(text).try_cast("decimal(38,19)")
    significant_digits = F.length(
        F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    )
    # A bigint has at most 19 digits, so the decimal cast never rounds one. The range check guards
    # that cast against extreme exponents.
    fits_decimal = (significant_digits <= 19) & magnitude.between(1, 1e19)
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("long"))
        .when((magnitude == 0) & (significant_digits == 0), 0)
        .when(
            fits_decimal, F.when(decimal_value % 1 == 0, decimal_value.try_cast("long"))
        )
    )


def mask_zero_coordinates(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Set both coordinates to null at (0, 0), which devices send when they have no position."""
    is_nonzero = ~(latitude.eqNullSafe(0.0) & longitude.eqNullSafe(0.0))
    return F.when(is_nonzero, latitude), F.when(is_nonzero, longitude)


def _parse_double(text: Column) -> Column:
    return F.when(strip(text).rlike(_DECIMAL_NUMBER), strip(text).try_cast("double"))
