"""Natural keys for locations and dumping categories."""

from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstar.functions.text import is_unpadded, strip
from curbstar.schema import UNKNOWN

# A tick is 0.0001 degrees, about ten metres.
TICKS_PER_DEGREE = 10_000

# Larger coordinates are invalid and are clamped to this bound so tick arithmetic cannot overflow.
_MAX_COORDINATE = 1e10

# Listed explicitly because Java matches a multi-range regex character class about ten times slower.
_ADDRESS_CHARACTERS = ascii_uppercase + digits


def normalize_key(text: Column) -> Column:
    """Strip and uppercase text for case-insensitive matching, returning null if it is blank."""
    return F.upper(F.when(is_unpadded(text), text).when(strip(text) != "", strip(text)))


def category_key(site: Column, material: Column) -> Column:
    """Build the composite key ``SITE|MATERIAL``, or null if either part is null or blank."""
    return F.concat(normalize_key(site), F.lit("|"), normalize_key(material))


def address_key(address: Column) -> Column:
    """Normalise an address to uppercase ASCII letters, digits and single spaces; null if empty."""
    uppercased = F.upper(address)
    cleaned = F.regexp_replace(uppercased, f"[^{_ADDRESS_CHARACTERS} ]", "")
    single_spaced = F.trim(F.regexp_replace(cleaned, "  +", " "))
    return F.when(uppercased.rlike(f"[{_ADDRESS_CHARACTERS}]"), single_spaced)


def coordinate_tick(degrees: Column) -> Column:
    """Round a coordinate to the nearest tick using half-even rounding.

    Scaling in double arithmetic before rounding is part of the key's definition: ``round`` and
    ``bround`` operate on decimal digits and break some ties differently.
    """
    clamped = F.when(
        F.abs(degrees) > _MAX_COORDINATE, F.signum(degrees) * _MAX_COORDINATE
    ).otherwise(degrees)
    return F.rint(clamped * TICKS_PER_DEGREE).cast("long")


def geo_key(lat_tick: Column, lon_tick: Column, separator: str = ",") -> Column:
    """Build a ``latitude,longitude`` key in decimal degrees, such as ``40.6,-131.0``."""
    return F.concat(
        _format_degrees(lat_tick), F.lit(separator), _format_degrees(lon_tick)
    )


def is_known_location(location_key: Column) -> Column:
    """Return false for the null or placeholder keys of reports with no coordinates or address."""
    return location_key.isNotNull() & (location_key != UNKNOWN.upper())


def _format_degrees(tick: Column) -> Column:
    """Format a tick as degrees with one to four decimal places.

    Casting a double to string gives this format for all valid coordinates except those near zero,
    where it uses scientific notation such as ``1.0E-4``.
    """
    degrees = tick / TICKS_PER_DEGREE
    fixed_point = F.regexp_replace(
        degrees.cast("decimal(15,4)").cast("string"), "0{1,3}$", ""
    )
    can_cast_directly = F.abs(tick).between(10, 180 * TICKS_PER_DEGREE)
    return F.when(can_cast_directly, degrees.cast("string")).otherwise(fixed_point)
