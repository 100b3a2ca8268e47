"""Analysis settings: comparison years, calendar range, service area and patrol window."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Comparison:
    """The two years whose request volumes are compared.

    Groups with fewer than ``min_baseline`` requests in the baseline year are excluded from
    rankings, because a small denominator turns noise into a large percentage change.
    """

    baseline_year: int = 2022
    comparison_year: int = 2025
    min_baseline: int = 50


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of calendar years covered by time intelligence measures."""

    first_year: int = 2021
    last_year: int = 2026

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"calendar ends in {self.last_year}, before {self.first_year}"
            )

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)


@dataclass(frozen=True)
class ServiceArea:
    """The service area's city, state, regions, valid district range and bounding box in degrees.

    ``longitude_scale`` is the local length of a degree of longitude relative to one of latitude.
    """

    city: str = "Port Quillan"
    state: str = "ZZ"
    regions: tuple[str, ...] = ("NORTH", "SOUTH", "EAST", "WEST", "SOUTHWEST")
    districts: tuple[int, int] = (1, 7)
    latitudes: tuple[float, float] = (39.9, 41.3)
    longitudes: tuple[float, float] = (-132.1, -130.9)
    longitude_scale: float = 0.76


@dataclass(frozen=True)
class PatrolWindow:
    """A weekly recurring range of whole hours, inclusive of both ends. Monday is day 1.

    The window crosses midnight if ``last_hour < first_hour``, as in Friday from 22 to 4.
    """

    day_of_week: int = 5
    first_hour: int = 0
    last_hour: int = 4

    def __post_init__(self) -> None:
        hours = {self.first_hour, self.last_hour}
        if self.day_of_week not in range(1, 8) or not hours <= set(range(24)):
            raise ValueError("days run from 1 to 7 and hours from 0 to 23")
