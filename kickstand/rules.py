"""Business rules for event classification and sessionization."""

from dataclasses import dataclass

from pyspark.sql import Column

from kickstand.functions.text import contains_any
from kickstand.functions.times import MINUTE_US, SECOND_US

# Event names as the app sends them. They are compared exactly.
APP_OPENED = "Application Opened"
MAP_VIEWED = "Map Viewed"
NO_VEHICLE_NEARBY = "No Vehicle Nearby"
VEHICLE_SELECTED = "Vehicle Selected"
RIDE_STARTED = "Ride Started - Successful"
RIDE_START_FAILED = "Ride Started - Failed"
RIDE_DONE = "Ride Done - Successful"
RATING_SCREEN = "Rating Screen"

# Time to book is measured from an open marker, and ride duration from a ride marker.
OPEN_MARKERS = (APP_OPENED, RIDE_STARTED)
RIDE_MARKERS = (RIDE_STARTED, RIDE_DONE)


@dataclass(frozen=True)
class SessionRules:
    """Sessionization and classification rules. Patterns are case-sensitive substrings."""

    gap_minutes: int = 15
    booking_patterns: tuple[str, ...] = ("Ride Started", "Ride Done", "Rating Screen")
    ride_patterns: tuple[str, ...] = ("Ride Done",)

    def __post_init__(self) -> None:
        if self.gap_minutes < 1:
            raise ValueError(f"gap_minutes must be at least 1, not {self.gap_minutes}")

    @property
    def gap_us(self) -> int:
        """Minimum gap that ends a session, in microseconds. Gaps round to the nearest second."""
        return self.gap_minutes * MINUTE_US - SECOND_US // 2

    def marks_booking(self, name_column: str = "event_name") -> Column:
        """Return a predicate for events that mark their session as booked."""
        return contains_any(name_column, self.booking_patterns)

    def counts_ride(self, name_column: str = "event_name") -> Column:
        """Return a predicate for events that count as a ride."""
        return contains_any(name_column, self.ride_patterns)


DEFAULT_RULES = SessionRules()
