"""Business rules shared by all jobs."""

from typing import NamedTuple


class Box(NamedTuple):
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Default bounding box of the monitored area.
HOME_BOX = Box(min_lat=45.8, max_lat=47.8, min_lon=5.9, max_lon=10.5)

# Widths of the stored text columns, in code points.
KEY_WIDTH = 24
CALLSIGN_WIDTH = 20
COUNTRY_WIDTH = 100

# A transponder sends at most this many characters, so a longer call sign was corrupted in transit.
MAX_PUBLISHED_CALLSIGN_LENGTH = 8

# Polling interval of the position service, and therefore the duration of a processing batch.
POLL_INTERVAL_S = 180

# Minimum time since the previous waypoint for a report to become a waypoint.
WAYPOINT_SPACING_S = 300

# An inactivity gap longer than this ends a flight.
FLIGHT_GAP_S = 1200

# Allowed lateness: event-time streams drop reports that are older than this on arrival.
LATENESS_S = 3600

KMH_PER_METRE_PER_SECOND = 3.6

# A reported speed (metres per second) or altitude outside these limits is invalid.
MAX_VELOCITY = 400.0
ALTITUDE_RANGE_M = (-500.0, 15_000.0)

# Factory default transponder code. Many aircraft send it at once, so it does not identify a single track.
DEFAULT_TRANSPONDER_CODE = "000000"

# Placeholder for a missing country in grouping keys.
UNKNOWN_COUNTRY = "(unknown)"
