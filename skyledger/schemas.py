"""Explicit schemas for the feeds and warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def make_schema(*, required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema from the given columns in order; those in `required` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


# The nine fields of a position report. Speed is in metres per second, time in Unix seconds.
REPORT_FIELDS = {
    "icao24": TEXT,
    "callsign": TEXT,
    "origin_country": TEXT,
    "longitude": DOUBLE,
    "latitude": DOUBLE,
    "altitude": DOUBLE,
    "velocity": DOUBLE,
    "true_track": DOUBLE,
    "time_position": LONG,
}

# Columns required by every report stream: arrival metadata, aircraft key, event time and position.
FIX_COLUMNS = ("seq", "received_at", "icao24", "time_position", "latitude", "longitude")

ROUTE = ArrayType(make_schema(ts=LONG, lat=DOUBLE, lon=DOUBLE))

API_POLLS = make_schema(
    poll_id=LONG, run_id=LONG, polled_at=TIMESTAMP, status_code=INT, body=TEXT
)
TOPIC_MESSAGES = make_schema(seq=LONG, received_at=TIMESTAMP, payload=BinaryType())
POSITION_REPORTS = make_schema(seq=LONG, received_at=TIMESTAMP, **REPORT_FIELDS)

DIM_AIRCRAFTS = make_schema(
    aircraft_id=LONG,
    transponder_hex=TEXT,
    origin_country=TEXT,
    created_at=TimestampNTZType(),
    required=("aircraft_id",),
)
LIVE_STATUS = make_schema(
    aircraft_ref_id=LONG,
    callsign=TEXT,
    current_lat=DOUBLE,
    current_lon=DOUBLE,
    altitude_meters=DOUBLE,
    velocity_kmh=DOUBLE,
    heading_deg=DOUBLE,
    last_contact_ts=LONG,
    required=("aircraft_ref_id",),
)
FLIGHT_SESSIONS = make_schema(
    session_uuid=TEXT,
    aircraft_ref_id=LONG,
    callsign=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    route_waypoints=ROUTE,
    required=("session_uuid", "aircraft_ref_id"),
)
STAR_SCHEMA = {
    "dim_aircrafts": DIM_AIRCRAFTS,
    "live_status": LIVE_STATUS,
    "flight_sessions": FLIGHT_SESSIONS,
}

STAGED_SESSIONS = make_schema(
    session_uuid=TEXT,
    aircraft_ref_id=LONG,
    callsign=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    route_json=TEXT,
)
AIRCRAFT_DELETIONS = make_schema(aircraft_id=LONG, requested_at=TIMESTAMP)
WATCH_BOXES = make_schema(
    box_id=LONG,
    box_name=TEXT,
    min_lat=DOUBLE,
    max_lat=DOUBLE,
    min_lon=DOUBLE,
    max_lon=DOUBLE,
)
