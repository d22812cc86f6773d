"""Test data builders. Each builder supplies defaults, so a test specifies only the fields it cares about."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.jobs.warehouse import create_tables
from skyledger.operators.messages import WIRE_NAMES
from skyledger.operators.polls import VECTOR_FIELD_INDEXES
from skyledger.sources.store import TableStore

NAN = float("nan")
INF = float("inf")


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(schema: StructType | str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), schema.toNullable()
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.selectExpr(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def collect_tables(store: TableStore, *tables: str) -> dict[str, Counter]:
    """Collect each table's rows into a multiset for order-independent comparison."""
    snapshot = store.snapshot()
    return {
        table: Counter(map(str, snapshot.read(table).collect()))
        for table in tables or snapshot.tables
    }


def with_row_counter(
    transform: Callable[..., DataFrame], row_counter: Accumulator
) -> Callable[..., DataFrame]:
    """Wrap a transform so that its output row count is added to an accumulator on every evaluation."""

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def wrapper(*args) -> DataFrame:
        df = transform(*args)
        return df.mapInArrow(count_rows, df.schema)

    return wrapper


def utc_datetime(unix_s: float | None) -> datetime | None:
    return None if unix_s is None else datetime.fromtimestamp(unix_s, UTC)


def make_report(
    seq: int,
    icao24: str | None = "a1",
    time: int | None = 1000,
    received: float | None = None,
    **overrides
) -> dict:
    defaults = {
        "callsign": "AAA1",
        "origin_country": "Norland",
        "longitude": 8.0,
        "latitude": 47.0,
    }
    motion_defaults = {"altitude": 1000.0, "velocity": 100.0, "true_track": 90.0}
    received_at = utc_datetime((time or 0) if received is None else received)
    return (
        {
            "seq": seq,
            "received_at": received_at,
            "icao24": icao24,
            "time_position": time,
        }
        | defaults
        | motion_defaults
        | overrides
    )


def reports(*rows: dict) -> DataFrame:
    return make_df(schemas.POSITION_REPORTS, rows)


def make_track(
    *times: int, icao24: str = "a1", first_seq: int = 1, **overrides
) -> list[dict]:
    return [
        make_report(first_seq + index, icao24, time, **overrides)
        for index, time in enumerate(times)
    ]


def message(row: dict, payload: bytes | None = None) -> dict:
    """Serialize a report as a topic message. If given, `payload` replaces the serialized report."""
    default_payload = json.dumps(
        {wire_name: row[name] for name, wire_name in WIRE_NAMES.items()}
    ).encode()
    return {
        "seq": row["seq"],
        "received_at": row["received_at"],
        "payload": default_payload if payload is None else payload,
    }


def to_state_vector(row: dict) -> list:
    """Convert a report to a state vector."""
    fields = {index: row[name] for name, index in VECTOR_FIELD_INDEXES.items()}
    return [fields.get(index, False) for index in range(17)]


def make_poll(
    poll_id: int,
    body: str | list | None,
    status_code: int | None = 200,
    run_id: int = 1,
) -> dict:
    body_text = (
        json.dumps({"time": 0, "states": body}) if isinstance(body, list) else body
    )
    polled_at = utc_datetime(180 * poll_id)
    return {
        "poll_id": poll_id,
        "run_id": run_id,
        "polled_at": polled_at,
        "status_code": status_code,
        "body": body_text,
    }


def make_aircraft(
    aircraft_id: int | None,
    transponder_hex: str | None,
    country: str | None = "Norland",
) -> dict:
    return {
        "aircraft_id": aircraft_id,
        "transponder_hex": transponder_hex,
        "origin_country": country,
        "created_at": None,
    }


def make_status(
    aircraft_id: int | None, last_contact: int | None = 1000, **overrides
) -> dict:
    defaults = {"callsign": "OLD1", "current_lat": 46.0, "current_lon": 7.0}
    motion_defaults = {
        "altitude_meters": 500.0,
        "velocity_kmh": 180.0,
        "heading_deg": 10.0,
    }
    return (
        {"aircraft_ref_id": aircraft_id, "last_contact_ts": last_contact}
        | defaults
        | motion_defaults
        | overrides
    )


def make_flight(
    uuid: str | None,
    aircraft_id: int | None,
    start: float | None,
    end: float | None,
    route: Iterable | None = (),
) -> dict:
    """Build a `flight_sessions` row. Each waypoint is given as `(ts, lat, lon)` or None."""
    points = [
        point and dict(zip(("ts", "lat", "lon"), point, strict=True))
        for point in route or ()
    ]
    return {
        "session_uuid": uuid,
        "aircraft_ref_id": aircraft_id,
        "callsign": "AAA1",
        "start_time": utc_datetime(start),
        "end_time": utc_datetime(end),
        "route_waypoints": None if route is None else points,
    }


def make_flights_df(*rows: dict) -> DataFrame:
    return make_df(schemas.FLIGHT_SESSIONS, rows)


def warehouse(location, **tables: list[dict]) -> TableStore:
    store = create_tables(SparkSession.active(), str(location))
    with store.transaction() as transaction:
        for name, rows in tables.items():
            transaction.replace(name, make_df(schemas.STAR_SCHEMA[name], rows))
    return store
