"""Health and data quality checks. Each exported function runs one check on a dataset."""

from skyledger.monitoring.messages import message_funnel, payload_schema_drift
from skyledger.monitoring.polls import poll_health, poll_outages, poll_to_poll_changes
from skyledger.monitoring.reception import coverage_holes, shared_code_flights
from skyledger.monitoring.warehouse import (
    audit_flight_sessions,
    find_silent_aircraft,
    live_history_mismatches,
)

__all__ = [
    "audit_flight_sessions",
    "coverage_holes",
    "find_silent_aircraft",
    "live_history_mismatches",
    "message_funnel",
    "payload_schema_drift",
    "poll_health",
    "poll_outages",
    "poll_to_poll_changes",
    "shared_code_flights",
]
