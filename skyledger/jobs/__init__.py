"""Batch jobs that load and maintain tables. Each exported function runs one job on a dataset."""

from skyledger.jobs.feeds import (
    archive_reports_by_day,
    classify_polls,
    decode_messages,
    encode_reports,
    unpack_state_vectors,
)
from skyledger.jobs.history import (
    backfill_flight_history,
    close_ended_flights,
    extend_open_routes,
    sessionize_reports,
)
from skyledger.jobs.live import (
    apply_batches_skip_failed,
    rebuild_live_view,
    upsert_live_status,
    upsert_live_status_by_event_time,
)
from skyledger.jobs.repairs import fold_late_reports, merge_duplicate_flights
from skyledger.jobs.reports import (
    batch_counts,
    clean_reports,
    dedupe_reports,
    quarantine_reports,
    reports_in_boxes,
    sample_aircraft_tracks,
)
from skyledger.jobs.warehouse import (
    attach_aircraft_ids,
    create_star_schema,
    delete_aircraft,
    register_aircraft,
)

__all__ = [
    "apply_batches_skip_failed",
    "archive_reports_by_day",
    "attach_aircraft_ids",
    "backfill_flight_history",
    "batch_counts",
    "classify_polls",
    "clean_reports",
    "close_ended_flights",
    "create_star_schema",
    "decode_messages",
    "dedupe_reports",
    "delete_aircraft",
    "encode_reports",
    "extend_open_routes",
    "fold_late_reports",
    "merge_duplicate_flights",
    "quarantine_reports",
    "rebuild_live_view",
    "register_aircraft",
    "reports_in_boxes",
    "sample_aircraft_tracks",
    "sessionize_reports",
    "unpack_state_vectors",
    "upsert_live_status",
    "upsert_live_status_by_event_time",
]
