"""Structured Streaming jobs. Each exported function replays a dataset's recorded feed through one of them."""

from skyledger.streaming.alerts import stream_box_crossings, stream_silence_alerts
from skyledger.streaming.dedupe import stream_dedupe_reports
from skyledger.streaming.drills import (
    resume_live_tables_after_stop,
    subscribe_from_latest,
)
from skyledger.streaming.history import stream_flight_history, stream_live_and_history
from skyledger.streaming.processor import (
    polls_to_live_view,
    stream_topic_to_live_tables,
)
from skyledger.streaming.producer import stream_polls_to_topic
from skyledger.streaming.traffic import stream_country_traffic, stream_traffic_windows

__all__ = [
    "polls_to_live_view",
    "resume_live_tables_after_stop",
    "stream_box_crossings",
    "stream_country_traffic",
    "stream_dedupe_reports",
    "stream_flight_history",
    "stream_live_and_history",
    "stream_polls_to_topic",
    "stream_silence_alerts",
    "stream_topic_to_live_tables",
    "stream_traffic_windows",
    "subscribe_from_latest",
]
