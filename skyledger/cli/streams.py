"""Streaming commands that read from the landing directory or the topic until stopped."""

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.cli.commands import CommandRegistry, Handler
from skyledger.jobs.delivery import LiveDatabase
from skyledger.jobs.warehouse import create_tables
from skyledger.rules import HOME_BOX, POLL_INTERVAL_S, Box
from skyledger.schemas import WATCH_BOXES
from skyledger.sources.database import DatabaseSettings
from skyledger.sources.dataset import read_parquet
from skyledger.sources.store import TableStore
from skyledger.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from skyledger.streaming.alerts import GeofenceMonitor, SilenceMonitor
from skyledger.streaming.batches import Schedule
from skyledger.streaming.clock import LatenessPolicy
from skyledger.streaming.dedupe import append_distinct_positions
from skyledger.streaming.history import maintain_flight_history, maintain_warehouse
from skyledger.streaming.processor import (
    OnError,
    maintain_live_database,
    decode_positioned_reports,
    run_tracker,
    start_processor,
)
from skyledger.streaming.producer import start_producer
from skyledger.streaming.recorder import record_topic
from skyledger.streaming.traffic import (
    maintain_country_traffic,
    maintain_traffic_windows,
)


def _build_topic(spark: SparkSession, settings: Namespace) -> Topic:
    if settings.topic_folder:
        return FolderTopic(spark, settings.topic_folder)
    if not settings.kafka_servers:
        raise SystemExit("Give --topic-folder or --kafka-servers")
    options = dict(option.split("=", 1) for option in settings.kafka_option)
    return KafkaTopic(spark, settings.kafka_servers, settings.kafka_topic, options)


def _build_schedule(settings: Namespace) -> Schedule:
    return (
        Schedule.once(settings.checkpoint)
        if settings.once
        else Schedule(settings.checkpoint, settings.interval)
    )


def _build_lateness(settings: Namespace) -> LatenessPolicy:
    return LatenessPolicy(settings.lateness, settings.arrival_slack, settings.lead)


def _build_bounding_box(settings: Namespace) -> Box | None:
    return None if settings.everywhere else Box(*settings.box)


def _read_report_stream(spark: SparkSession, settings: Namespace) -> DataFrame:
    return decode_positioned_reports(
        _build_topic(spark, settings).subscribe(settings.checkpoint, settings.start)
    )


def _await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _produce(spark: SparkSession, settings: Namespace) -> None:
    """Publish position reports from responses in the landing directory to the topic."""
    topic = _build_topic(spark, settings)
    schedule = _build_schedule(settings)
    _await_queries(
        start_producer(
            spark,
            settings.landing,
            topic,
            settings.poll_log,
            schedule,
            _build_bounding_box(settings),
        )
    )


def _process(spark: SparkSession, settings: Namespace) -> None:
    """Upsert reports from the topic into the aircraft dimension and the live table, in arrival order."""
    topic = _build_topic(spark, settings)
    schedule = _build_schedule(settings)
    _await_queries(
        start_processor(
            spark,
            topic,
            settings.warehouse,
            schedule,
            settings.start,
            settings.on_error,
        )
    )


def _track(spark: SparkSession, settings: Namespace) -> None:
    """Run the produce and process commands together."""
    topic = _build_topic(spark, settings)
    schedule = _build_schedule(settings)
    _await_queries(
        *run_tracker(
            spark,
            settings.landing,
            topic,
            settings.warehouse,
            schedule,
            _build_bounding_box(settings),
        )
    )


def _process_history(spark: SparkSession, settings: Namespace) -> None:
    """Upsert reports from the topic into all three warehouse tables by event time, and close timed-out flights."""
    store = create_tables(spark, settings.warehouse)
    _await_queries(
        maintain_warehouse(
            _read_report_stream(spark, settings),
            store,
            _build_schedule(settings),
            _build_lateness(settings),
        )
    )


def _deliver(spark: SparkSession, settings: Namespace) -> None:
    """Upsert reports from the topic into the live tables of the database configured by the DB_* environment variables."""
    database = LiveDatabase(
        spark, DatabaseSettings.from_environment(settings.environment)
    )
    _await_queries(
        maintain_live_database(
            _read_report_stream(spark, settings),
            database,
            _build_schedule(settings),
            settings.rejects,
        )
    )


def _record(spark: SparkSession, settings: Namespace) -> None:
    """Copy the topic's messages to a directory, byte for byte."""
    _await_queries(
        record_topic(
            spark,
            _build_topic(spark, settings),
            settings.output,
            _build_schedule(settings),
            settings.start,
        )
    )


def _watch_flights(spark: SparkSession, settings: Namespace) -> None:
    """Maintain a table of flights and routes keyed by transponder, without a warehouse."""
    store = TableStore(spark, settings.output)
    _await_queries(
        maintain_flight_history(
            _read_report_stream(spark, settings),
            store,
            _build_schedule(settings),
            _build_lateness(settings),
        )
    )


def _watch_positions(spark: SparkSession, settings: Namespace) -> None:
    """Deduplicate positions and append them to the output."""
    reports = _read_report_stream(spark, settings)
    _await_queries(
        append_distinct_positions(
            reports,
            settings.output,
            _build_schedule(settings),
            _build_lateness(settings),
        )
    )


def _watch_silence(spark: SparkSession, settings: Namespace) -> None:
    """Append an alert whenever an aircraft stops reporting."""
    monitor = SilenceMonitor(spark, settings.output)
    _await_queries(
        monitor.start(
            _read_report_stream(spark, settings),
            _build_schedule(settings),
            _build_lateness(settings),
        )
    )


def _watch_crossings(spark: SparkSession, settings: Namespace) -> None:
    """Append an event whenever an aircraft enters or leaves a watch box."""
    monitor = GeofenceMonitor(
        spark, settings.output, read_parquet(spark, settings.boxes, WATCH_BOXES)
    )
    _await_queries(
        monitor.start(_read_report_stream(spark, settings), _build_schedule(settings))
    )


def _watch_windows(spark: SparkSession, settings: Namespace) -> None:
    """Maintain sliding-window traffic aggregates for each watch box."""
    boxes = read_parquet(spark, settings.boxes, WATCH_BOXES)
    store = TableStore(spark, settings.output)
    _await_queries(
        maintain_traffic_windows(
            _read_report_stream(spark, settings),
            boxes,
            store,
            _build_schedule(settings),
            _build_lateness(settings),
        )
    )


def _watch_countries(spark: SparkSession, settings: Namespace) -> None:
    """Maintain hourly traffic aggregates by each aircraft's registered country."""
    warehouse = TableStore(spark, settings.warehouse)
    store = TableStore(spark, settings.output)
    _await_queries(
        maintain_country_traffic(
            _read_report_stream(spark, settings),
            warehouse,
            store,
            _build_schedule(settings),
        )
    )


def _add_stream_options(
    parser: ArgumentParser, environment: Mapping[str, str], interval_s: float
) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which this stream keeps its progress",
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what has arrived, then stop"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=interval_s,
        help="seconds between batches (%(default)s)",
    )
    topic_group = parser.add_argument_group("topic")
    topic_group.add_argument(
        "--topic-folder", help="keep the topic in this folder instead of on Kafka"
    )
    servers = environment.get("KAFKA_BOOTSTRAP_SERVERS")
    topic_name = environment.get("KAFKA_TOPIC", DEFAULT_TOPIC)
    topic_group.add_argument(
        "--kafka-servers",
        default=servers,
        help="brokers, or else KAFKA_BOOTSTRAP_SERVERS",
    )
    topic_group.add_argument(
        "--kafka-topic",
        default=topic_name,
        help="topic name, or else KAFKA_TOPIC (%(default)s)",
    )
    topic_group.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="connector option",
    )


def add_commands(registry: CommandRegistry, environment: Mapping[str, str]) -> None:
    """Register the streaming commands."""

    def add_producer(name: str, handler: Handler, *path_args: str) -> None:
        parser = registry.add(name, handler, *path_args)
        _add_stream_options(
            parser,
            environment,
            float(environment.get("POLL_INTERVAL", POLL_INTERVAL_S)),
        )
        box_env_vars = tuple(f"BOX_{field.upper()}" for field in Box._fields)
        default_box = [
            float(environment.get(env_var, default))
            for env_var, default in zip(box_env_vars, HOME_BOX, strict=True)
        ]
        parser.add_argument(
            "--box",
            nargs=4,
            type=float,
            default=default_box,
            metavar=box_env_vars,
            help="area to publish",
        )
        parser.add_argument(
            "--everywhere",
            action="store_true",
            help="publish reports outside the box too",
        )

    def add_consumer(name: str, handler: Handler, *path_args: str) -> ArgumentParser:
        parser = registry.add(name, handler, *path_args)
        _add_stream_options(parser, environment, interval_s=0)
        parser.add_argument(
            "--start",
            choices=get_args(StartPosition),
            default="latest",
            help="position of first run",
        )
        return parser

    def add_event_time_consumer(name: str, handler: Handler, *path_args: str) -> None:
        event_time_group = add_consumer(name, handler, *path_args).add_argument_group(
            "event time, in seconds"
        )
        default_policy = LatenessPolicy()
        for option, default, help_text in (
            (
                "--lateness",
                default_policy.limit_s,
                "greatest age of a report on arrival",
            ),
            (
                "--arrival-slack",
                default_policy.arrival_slack_s,
                "lag between partitions of the topic that costs no extra work",
            ),
            (
                "--lead",
                default_policy.lead_s,
                "if given, ignore reports dated more than this after their arrival",
            ),
        ):
            event_time_group.add_argument(
                option, type=int, default=default, help=f"{help_text} (%(default)s)"
            )

    add_producer("produce", _produce, "landing", "poll_log")
    add_consumer("process", _process, "warehouse").add_argument(
        "--on-error",
        choices=get_args(OnError),
        default="quarantine",
        help="whether an over-wide report is set aside alone or makes its whole batch be skipped",
    )
    add_producer("track", _track, "landing", "warehouse")
    add_event_time_consumer("process-history", _process_history, "warehouse")
    deliver_parser = add_consumer("deliver", _deliver)
    deliver_parser.add_argument(
        "--rejects",
        help="folder for over-wide reports, instead of one in the checkpoint",
    )
    deliver_parser.set_defaults(environment=environment)
    add_consumer("record", _record, "output")
    add_event_time_consumer("watch-flights", _watch_flights, "output")
    add_event_time_consumer("watch-positions", _watch_positions, "output")
    add_event_time_consumer("watch-silence", _watch_silence, "output")
    add_consumer("watch-crossings", _watch_crossings, "boxes", "output")
    add_event_time_consumer("watch-windows", _watch_windows, "boxes", "output")
    add_consumer("watch-countries", _watch_countries, "warehouse", "output")
