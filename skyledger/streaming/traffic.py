"""Streaming jobs that incrementally maintain traffic aggregate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from skyledger.functions.numbers import floor_to_multiple, to_kmh
from skyledger.functions.times import utc_date, utc_hour
from skyledger.jobs.warehouse import fork_warehouse
from skyledger.operators.aircraft import aircraft_by_transponder
from skyledger.operators.boxes import match_boxes
from skyledger.operators.reports import drop_null_positions, drop_unkeyed
from skyledger.plans.scratch import cached
from skyledger.rules import UNKNOWN_COUNTRY
from skyledger.schemas import DOUBLE, FIX_COLUMNS, TIMESTAMP, LONG, TEXT, make_schema
from skyledger.sources.dataset import read_table
from skyledger.sources.store import TableStore, Transaction
from skyledger.streaming.batches import BatchId, Schedule, commit_each_batch
from skyledger.streaming.clock import (
    LatenessPolicy,
    advance_clock,
    log_reports,
    read_logged_reports,
)
from skyledger.streaming.recordings import Recording

WINDOW_S = 900
SLIDE_S = 300

UNREGISTERED = "(unregistered)"

# Additive measures that can be merged across partial aggregates, unlike the mean derived from them.
_TRAFFIC_TOTAL_FIELDS = {"reports": LONG, "kmh_sum": DOUBLE, "kmh_count": LONG}

WINDOW_TABLES = {
    "traffic_windows": make_schema(
        box_id=LONG, window_start_ts=LONG, reports=LONG, aircraft=LONG, avg_kmh=DOUBLE
    ),
    "recent_reports": make_schema(
        seq=LONG,
        icao24=TEXT,
        time_position=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        velocity=DOUBLE,
    ),
}
COUNTRY_TRAFFIC = make_schema(
    day=DateType(),
    hour_start=TIMESTAMP,
    country=TEXT,
    avg_kmh=DOUBLE,
    max_altitude=DOUBLE,
    **_TRAFFIC_TOTAL_FIELDS,
)


def _partial_traffic_aggs() -> list[Column]:
    kmh = to_kmh(F.col("velocity"))
    return [
        F.count("*").alias("reports"),
        F.sum(kmh).alias("kmh_sum"),
        F.count(kmh).alias("kmh_count"),
    ]


def _merged_traffic_aggs() -> list[Column]:
    avg_kmh = F.try_divide(F.sum("kmh_sum"), F.sum("kmh_count"))
    return [
        *[F.sum(name).alias(name) for name in _TRAFFIC_TOTAL_FIELDS],
        avg_kmh.alias("avg_kmh"),
    ]


def aggregate_traffic_windows(reports: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute traffic metrics and the exact distinct `aircraft` count per box and sliding window.

    Reports are pre-aggregated per slide interval before being exploded into overlapping windows.
    """
    window_starts = F.array(
        *[F.col("slide") - offset for offset in range(0, WINDOW_S, SLIDE_S)]
    )
    return (
        match_boxes(reports, boxes)
        .groupBy(
            "box_id",
            floor_to_multiple(F.col("time_position"), SLIDE_S).alias("slide"),
            "icao24",
        )
        .agg(*_partial_traffic_aggs())
        .withColumn("window_start_ts", F.explode(window_starts))
        .groupBy("box_id", "window_start_ts")
        .agg(F.count_distinct("icao24").alias("aircraft"), *_merged_traffic_aggs())
    )


def maintain_traffic_windows(
    reports: DataFrame,
    boxes: DataFrame,
    store: TableStore,
    schedule: Schedule,
    lateness: LatenessPolicy = LatenessPolicy(),
) -> StreamingQuery:
    """Start a streaming query that maintains sliding-window metrics per watch box in `traffic_windows`.

    Windows still open to late data are recomputed in each batch from `recent_reports`, where replayed reports
    are deduplicated. Once the watermark passes a window, it is appended and its reports are evicted from state.
    A report behind the watermark reopens the windows from its event time onward.
    """
    with store.transaction() as tables:
        tables.create(WINDOW_TABLES)

    def process_batch(
        tables: Transaction, batch_reports: DataFrame, _: BatchId
    ) -> None:
        clock_update = advance_clock(tables, batch_reports, lateness)
        window_start = F.col("window_start_ts")
        if not clock_update:
            return
        previous_reports = tables.read("recent_reports")
        needs_recompute = (
            window_start > clock_update.before.horizon - WINDOW_S
            if clock_update.before
            else F.lit(True)
        )
        if clock_update.straggler_ts is not None:
            previous_reports = read_logged_reports(
                tables, clock_update.straggler_ts - WINDOW_S
            ).drop("received_at")
            needs_recompute = window_start > clock_update.straggler_ts - WINDOW_S
            reopened_keys = (
                tables.read("traffic_windows")
                .filter(needs_recompute)
                .select(window_start)
                .distinct()
            )
            tables.append(
                "traffic_windows", tables.take_out("traffic_windows", reopened_keys)
            )
        log_reports(tables, batch_reports)
        deduped_reports = previous_reports.unionByName(
            batch_reports.drop("received_at")
        ).distinct()
        finalized_cutoff = clock_update.now.horizon - WINDOW_S
        with cached(
            aggregate_traffic_windows(deduped_reports, boxes).filter(needs_recompute)
        ) as updated_windows:
            tables.append(
                "traffic_windows",
                updated_windows.filter(window_start <= finalized_cutoff),
            )
            tables.replace_part(
                "traffic_windows",
                "open",
                updated_windows.filter(window_start > finalized_cutoff),
            )
        tables.replace(
            "recent_reports",
            deduped_reports.filter(F.col("time_position") > finalized_cutoff),
        )

    valid_reports = lateness.timely(
        drop_unkeyed(drop_null_positions(reports.select(*FIX_COLUMNS, "velocity")))
    )
    return commit_each_batch(valid_reports, schedule, store, process_batch)


def _aggregate_traffic_with_country(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Aggregate reports per hour and aircraft, then join the dimension to add the registered country."""
    registered_country = F.coalesce("registered_country", F.lit(UNKNOWN_COUNTRY))
    return (
        reports.groupBy(utc_hour(F.col("received_at")).alias("hour_start"), "icao24")
        .agg(*_partial_traffic_aggs(), F.max("altitude").alias("max_altitude"))
        .join(aircraft_by_transponder(dim), "icao24", "left")
        .select(
            utc_date(F.col("hour_start")).alias("day"),
            "hour_start",
            F.when(F.col("aircraft_id").isNull(), UNREGISTERED)
            .otherwise(registered_country)
            .alias("country"),
            "max_altitude",
            *_TRAFFIC_TOTAL_FIELDS,
        )
    )


def maintain_country_traffic(
    reports: DataFrame, warehouse: TableStore, store: TableStore, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query that maintains hourly metrics by registered country in `country_traffic`.

    Each batch looks up countries in the current version of the warehouse's dimension. The table is partitioned
    by day, and a batch overwrites only the partitions it has reports for.
    """
    with store.transaction() as tables:
        tables.create({"country_traffic": COUNTRY_TRAFFIC})

    def process_batch(
        tables: Transaction, batch_reports: DataFrame, _: BatchId
    ) -> None:
        days = batch_reports.agg(F.collect_set(utc_date(F.col("received_at")))).first()[
            0
        ]
        if not days:
            return
        batch_traffic = _aggregate_traffic_with_country(
            batch_reports, warehouse.read("dim_aircrafts")
        )
        existing_traffic = tables.read(
            "country_traffic", [day.isoformat() for day in days]
        ).select(*batch_traffic.columns)
        grouped = existing_traffic.unionByName(batch_traffic).groupBy(
            "day", "hour_start", "country"
        )
        hourly_traffic = grouped.agg(
            *_merged_traffic_aggs(), F.max("max_altitude").alias("max_altitude")
        )
        tables.replace_days("country_traffic", hourly_traffic, "day")

    valid_reports = drop_unkeyed(drop_null_positions(reports))
    return commit_each_batch(
        valid_reports.select("received_at", "icao24", "velocity", "altitude"),
        schedule,
        store,
        process_batch,
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's reports and return metrics per watch box over 15-minute windows sliding every 5 minutes."""
    feed = Recording(spark, data_dir, "position_reports", [*FIX_COLUMNS, "velocity"])
    boxes = read_table(spark, data_dir, "watch_boxes")
    store = TableStore(spark, feed.output)
    feed.play(
        lambda reports: maintain_traffic_windows(reports, boxes, store, feed.schedule)
    )
    return store.read("traffic_windows")


def stream_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's reports and return hourly metrics by registered country."""
    feed = Recording(
        spark, data_dir, "position_reports", [*FIX_COLUMNS, "velocity", "altitude"]
    )
    warehouse = fork_warehouse(spark, data_dir, "dim_aircrafts")
    store = TableStore(spark, feed.output)
    feed.play(
        lambda reports: maintain_country_traffic(
            reports, warehouse, store, feed.schedule
        )
    )
    return store.read("country_traffic").select(
        "hour_start", "country", "reports", "avg_kmh", "max_altitude"
    )
