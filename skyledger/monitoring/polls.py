"""Health metrics for the position service, derived from poll results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR_S, period_number
from skyledger.operators.polls import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    parse_polls,
    vector_field,
)
from skyledger.plans.ordering import (
    RowOrder,
    following,
    max_before,
    previous,
    with_window_lookups,
)
from skyledger.plans.scratch import materialize
from skyledger.sources.dataset import read_table


def hourly_availability(polls: DataFrame) -> DataFrame:
    """Count polls by status category per UTC hour, with hourly and rolling 24-hour success rates."""
    status = F.col("status_code")
    hour_offset = F.col("ahead")
    hourly_counts = polls.groupBy(
        period_number(F.col("polled_at"), HOUR_S).alias("hour")
    ).agg(
        F.struct(
            F.count("*").alias("polls"),
            F.count_if(status == HTTP_OK).alias("answered"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.count_if(status.isNull()).alias("no_response"),
            F.count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("http_errors"),
            F.count_distinct("run_id").alias("runs"),
        ).alias("counts")
    )
    # Explode each hour into the 24 rolling windows that contain it, to avoid a global sort.
    return (
        hourly_counts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy(
            F.timestamp_seconds((F.col("hour") + hour_offset) * HOUR_S).alias(
                "hour_start"
            )
        )
        .agg(
            F.max(F.when(hour_offset == 0, F.col("counts"))).alias("own"),
            (F.sum("counts.answered") / F.sum("counts.polls")).alias(
                "availability_24h"
            ),
        )
        .filter(F.col("own").isNotNull())
        .withColumn("availability", F.col("own.answered") / F.col("own.polls"))
        .select("hour_start", "own.*", "availability", "availability_24h")
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each poller's streaks of consecutive non-200 polls, with the next poll's time as the recovery time."""
    poll_id = F.col("poll_id")
    status = F.col("status_code")
    is_success = status.eqNullSafe(HTTP_OK)
    windowed_polls = with_window_lookups(
        polls.select("run_id", poll_id, "polled_at", status),
        RowOrder.sampled(polls, ["run_id"], ["poll_id"]),
        last_good_poll=max_before(F.when(is_success, poll_id)),
        next_polled_at=following(F.col("polled_at")),
    )
    return (
        windowed_polls.filter(~is_success)
        .groupBy("run_id", "last_good_poll")
        .agg(
            F.min(poll_id).alias("first_poll_id"),
            F.min_by("polled_at", poll_id).alias("started_at"),
            F.count("*").alias("bad_polls"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.max_by("next_polled_at", poll_id).alias("recovered_at"),
        )
        .drop("last_good_poll")
    )


def snapshot_turnover(polls: DataFrame) -> DataFrame:
    """Count the aircraft retained, added and removed between each poller's consecutive successful polls."""

    def size_or_zero(codes: Column) -> Column:
        return F.coalesce(F.array_size(codes), F.lit(0)).cast("long")

    distinct_codes = F.array_distinct(
        F.array_compact(
            F.transform("vectors", lambda vector: vector_field(vector, "icao24"))
        )
    )
    # Both sides of the comparison read this, so materialize it to parse the response bodies only once.
    snapshots = materialize(
        parse_polls(polls)
        .filter("answered")
        .select("run_id", "poll_id", distinct_codes.alias("codes"))
    )
    order = RowOrder.sampled(polls, ["run_id"], ["poll_id"])
    current_codes = F.col("codes")
    prev_codes = F.col("before.codes")
    retained_count = F.col("stayed")
    return (
        with_window_lookups(
            snapshots, order, before=previous(F.struct("poll_id", "codes"))
        )
        .withColumn(
            "stayed", size_or_zero(F.array_intersect(current_codes, prev_codes))
        )
        .select(
            "poll_id",
            "run_id",
            F.col("before.poll_id").alias("previous_poll_id"),
            size_or_zero(current_codes).alias("aircraft"),
            retained_count,
            (size_or_zero(current_codes) - retained_count).alias("appeared"),
            (size_or_zero(prev_codes) - retained_count).alias("vanished"),
        )
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly availability and rate limiting metrics for the position service in a dataset."""
    return hourly_availability(read_table(spark, data_dir, "api_polls"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streaks of failed polls in a dataset."""
    return find_outages(read_table(spark, data_dir, "api_polls"))


def poll_to_poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the set of aircraft changes between successive polls in a dataset."""
    return snapshot_turnover(read_table(spark, data_dir, "api_polls"))
