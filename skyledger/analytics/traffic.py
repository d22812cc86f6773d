"""Traffic statistics over the report archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp, is_finite, to_kmh
from skyledger.functions.times import utc_date
from skyledger.operators.reports import (
    deduplicate_reports,
    drop_null_positions,
    drop_unkeyed,
    drop_unmappable,
    drop_nulls,
)
from skyledger.plans.ordering import RowOrder, cumulative_frame
from skyledger.plans.quantiles import exact_median, ranked_values
from skyledger.rules import MAX_VELOCITY, UNKNOWN_COUNTRY
from skyledger.sources.dataset import read_table

ALL = "(all)"

# Web Mercator tiles end just beyond this latitude.
MAX_TILE_LATITUDE = 85.0

ALTITUDE_BAND_M = 1000


def roll_up_traffic(reports: DataFrame) -> DataFrame:
    """Compute report counts, exact distinct aircraft counts and means over a cube of UTC day and country."""
    speed_kmh = to_kmh(F.col("velocity"))
    # Pre-aggregate by aircraft, day and country so the cube's four grouping sets don't replicate every report.
    aircraft_days = (
        deduplicate_reports(
            drop_unkeyed(drop_null_positions(reports)),
            utc_date(F.col("received_at")).alias("day"),
            F.coalesce("origin_country", F.lit(UNKNOWN_COUNTRY)).alias("origin"),
            "icao24",
            "velocity",
            "altitude",
        )
        .groupBy("day", "origin", "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.sum(speed_kmh).alias("kmh_sum"),
            F.count(speed_kmh).alias("kmh_count"),
            F.sum("altitude").alias("altitude_sum"),
            F.count("altitude").alias("altitude_count"),
        )
    )
    traffic_cube = aircraft_days.cube("day", "origin").agg(
        F.lit(["day_country", "day", "country", "total"])[
            F.grouping_id().cast("int")
        ].alias("grain"),
        F.sum("reports").alias("reports"),
        F.count_distinct("icao24").alias("aircraft"),
        F.try_divide(F.sum("kmh_sum"), F.sum("kmh_count")).alias("avg_kmh"),
        F.try_divide(F.sum("altitude_sum"), F.sum("altitude_count")).alias(
            "avg_altitude"
        ),
    )
    return traffic_cube.select(
        "grain",
        F.coalesce(F.col("day").cast("string"), F.lit(ALL)).alias("arrival_date"),
        F.coalesce("origin", F.lit(ALL)).alias("country"),
        "reports",
        "aircraft",
        "avg_kmh",
        "avg_altitude",
    )


def tile_density(
    reports: DataFrame, zoom_levels: Sequence[int] = (4, 7, 10)
) -> DataFrame:
    """Compute report counts, exact distinct aircraft counts and mean altitude per Web Mercator tile and zoom level.

    Raw reports are aggregated only at the highest zoom. Coarser tile indices are derived by bit shifting.
    """
    max_zoom = max(zoom_levels)
    lat_rad = F.radians("latitude")
    tiles_per_axis = 2**max_zoom
    x = F.least(
        F.floor((F.col("longitude") + 180) / 360 * tiles_per_axis),
        F.lit(tiles_per_axis - 1),
    )
    y = F.floor(
        (1 - F.ln(F.tan(lat_rad) + 1 / F.cos(lat_rad)) / F.pi()) / 2 * tiles_per_axis
    )
    mappable_reports = drop_unmappable(reports).filter(
        F.col("latitude").between(-MAX_TILE_LATITUDE, MAX_TILE_LATITUDE)
    )
    tiles = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            F.shiftright("x", max_zoom - zoom).alias("tile_x"),
            F.shiftright("y", max_zoom - zoom).alias("tile_y"),
        )
        for zoom in zoom_levels
    ]
    return (
        deduplicate_reports(
            mappable_reports,
            x.cast("int").alias("x"),
            y.cast("int").alias("y"),
            "icao24",
            "altitude",
        )
        .groupBy("x", "y", "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.sum("altitude").alias("sum"),
            F.count("altitude").alias("count"),
        )
        .select("*", F.inline(F.array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("reports").alias("reports"),
            F.count_distinct("icao24").alias("aircraft"),
            F.try_divide(F.sum("sum"), F.sum("count")).alias("avg_altitude"),
        )
    )


def speed_by_band_and_direction(reports: DataFrame) -> DataFrame:
    """Compute report counts and mean, exact median and maximum speed per altitude band and compass direction."""
    heading = F.col("true_track")
    speed_kmh = F.col("kmh")
    occurrences = F.col("occurrences")
    direction = (
        F.when((heading < 45) | (heading >= 315), "N")
        .when(heading < 135, "E")
        .when(heading < 225, "S")
        .otherwise("W")
    )
    # Clamp only to prevent extreme altitudes from overflowing a 64-bit integer.
    band = (
        F.floor(clamp(F.col("altitude"), -9e18, 9e18) / ALTITUDE_BAND_M)
        * ALTITUDE_BAND_M
    )
    valid_reports = reports.filter(
        is_finite(F.col("altitude"))
        & is_finite(F.col("velocity"))
        & heading.between(0, 360)
    )
    speeds = valid_reports.select(
        "seq",
        band.alias("band_m"),
        direction.alias("direction"),
        to_kmh(F.col("velocity")).alias("kmh"),
    )
    return (
        ranked_values(
            speeds.distinct(),
            RowOrder.sampled(speeds, ["band_m", "direction"], ["kmh"]),
        )
        .groupBy("band_m", "direction")
        .agg(
            F.sum(occurrences).alias("reports"),
            (F.sum(speed_kmh * occurrences) / F.sum(occurrences)).alias("avg_kmh"),
            exact_median(speed_kmh).alias("median_kmh"),
            F.max(speed_kmh).alias("max_kmh"),
        )
        .withColumn(
            "band_share",
            F.col("reports") / F.sum("reports").over(Window.partitionBy("band_m")),
        )
        .select(
            "band_m",
            "direction",
            "reports",
            "band_share",
            "avg_kmh",
            "median_kmh",
            "max_kmh",
        )
    )


def top_aircraft_by_speed(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the fastest report of the `top_n` fastest aircraft per UTC day and country, ignoring out-of-range speeds."""
    sort_key = F.struct((-F.col("velocity")).alias("slowness"), "seq")
    rank_window = Window.partitionBy("arrival_date", "origin_country").orderBy(
        F.desc("best.velocity"), "best.seq"
    )
    return (
        drop_nulls(reports, "icao24", "origin_country")
        .filter(F.col("velocity").between(0, MAX_VELOCITY))
        .groupBy(
            utc_date(F.col("received_at")).alias("arrival_date"),
            "origin_country",
            "icao24",
        )
        .agg(F.min_by(F.struct("seq", "altitude", "velocity"), sort_key).alias("best"))
        .withColumn("speed_rank", F.row_number().over(rank_window))
        .filter(F.col("speed_rank") <= top_n)
        .select(
            "arrival_date",
            "origin_country",
            "speed_rank",
            "icao24",
            "best.seq",
            "best.altitude",
            to_kmh(F.col("best.velocity")).alias("velocity_kmh"),
        )
    )


def daily_fleet_stats(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """Count active, new and returning (seen the day before) aircraft per UTC day, with the cumulative fleet size."""
    registered_aircraft = (
        drop_nulls(dim, "transponder_hex")
        .select(F.col("transponder_hex").alias("icao24"))
        .distinct()
    )
    day = F.col("arrival_date")
    last_seen = F.col("last_seen")
    daily_counts = (
        drop_unkeyed(drop_null_positions(reports))
        .select("icao24", utc_date(F.col("received_at")).alias("arrival_date"))
        .distinct()
        .withColumn(
            "last_seen", F.lag(day).over(Window.partitionBy("icao24").orderBy(day))
        )
        .join(
            registered_aircraft.withColumn("registered", F.lit(True)), "icao24", "left"
        )
        .groupBy(day)
        .agg(
            F.count("*").alias("active"),
            F.count_if(last_seen.isNull() & F.col("registered").isNull()).alias(
                "first_seen"
            ),
            F.count_if(F.date_diff(day, last_seen) == 1).alias("returned"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_new_aircraft = F.sum("first_seen").over(
        cumulative_frame(Window.orderBy(day))
    )
    return daily_counts.withColumn(
        "fleet_size",
        registered_aircraft.agg(F.count("*")).scalar() + cumulative_new_aircraft,
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day and country, with subtotals and a grand total."""
    return roll_up_traffic(read_table(spark, data_dir, "position_reports"))


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic heat map at three zoom levels."""
    return tile_density(read_table(spark, data_dir, "position_reports"))


def altitude_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of traffic and speed by altitude band and compass direction."""
    return speed_by_band_and_direction(read_table(spark, data_dir, "position_reports"))


def fastest_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest aircraft per day and country."""
    return top_aircraft_by_speed(read_table(spark, data_dir, "position_reports"))


def fleet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily growth of the known fleet."""
    return daily_fleet_stats(
        read_table(spark, data_dir, "position_reports"),
        read_table(spark, data_dir, "dim_aircrafts"),
    )
