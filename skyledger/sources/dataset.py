"""Readers for a dataset: a directory of recorded feeds and a warehouse snapshot, one `<name>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas

# Default snapshot time of a dataset's stored tables: 2024-05-06 12:00 UTC.
SNAPSHOT_TS = 1_714_996_800

TABLES = {
    "api_polls": schemas.API_POLLS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "position_reports": schemas.POSITION_REPORTS,
    **schemas.STAR_SCHEMA,
    "staged_aircrafts": schemas.DIM_AIRCRAFTS.toNullable(),
    "staged_status": schemas.LIVE_STATUS.toNullable(),
    "staged_sessions": schemas.STAGED_SESSIONS,
    "aircraft_deletions": schemas.AIRCRAFT_DELETIONS,
    "watch_boxes": schemas.WATCH_BOXES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a directory recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
