"""Spark session setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; the library also works with a caller-provided session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream reruns the same plans in every micro-batch, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is per class loader, and artifact isolation would create a new one on every stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master and resource settings are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
