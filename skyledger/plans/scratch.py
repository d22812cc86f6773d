"""Intermediate results on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.sources.files import FileSystem

# Write options that skip the _SUCCESS marker, for directories whose completion is signalled another way.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_COALESCE_CACHED_PARTITIONS_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A session on one machine that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return scratch_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent_dir = f"{get_scratch_dir(spark).rstrip('/')}/skyledger/{label}"
    fs = FileSystem(spark, parent_dir)
    path = fs.fresh_path(parent_dir)
    if stack := _cleanup_stack.get():
        stack.callback(fs.discard, path)
    return path


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Delete scratch paths allocated in this context on exit. Results that read them must not be used afterwards."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table in the scratch directory and read it back, truncating its lineage.

    Unlike a checkpoint, a table supports column pruning downstream and gives the optimizer accurate size
    statistics.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**NO_SUCCESS_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with aggregate metrics computed over the written rows."""
    materialized_df = materialize(df)
    return materialized_df, list(materialized_df.agg(*metrics).first())


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    # By default a cached plan keeps every shuffle partition, however small, and each later becomes an output file.
    conf = df.sparkSession.conf
    original_value = conf.get(_COALESCE_CACHED_PARTITIONS_KEY)
    conf.set(_COALESCE_CACHED_PARTITIONS_KEY, "true")
    try:
        df.persist()
    finally:
        conf.set(_COALESCE_CACHED_PARTITIONS_KEY, original_value)
    try:
        yield df
    finally:
        df.unpersist()
