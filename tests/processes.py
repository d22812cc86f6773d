"""Run a job as the first job of a new Spark process, as `spark-submit` does."""

from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from typing import Any

from skyledger.session import build_session


def _run(job: Callable, *args: Any) -> Any:
    with build_session(
        settings={"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
    ) as spark:
        try:
            return job(spark, *args)
        except Exception as error:
            # Exceptions that reference a JVM object cannot be pickled and sent to the parent process.
            raise RuntimeError(str(error)) from None


def run_in_fresh_session(job: Callable, *args: Any) -> Any:
    """Return the result of `job(spark, *args)`, run in a subprocess whose session has not planned any queries."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run, job, *args).result()
