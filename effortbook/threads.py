"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def with_job_context(spark: SparkSession, func: Callable) -> Callable:
    """Wrap `func` so that it inherits the caller's job group and tags when run in another thread."""
    return inheritable_thread_target(spark)(func)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Map `func` over `items` concurrently, preserving order. Errors are raised after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(with_job_context(spark, func), item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable) -> list:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda task: task(), tasks)
