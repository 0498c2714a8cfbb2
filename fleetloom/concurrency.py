"""Submit independent Spark jobs concurrently so small jobs do not queue behind large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on each item in the caller's job group. Wait for all jobs, then raise the first error, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run distinct jobs concurrently and return their results in argument order."""
    return list(run_concurrently(spark, jobs, lambda job: job()).values())
