"""Submit Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], concurrency: int
) -> list[Result]:
    """Run jobs in a thread pool, so jobs on small tables can use the cores that large ones leave idle.

    Threads inherit the caller's job group and scheduler pool. Results are returned in submission order.
    """
    # Each thread needs its own copy of Spark's local properties, captured here in the calling thread.
    initializers = [
        inheritable_thread_target(spark)(lambda: None) for _ in range(concurrency)
    ]
    with ThreadPoolExecutor(
        concurrency, initializer=lambda: initializers.pop()()
    ) as pool:
        return list(pool.map(lambda job: job(), jobs))
