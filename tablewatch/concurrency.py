"""Submit Spark jobs for multiple tables concurrently, so that small tables do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_TABLES = 10


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_TABLES,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``max_workers`` threads. Submit tasks and return results in input order.

    Each thread inherits the caller's job group and scheduler pool, so cancelling a run cancels all of its jobs.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
