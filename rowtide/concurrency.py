"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run tasks in a thread pool to make use of idle cores. They must write to different tables.

    Waits for all tasks to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `func` to all `items` concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, [partial(func, item) for item in items]))
    )
