"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    This lets small actions share the executors instead of queueing behind each other. Each action
    inherits the caller's job group and scratch scope. If one fails, its exception is raised after
    all have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    # Each extra thread needs its own JVM connection, so the calling thread runs the first action.
    with ThreadPoolExecutor(len(actions) - 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        first_result = actions[0]()
    return [first_result, *(future.result() for future in futures)]


def for_each(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
