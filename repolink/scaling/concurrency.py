"""Submit independent Spark jobs concurrently, so that stragglers don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side[T](spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps concurrently and return their results in order.

    Each thread inherits the caller's job group and scratch scope.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
