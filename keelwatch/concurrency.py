"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to all items concurrently and wait for every call, even if one fails.

    Each call runs in its own thread, which inherits the caller's job group and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = {item: pool.submit(wrap_target(func), item) for item in items}
    return {item: future.result() for item, future in futures.items()}


def run_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run distinct steps concurrently and return their results in argument order."""
    return list(map_parallel(spark, lambda step: step(), steps).values())
