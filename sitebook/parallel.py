"""Run independent Spark actions concurrently, so that small tables do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[[Item], Result],
    item: Item,
) -> Future[Result]:
    """Submit `action(item)` to the pool, inheriting the caller's job group and tags."""
    return pool.submit(inheritable_thread_target(spark)(action), item)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on all items concurrently and return the results keyed by item."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {item: submit(spark, pool, action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
