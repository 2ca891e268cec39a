"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def start_session(app_name: str, web_ui: bool = False) -> SparkSession:
    """Get or create the CLI's SparkSession. Master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )


@cache
def reuse_freed_memory() -> None:
    """Let a worker retain up to 60 MB of freed memory to avoid page faults on later array allocations.

    glibc sets its trim threshold to twice the largest freed block. Other allocators ignore the untouched block.
    """
    bytes(30_000_000)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run Spark actions concurrently and return their results in input order.

    Waits for all actions to finish, then raises the first exception, if any. Each action inherits the
    caller's job group and scheduler pool, so cancelling the caller's jobs cancels these too.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
