"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 6


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the actions in a thread pool and return their results by name.

    This keeps the cluster busy when an action's final stage has few tasks. Actions inherit the
    caller's job group and scratch scope. If one fails, its exception is raised after all finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
