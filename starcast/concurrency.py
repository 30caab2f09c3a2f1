"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run the actions in separate threads and return their results in input order.

    Their Spark jobs inherit the caller's job group and tags.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
