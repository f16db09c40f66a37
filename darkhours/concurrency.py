"""Submitting independent Spark jobs at the same time."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps side by side and return their results in order.

    One job's tail then overlaps with the others' work instead of leaving executors idle. If a
    step fails, the others still finish before its error is raised, so no write is left in flight.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        in_same_job_group = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in in_same_job_group]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, step: Callable, items: Iterable) -> list:
    """Apply ``step`` to a few items side by side, as :func:`together` does."""
    return run_concurrently(spark, *(partial(step, item) for item in items))


def computed_once(method: Callable) -> property:
    """A cached property for which concurrent readers wait, instead of repeating its Spark jobs."""

    @wraps(method)
    def read(owner):
        slot = vars(owner).setdefault(
            f"_{method.__name__}_slot", {"lock": threading.Lock()}
        )
        with slot["lock"]:
            if "value" not in slot:
                slot["value"] = method(owner)
        return slot["value"]

    return property(read)
