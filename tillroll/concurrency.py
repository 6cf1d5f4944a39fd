"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run `jobs` concurrently and return their results in input order.

    Jobs inherit the caller's job group, so cancelling the group cancels all of them.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    thread_targets = [
        inheritable_thread_target(spark)(partial(copy_context().run, job))
        for job in jobs
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(lambda job: job(), thread_targets))
