"""Independent Spark jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
#: Jobs handed to Spark at once; it shares the executors among them.
AT_ONCE = 8


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """The result of every job by name; each runs in a scheduler pool of its own.

    All jobs run to their end before the first failure is raised, so one that
    fails leaves the others' work done.  With ``spark.scheduler.mode=FAIR`` a large
    job doesn't hold up small ones.
    """

    def run(name: str, job: Callable[[], Result]) -> Result:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return job()

    with ThreadPoolExecutor(AT_ONCE) as threads:
        started = {name: threads.submit(inheritable_thread_target(spark)(run), name, job) for name, job in jobs.items()}
    return {name: task.result() for name, task in started.items()}
