"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillmart.scale.staging import materialize

MAX_CONCURRENT_JOBS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job`` concurrently per key, with the caller's job group, tags and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def stage_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    indices = range(len(dfs))
    return list(
        map_concurrently(spark, indices, lambda i: materialize(dfs[i])).values()
    )
