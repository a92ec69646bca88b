"""SparkSession helpers for temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# For chained checkpoints: delete each step's shuffle files when it completes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For wide projections: the JVM does not JIT-compile methods above this size, so have Spark use smaller ones.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

MAX_CONCURRENT_CALLS = 40


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> dict:
    """Call ``func(item)`` for each item in a thread pool and return the results keyed by item.

    A model fit is a sequence of short Spark jobs, so concurrent fits use cores that would otherwise be idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
