"""Spark session configuration and concurrent submission of independent jobs."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many small queries after each large one; these three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; if `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("claimladder").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: bool | int) -> None:
    """Set a config value for the rest of the session, unless it has already been set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. When scopes overlap, the last to exit restores all original values."""
    try:
        with _lock:
            _active_scope_counts[spark] += 1
            original_settings = _saved_settings.setdefault(spark, {})
            for key, value in settings.items():
                original_settings.setdefault(key, spark.conf.get(key, None))
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for key, value in _saved_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
