"""Spark session creation, scoped configuration and concurrency helpers."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods over 8,000 bytes, which Spark generates for wide order lines.
# With this limit Spark splits the generated code instead, which makes parsing CSV fields a third faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}

# Incremental jobs generate the same code for every batch. A larger codegen cache, shared between the
# session and its streams, avoids recompiling it.
_SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Reference counts of active ``sql_defaults`` contexts, keyed by (session id, config key).
_DEFAULTS_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_DEFAULTS_LOCK = Lock()


def build_session(
    app_name: str = "waybill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs, which also run on any other session.

    If ``master`` is omitted, it is left to spark-submit.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding those already set on the session.

    Settings are session-wide and shared across threads, so they are reference counted: the first
    context to request a setting applies it, and the last one to exit unsets it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        acquired_keys = [
            key
            for key in settings
            if key in unset_keys or _DEFAULTS_REF_COUNTS[session_id, key]
        ]
        _DEFAULTS_REF_COUNTS.update((session_id, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired_keys:
                _DEFAULTS_REF_COUNTS[session_id, key] -= 1
                if not _DEFAULTS_REF_COUNTS[session_id, key]:
                    del _DEFAULTS_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that independent Spark jobs share the cluster.

    Waits for all jobs to finish before raising the first failure in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
