"""SparkSession utilities. Only the CLI creates a session; other modules take it as an argument."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join to avoid a sort when every merchant partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late-arriving purchases create small files in older months. The default 4 MB open cost
    # overestimates them and skews the scan, leaving some tasks with almost no rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Unlike the default INT96, this encoding has statistics that let date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override the defaults.

    Job results don't depend on the defaults, including the time zone.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Thread-safe, reference-counted SQL settings, reverted when the last context exits."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings, self._lock = settings, Lock()
        self._users: Counter[SparkSession] = Counter()
        self._undo: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def applied(
        self, spark: SparkSession, overrides: Mapping[str, str] | None = None
    ) -> Iterator[None]:
        """Apply the settings to the session for the duration of a ``with`` block.

        When contexts overlap, only the first one's ``overrides`` are used, and they apply to all.
        """
        settings = {**self._settings, **(overrides or {})}
        with self._lock:
            if not self._users[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(session_settings(spark, settings))
            self._users[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._users[spark] -= 1
                if not self._users[spark]:
                    del self._users[spark]
                    self._undo.pop(spark).close()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
