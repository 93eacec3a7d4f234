"""Spark session configuration for the library's jobs."""

from __future__ import annotations

import os
import threading
import weakref
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Boosting checkpoints its state repeatedly, so let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tasks are so short that waiting for TCP ACKs from Python workers doubles their
# runtime. Not used on clusters, where temp directory paths may be too long for Unix domain sockets.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

# Per session and config key: a stack of the original value followed by its active overrides.
_settings_overrides = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("playcast")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for jobs and streams started while the context is open.

    Contexts may overlap across threads. The original values are restored when the last one exits.
    """
    applied_keys = []
    try:
        with _lock:
            stacks = _settings_overrides.setdefault(spark, {})
            for key, value in settings.items():
                previous_values = stacks.get(key) or [spark.conf.get(key, None)]
                spark.conf.set(key, value)
                stacks[key] = [*previous_values, value]
                applied_keys.append(key)
        yield
    finally:
        with _lock:
            for key in applied_keys:
                newest_first = stacks.pop(key)[::-1]
                newest_first.remove(settings[key])
                if len(newest_first) > 1:
                    stacks[key] = newest_first[::-1]
                if newest_first[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, newest_first[0])
