"""Temporary overrides for Spark session settings that have no per-write option."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def set_to(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. It is session-wide, so it must be safe for other threads."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        elif previous_value != value:
            spark.conf.set(setting, previous_value)


def setting_enabled(spark: SparkSession, setting: str) -> AbstractContextManager[None]:
    """Temporarily enable a boolean setting. See `set_to`."""
    return set_to(spark, setting, "true")
