"""Performance settings read from the Spark session config. Neither setting affects results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.arbortally.broadcastBytes"
ROWS_PER_TASK = "spark.arbortally.rowsPerTask"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, applied to a table's measured uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key or file is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def session_with(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            try:
                new_session.conf.set(key, value)
            except AnalysisException as error:
                # The builder may have set immutable application-level configs, such as memory.
                if not error.getCondition().startswith("CANNOT_MODIFY"):
                    raise
    return new_session


@contextmanager
def overridden(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override the session config for work started inside the block and restore it on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
