"""Materialize intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from arbortally import settings
from arbortally.filesystem import Location
from arbortally.functions.keys import named, total

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Where it is unset, a local session gets a temporary folder. A cluster session is refused,
    because its executors would not share one.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="arbortally-"))
    return sc.getCheckpointDir()


class _ScratchFolder(Location):
    """A randomly named folder owned by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/arbortally/{prefix}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._system.delete(self._path, True)


_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_step_rows: ContextVar[int | None] = ContextVar("step_rows", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = _ScratchFolder(spark, prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames built in the block may read those folders, so consume them before leaving it.
    """
    scoped_folders: list[_ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def minimize_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write.

    Otherwise a job with many materialized steps accumulates shuffle files until garbage collection.
    """
    return settings.overridden(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


@contextmanager
def steps_of_about(n_rows: int) -> Iterator[None]:
    """Limit each step materialized in the block to the number of files needed for `n_rows` rows.

    Otherwise a small step of a large job may be written as one tiny file per shuffle partition.
    """
    token = _step_rows.set(n_rows)
    try:
        yield
    finally:
        _step_rows.reset(token)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame`, preserving its partitioning and row order within partitions."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with upper bounds on its row count and uncompressed size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Measured":
        columns = [column_mapping.get(column, column) for column in self.frame.columns]
        return replace(self, frame=self.frame.toDF(*columns))

    def shrink(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a transform that only drops rows or columns.

        The result is materialized again only if the current size exceeds the broadcast threshold.
        """
        reduced_df = transform(self.frame)
        return (
            replace(self, frame=reduced_df)
            if self.fits_broadcast
            else materialize(reduced_df)
        )


def materialize(frame: DataFrame, **metrics: Column) -> Measured:
    """Write `frame` to scratch storage as Parquet, collect size metrics, and read it back.

    `metrics` are extra aggregates computed in the same pass. Unlike a checkpoint, this resets the
    planner's size estimates, which would otherwise multiply with every loop iteration.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    row_bytes = sum(_value_bytes(field) for field in frame.schema.fields)
    all_metrics = {"n_rows": F.count("*"), "n_bytes": total(row_bytes), **metrics}
    observation = Observation()
    metric_exprs = [all_metrics[name].alias(name) for name in all_metrics]
    _limit_output_files(frame).observe(observation, *metric_exprs).write.parquet(path)
    metric_values = observation.get
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return Measured(
        materialized_df,
        metric_values.pop("n_rows"),
        metric_values.pop("n_bytes"),
        metric_values,
    )


def _limit_output_files(frame: DataFrame) -> DataFrame:
    if (n_rows := _step_rows.get()) is None:
        return frame
    spark = frame.sparkSession
    n_files = n_rows // settings.rows_per_task(spark) + 1
    should_repartition = n_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(n_files) if should_repartition else frame


def _value_bytes(field: StructField) -> Column:
    fixed_bytes = F.lit(8).cast("bigint")
    value = named(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return fixed_bytes
    return fixed_bytes + F.coalesce(F.octet_length(value), F.lit(0))
