"""Checkpointed corpus pipelines that resume after the last completed stage if interrupted."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arbortally.scratch import scratch_scope, minimize_disk_usage
from arbortally.sinks.versions import VersionStore
from arbortally.sources.tables import read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
"""A stage name and a transform that takes the session, current documents and data directory."""


class StagedRun:
    """The checkpoints of one run. Use a separate directory for each corpus and pseudonym secret."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._spark = spark
        self._results = VersionStore(spark, checkpoint_dir)

    def complete(self, stages: Sequence[Stage], data_dir: str) -> DataFrame:
        """Run the remaining stages on `documents` and return the final stage's output.

        Each stage's output is written as Parquet and read back for the next stage. Partial writes
        are ignored. A stage's scratch directories are cleaned up as soon as its output is written.
        """
        completed = self.paths()
        if list(completed) != [name for name, _ in stages[: len(completed)]]:
            raise ValueError(
                f"the folder holds a run of other stages: {', '.join(completed)}"
            )
        docs = read_table(self._spark, data_dir, "documents")
        if completed:
            docs = self._spark.read.parquet(list(completed.values())[-1])
        for name, transform in stages[len(completed) :]:
            with scratch_scope(), self._results.add(name) as checkpoint:
                result = transform(self._spark, docs, data_dir)
                with minimize_disk_usage(self._spark):
                    result.write.parquet(checkpoint.path)
            docs = self._spark.read.schema(result.schema).parquet(checkpoint.path)
        return docs

    def paths(self) -> dict[str, str]:
        """Return the Parquet path of each completed stage, in execution order."""
        return {result.label: result.path for result in self._results.finished()}

    def row_counts(self) -> dict[str, int]:
        """Return the output row count of each completed stage."""
        return {
            name: self._spark.read.parquet(path).count()
            for name, path in self.paths().items()
        }
