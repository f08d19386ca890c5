"""Parquet tables with atomic updates, built on `VersionStore`.

They differ in how much an update rewrites: the whole table, some partitions, or only changed keys.
Earlier versions stay on storage; `superseded` lists them for the owner's retention policy.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arbortally.filesystem import Location
from arbortally.sinks.versions import Version, VersionStore


class _StoredTable(ABC):
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._versions = VersionStore(spark, folder)

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self._versions.has(label)

    def superseded(self) -> list[str]:
        """List the folders that `read` will never use again: old versions and abandoned writes."""
        past_paths = self._versions.past_folders()
        live_paths = {version.path for version in self._live_versions()}
        return [path for path in past_paths if path not in live_paths]

    @abstractmethod
    def _live_versions(self) -> list[Version]:
        """Return the versions that make up the current table."""

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            null_columns = [F.lit(None).alias(name) for name in self._schema.names]
            return self._conform(self._spark.range(0).select(*null_columns))
        return self._spark.read.schema(self._schema).parquet(
            *[v.path for v in versions]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[df[field.name].cast(field.dataType) for field in self._schema]
        )


class SnapshotTable(_StoredTable):
    """A table in which each update writes a full snapshot."""

    def read(self) -> DataFrame:
        return self._scan(self._live_versions())

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Write `df`, which may be derived from `read`, unless `label` is already committed."""
        if not self.has(label):
            with self._versions.add(label) as version:
                self._conform(df).write.parquet(version.path)

    def _live_versions(self) -> list[Version]:
        return self._versions.finished()[-1:]


class PartitionedTable(_StoredTable):
    """A table in which an update overwrites only the partitions present in its input.

    The unit of replacement is a value of the first partition column, an integer such as a year.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        version_dfs = [
            self._spark.read.schema(self._schema)
            .option("basePath", version.path)
            .parquet(*paths)
            for version, paths in self._live_partitions().items()
        ]
        return reduce(DataFrame.unionByName, version_dfs or [self._scan([])]).select(
            *self._schema.names
        )

    def replace_partitions(
        self, df: DataFrame, also_if_empty: Iterable[int] = (), label: str = ""
    ) -> None:
        """Overwrite partitions in `df` or `also_if_empty`, unless `label` is already committed."""
        if not self.has(label):
            with self._versions.add(label) as version:
                self._conform(df).write.partitionBy(*self._partition_by).parquet(
                    version.path
                )
                version_dir = Location(self._spark, version.path)
                for value in also_if_empty:
                    (version_dir / f"{self._partition_by[0]}={value}").make_folder()

    def _live_versions(self) -> list[Version]:
        return list(self._live_partitions())

    def _live_partitions(self) -> dict[Version, list[str]]:
        latest_by_partition = {
            name: version
            for version in self._versions.finished()
            for name in Location(self._spark, version.path).names()
            if name.startswith(f"{self._partition_by[0]}=")
        }
        paths_by_version: dict[Version, list[str]] = {}
        for name, version in latest_by_partition.items():
            paths_by_version.setdefault(version, []).append(f"{version.path}/{name}")
        return paths_by_version


class MergingTable(_StoredTable):
    """A merge-on-read table with one row per key, in which an update writes only changed keys.

    Reads merge each key's stored rows using the `combine` aggregates, which must be commutative
    and associative, like sum, min and max. Updates periodically compact the table so that a read
    opens a bounded number of versions.
    """

    # Readers use this interval to find the last compaction; never change it for an existing table.
    VERSIONS_PER_FOLD = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Sequence[Column],
    ):
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._combine = list(combine)

    def read(self) -> DataFrame:
        return self._fold(self.read_unfolded())

    def read_unfolded(self) -> DataFrame:
        """Return unmerged rows, possibly several per key, for callers that filter by key first."""
        return self._scan(self._live_versions())

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Merge `df` into the table, unless `label` is already committed."""
        if self.has(label):
            return
        df = self._conform(df)
        with self._versions.add(label) as version:
            if version.number and version.number % self.VERSIONS_PER_FOLD == 0:
                df = self._fold(self.read_unfolded().unionByName(df))
            df.write.parquet(version.path)

    def _live_versions(self) -> list[Version]:
        versions = self._versions.finished()
        latest_number = versions[-1].number if versions else 0
        last_compaction = latest_number - latest_number % self.VERSIONS_PER_FOLD
        return [version for version in versions if version.number >= last_compaction]

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._conform(df.groupBy(*self._keys).agg(*self._combine))
