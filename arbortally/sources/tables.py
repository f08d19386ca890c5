"""Batch and streaming readers for Parquet tables, each a file or directory `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from arbortally.filesystem import Location


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that ingests every file, regardless of modification time."""
    # By default the source ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table's existing files, followed by any files added later."""
    reader = file_stream(spark, files_per_batch).schema(spark.read.parquet(path).schema)
    if Location(spark, path).is_folder():
        return reader.parquet(path)
    # The file source only accepts directories and globs, so match a single file with a glob.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
