"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.queries.inputs import (
    DELIVERED_CAMPAIGNS,
    restore_csv_folder,
    treatments,
)
from arbortally.scratch import new_scratch_path
from arbortally.sources.tables import stream_parquet, table_path
from arbortally.streaming.corrections import CorrectedCounts
from arbortally.streaming.files import FileCounts, stream_inboxes
from arbortally.streaming.treatments import (
    CommonParks,
    DailyCounts,
    DistinctTrees,
    ParkList,
    TopParks,
)

# Split a large backlog into micro-batches so an interruption loses at most one batch of work.
_FILES_PER_BATCH = 10_000


def stream_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trees per campaign and park from a stream of CSV files."""
    input_dirs = {
        campaign: restore_csv_folder(spark, data_dir, campaign)
        for campaign in DELIVERED_CAMPAIGNS
    }
    return FileCounts(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_inboxes(spark, input_dirs)
    )


def stream_top_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten parks per campaign from the treatments stream."""
    return TopParks(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_treatments_stream(spark, data_dir)
    )


def stream_new_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parks in the stream with their first and last received timestamps."""
    return ParkList(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_treatments_stream(spark, data_dir)
    )


def stream_common_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks that appear in both the 2015 and 2016 streams."""
    treatments_df = _read_treatments_stream(spark, data_dir)
    combined_df = CommonParks.both(
        *[
            treatments_df.filter(F.col("campaign") == year)
            for year in DELIVERED_CAMPAIGNS
        ]
    )
    return (
        CommonParks(spark, new_scratch_path(spark, "stream"))
        .catch_up(combined_df)
        .select("nom_parc")
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trees per day and borough, counting records over a week late separately."""
    return DailyCounts(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_treatments_stream(spark, data_dir)
    )


def stream_distinct_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trees per campaign and park from the treatments stream."""
    return DistinctTrees(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_treatments_stream(spark, data_dir)
    )


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update tree counts per campaign and park from a stream of corrections."""
    counts = CorrectedCounts(spark, new_scratch_path(spark, "stream"))
    counts.create(treatments(spark, data_dir))
    changes_df = stream_parquet(
        spark, table_path(data_dir, "treatment_changes"), _FILES_PER_BATCH
    )
    return counts.catch_up(changes_df)


def _read_treatments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "treatments"), _FILES_PER_BATCH)
