"""The six standard reports, built from the 2016 and 2015 campaign CSV files."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs import csv_reports
from arbortally.queries.inputs import (
    CURRENT_CAMPAIGN,
    PREVIOUS_CAMPAIGN,
    restore_csv_folder,
)
from arbortally.scratch import new_scratch_path


def tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees treated in 2016."""
    return csv_reports.tree_count(
        spark, restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    )


def park_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees treated in 2016 that are located in a park."""
    return csv_reports.park_tree_count(
        spark, restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    )


def distinct_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parks treated in 2016, sorted by name."""
    path = restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    return csv_reports.distinct_parks(spark, path, new_scratch_path(spark, "report"))


def trees_per_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees treated per park in 2016, sorted by park name."""
    path = restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    return csv_reports.trees_per_park(spark, path, new_scratch_path(spark, "report"))


def top_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten parks with the most trees treated in 2016."""
    path = restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    return csv_reports.top_parks(spark, path, new_scratch_path(spark, "report"))


def common_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks treated in both 2016 and 2015, sorted by name."""
    paths = [
        restore_csv_folder(spark, data_dir, campaign)
        for campaign in (CURRENT_CAMPAIGN, PREVIOUS_CAMPAIGN)
    ]
    return csv_reports.common_parks(spark, *paths, new_scratch_path(spark, "report"))


def positional_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six reports, reading the park column by position to include ragged records."""
    paths = [
        restore_csv_folder(spark, data_dir, campaign)
        for campaign in (CURRENT_CAMPAIGN, PREVIOUS_CAMPAIGN)
    ]
    output_dir = new_scratch_path(spark, "reports")
    return csv_reports.write_all_reports(
        spark, *paths, output_dir, csv_reports.make_positional_reader()
    )
