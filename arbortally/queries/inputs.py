"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.scratch import new_scratch_path
from arbortally.sources.csv_lines import parse_archived_lines
from arbortally.sources.line_archive import restore_files
from arbortally.sources.tables import read_table

PREVIOUS_CAMPAIGN = 2015
CURRENT_CAMPAIGN = 2016
DELIVERED_CAMPAIGNS = (PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN)


def treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "treatments")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crew_uploads")


def read_archived_lines(spark: SparkSession, data_dir: str, campaign: int) -> DataFrame:
    """Read a campaign's CSV lines, each with its file header, directly from the archive table."""
    return parse_archived_lines(_read_archive_table(spark, data_dir, campaign))


def restore_csv_folder(spark: SparkSession, data_dir: str, campaign: int) -> str:
    """Restore a campaign's CSV files from its archive table and return their directory."""
    output_dir = new_scratch_path(spark, f"csv-{campaign}")
    restore_files(_read_archive_table(spark, data_dir, campaign), output_dir)
    return output_dir


def _read_archive_table(spark: SparkSession, data_dir: str, campaign: int) -> DataFrame:
    return read_table(spark, data_dir, f"trees_{campaign}_lines")
