"""Queries that write text reports from the treatments table and parse archived reports."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs.report_batch import write_campaign_reports
from arbortally.plans import archived_reports, parks
from arbortally.queries.inputs import treatments
from arbortally.scratch import new_scratch_path
from arbortally.sinks.reports import write_report
from arbortally.sources.reports import read_report
from arbortally.sources.tables import read_table


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each campaign's top ten parks by tree count as a single string."""
    return parks.format_top_parks(treatments(spark, data_dir))


def text_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tree counts by campaign, borough and park to sorted text files and read them back."""
    counts_df = parks.count_park_trees(
        treatments(spark, data_dir), "campaign", "borough"
    )
    sort_columns = ["campaign", "borough", "nom_parc"]
    output_dir = new_scratch_path(spark, "report")
    write_report(counts_df, sort_columns, [*sort_columns, "n_trees"], output_dir)
    return read_report(spark, output_dir)


def campaign_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six reports per campaign and return each report's size and first and last entries."""
    return write_campaign_reports(
        treatments(spark, data_dir), new_scratch_path(spark, "reports")
    )


def report_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the park name and tree count from each line of the archived reports."""
    lines_df = archived_reports.read_back(
        read_table(spark, data_dir, "archived_reports")
    )
    lineage_columns = ["edition_id", "report", "line_no", "campaign"]
    return lines_df.select(*lineage_columns, "nom_parc", "n_trees", "readable")


def report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived edition is sorted and that its park list, counts and top ten agree."""
    return archived_reports.check_consistency(
        read_table(spark, data_dir, "archived_reports")
    )


def park_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine archived reports and treatments into tree counts per park and campaign."""
    archive_df = read_table(spark, data_dir, "archived_reports")
    return archived_reports.build_park_history(archive_df, treatments(spark, data_dir))
