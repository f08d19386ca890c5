"""Queries that parse, audit, repair and load the campaign CSV files."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs.campaign_export import export_campaigns, read_export
from arbortally.jobs.campaign_load import CampaignTable
from arbortally.layouts import (
    STRING_TYPE_OVERRIDES,
    LAYOUT_2015,
    LAYOUT_2016,
    normalize_column_names,
)
from arbortally.plans import deliveries
from arbortally.queries.inputs import (
    CURRENT_CAMPAIGN,
    DELIVERED_CAMPAIGNS,
    PREVIOUS_CAMPAIGN,
    read_archived_lines,
    restore_csv_folder,
    treatments,
)
from arbortally.scratch import new_scratch_path
from arbortally.sources.csv_files import read_csv, read_csv_by_position
from arbortally.sources.csv_lines import read_lines_with_headers
from arbortally.sources.csv_records import Reading
from arbortally.sources.csv_types import read_typed_csv


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2016 records as named string columns, padding or truncating ragged records."""
    path = restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN)
    return normalize_column_names(
        read_csv(spark, path, list(LAYOUT_2016), Reading.LENIENT)
    )


def csv_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2015 records as named string columns, dropping those with the wrong field count."""
    path = restore_csv_folder(spark, data_dir, PREVIOUS_CAMPAIGN)
    return normalize_column_names(
        read_csv(spark, path, list(LAYOUT_2015), Reading.STRICT)
    )


def csv_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2016 records as positional columns, skipping headers and repeated headers."""
    return read_csv_by_position(
        spark, restore_csv_folder(spark, data_dir, CURRENT_CAMPAIGN), len(LAYOUT_2016)
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2015 records with inferred types, overriding those that drift from the layout."""
    path = restore_csv_folder(spark, data_dir, PREVIOUS_CAMPAIGN)
    return normalize_column_names(
        read_typed_csv(spark, path, STRING_TYPE_OVERRIDES, expected=LAYOUT_2015)
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each year's column types to show schema drift and where overrides are needed."""
    return deliveries.infer_column_types(_read_deliveries(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, header, short, long and well-formed lines in each delivered file."""
    return deliveries.audit_files(_read_archives(spark, data_dir))


def reader_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks whose 2016 tree count differs between parse modes."""
    return deliveries.compare_parse_modes(
        read_archived_lines(spark, data_dir, CURRENT_CAMPAIGN)
    )


def csv_comma_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with extra fields and recover park names split by an unquoted comma."""
    return deliveries.repair_unquoted_commas(_read_archives(spark, data_dir))


def campaign_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both years into one typed table and return its records."""
    return _load_campaign_table(spark, data_dir).records()


def campaign_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both years into one typed table and return the quarantined lines with their reasons."""
    return _load_campaign_table(spark, data_dir).quarantine()


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered 2015 and 2016 files against the treatments table for each tree."""
    return deliveries.reconcile_deliveries(
        _read_deliveries(spark, data_dir), treatments(spark, data_dir)
    )


def campaign_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the treatments as yearly CSV files and read the records back."""
    output_dir = new_scratch_path(spark, "export")
    export_campaigns(treatments(spark, data_dir), output_dir)
    return read_export(spark, output_dir)


def _read_deliveries(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {
        year: read_lines_with_headers(spark, restore_csv_folder(spark, data_dir, year))
        for year in DELIVERED_CAMPAIGNS
    }


def _read_archives(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {
        campaign: read_archived_lines(spark, data_dir, campaign)
        for campaign in DELIVERED_CAMPAIGNS
    }


def _load_campaign_table(spark: SparkSession, data_dir: str) -> CampaignTable:
    table = CampaignTable(spark, new_scratch_path(spark, "campaigns"))
    table.load(
        {
            campaign: restore_csv_folder(spark, data_dir, campaign)
            for campaign in DELIVERED_CAMPAIGNS
        }
    )
    return table
