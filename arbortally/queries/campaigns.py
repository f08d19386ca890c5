"""Queries that compare treatment campaigns."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.plans import campaigns
from arbortally.queries.inputs import CURRENT_CAMPAIGN, PREVIOUS_CAMPAIGN, treatments


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tree and park counts per campaign, including new and lapsed parks."""
    return campaigns.campaign_summary(treatments(spark, data_dir))


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parks common to each pair of campaigns."""
    return campaigns.campaign_overlap(treatments(spark, data_dir))


def common_parks_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2015 and 2016 tree counts of parks treated in both years."""
    return campaigns.compare_common_parks(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )


def parks_in_one_year_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks treated in either 2015 or 2016, but not both."""
    return campaigns.find_parks_in_one_campaign_only(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )


def parks_in_every_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks treated in every campaign."""
    return campaigns.find_parks_in_every_campaign(treatments(spark, data_dir))


def common_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street addresses treated in both 2015 and 2016."""
    return campaigns.find_common_addresses(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )
