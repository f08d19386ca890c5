"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs.distinct_sketches import DistinctSketches
from arbortally.plans import estimates
from arbortally.queries.inputs import CURRENT_CAMPAIGN, PREVIOUS_CAMPAIGN, treatments
from arbortally.scratch import new_scratch_path


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parks and trees overall, per campaign and per borough from stored sketches."""
    sketches = DistinctSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.add(treatments(spark, data_dir))
    return sketches.estimates()


def approx_frequent_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parks that account for at least 0.2% of all park trees."""
    return estimates.find_frequent_parks(treatments(spark, data_dir), min_share=0.002)


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the park and tree overlap of each pair of campaigns from per-campaign sketches."""
    return estimates.estimate_campaign_overlap(treatments(spark, data_dir))


def approx_common_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2016 parks that pass a Bloom filter built from the 2015 park names."""
    return estimates.estimate_common_parks(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )


def approx_park_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the tree count per park in each campaign."""
    return estimates.estimate_park_size_quantiles(treatments(spark, data_dir))
