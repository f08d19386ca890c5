"""Model predictions and their evaluation on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.models import forecast
from arbortally.models.name_matcher import NameMatcher
from arbortally.queries.inputs import CURRENT_CAMPAIGN, treatments
from arbortally.sources.tables import read_table


def name_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each name pair submitted for clerical review is to refer to the same park."""
    pairs_df = read_table(spark, data_dir, "name_pairs")
    return (
        NameMatcher.fit(pairs_df).score(pairs_df).select("pair_id", "score", "is_match")
    )


def name_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matcher's recall, precision and balanced accuracy on training and held-out pairs."""
    pairs_df = read_table(spark, data_dir, "name_pairs")
    return NameMatcher.fit(pairs_df).evaluate(pairs_df)


def park_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each park's 2016 tree count from earlier campaigns."""
    return forecast.forecast_campaign(treatments(spark, data_dir), CURRENT_CAMPAIGN)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast error for each campaign against a naive previous-year baseline."""
    return forecast.backtest(treatments(spark, data_dir))
