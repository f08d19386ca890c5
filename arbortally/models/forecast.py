"""Forecast the number of trees treated per park in a campaign, based on earlier campaigns.

Many parks are treated every second year, so last year's count alone is a poor predictor. Parks are
segmented by treatment cadence and volume over the last two years, and the forecast is the two-year
total times a per-segment multiplier. Each multiplier is fitted to minimise absolute error on earlier
campaigns. The solution is a weighted median, so fitting takes one aggregation and no iterations,
and a few very large parks cannot skew the segments of small parks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import total
from arbortally.operators.joins import lookup_join
from arbortally.plans.parks import list_campaigns, count_park_trees
from arbortally.scratch import materialize

_SEGMENT_COLUMNS = ["rhythm", "size_class"]
# A park's size class is the number of these thresholds met by the larger of its last two counts.
_SIZE_CLASS_BOUNDS = (2, 16)


def forecast_campaign(treatments: DataFrame, campaign: int) -> DataFrame:
    """Return the `forecast` and actual `n_<year>` counts for each park seen in earlier campaigns.

    Rows from `campaign` onward are excluded from training and only supply the actual count.
    """
    treatments_to_date = treatments.filter(F.col("campaign") <= campaign)
    return _compute_forecasts(
        treatments_to_date, list_campaigns(treatments_to_date), [campaign]
    ).select(
        "nom_parc",
        F.col("last_year").alias(f"n_{campaign - 1}"),
        F.col("actual").alias(f"n_{campaign}"),
        "forecast",
    )


def backtest(treatments: DataFrame) -> DataFrame:
    """Forecast each campaign from earlier ones and compare with a naive previous-year baseline.

    `forecast_error` and `repeat_error` are absolute errors summed over the `n_parks` seen earlier.
    """
    campaigns = list_campaigns(treatments)
    actual = F.col("actual")
    return (
        _compute_forecasts(treatments, campaigns, campaigns)
        .groupBy("campaign")
        .agg(
            F.count("*").alias("n_parks"),
            total(actual).alias("n_trees"),
            total(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
            total(F.abs(F.col("last_year") - actual)).alias("repeat_error"),
        )
        .withColumn("error_ratio", F.try_divide("forecast_error", "repeat_error"))
    )


def _explode_years(years: Iterable[int]) -> Column:
    return F.explode(F.lit(sorted(set(years))).cast("array<int>"))


def _compute_forecasts(
    treatments: DataFrame, campaigns: list[int], target_years: list[int]
) -> DataFrame:
    """Compute per-park forecasts for each target year, fitted on the `campaigns` before it."""
    trees_by_year = F.map_from_entries(F.collect_list(F.struct("campaign", "n_trees")))
    histories = materialize(
        count_park_trees(treatments, "campaign")
        .groupBy("nom_parc")
        .agg(
            trees_by_year.alias("trees_by_year"),
            F.min("campaign").alias("first_campaign"),
        )
    ).frame
    two_year_total = F.col("last_year") + F.col("year_before")
    # Round to limit cardinality, since the exact median keeps every distinct value in memory.
    ratio = F.round(F.col("actual") / two_year_total, 3)
    # Cadence can only be learned from a year if both preceding years had a campaign.
    training_years = [
        year for year in campaigns if year - 1 in campaigns and year - 2 in campaigns
    ]
    multipliers = (
        _build_examples(histories, training_years)
        .withColumn("for_campaign", _explode_years(target_years))
        .filter((F.col("campaign") < F.col("for_campaign")) & (two_year_total > 0))
        .groupBy(F.col("for_campaign").alias("campaign"), *_SEGMENT_COLUMNS)
        .agg(F.percentile(ratio, 0.5, two_year_total).alias("multiple"))
    )
    fitted = lookup_join(
        _build_examples(histories, target_years),
        multipliers,
        ["campaign", *_SEGMENT_COLUMNS],
        "left",
    )
    # For unseen segments, fall back to the count from two years ago.
    return fitted.withColumn(
        "forecast", F.coalesce(F.col("multiple") * two_year_total, "year_before")
    )


def _build_examples(histories: DataFrame, years: Iterable[int]) -> DataFrame:
    """Build a row per year and previously seen park, with its segment, lagged counts and `actual`."""

    def lagged_count(years_ago: int) -> Column:
        return F.zeroifnull(
            F.try_element_at("trees_by_year", F.col("campaign") - years_ago)
        )

    last_year = lagged_count(1)
    year_before = lagged_count(2)
    cadence = (
        F.when(last_year > 2 * year_before, "just treated")
        .when(year_before > 2 * last_year, "due")
        .otherwise("steady")
    )
    size_class = sum(
        (F.greatest(last_year, year_before) >= n).cast("int")
        for n in _SIZE_CLASS_BOUNDS
    )
    return (
        histories.withColumn("campaign", _explode_years(years))
        .filter(F.col("campaign") > F.col("first_campaign"))
        .select(
            "nom_parc",
            "campaign",
            cadence.alias("rhythm"),
            size_class.alias("size_class"),
            last_year.alias("last_year"),
            year_before.alias("year_before"),
            lagged_count(0).alias("actual"),
        )
    )
