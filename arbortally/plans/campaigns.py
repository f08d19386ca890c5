"""Cross-campaign comparisons of shared, added and dropped parks and addresses."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, total
from arbortally.operators.ordering import with_row_number
from arbortally.operators.overlap import period_overlap
from arbortally.plans.parks import count_park_trees, count_all_trees
from arbortally.scratch import materialize

ADDRESS_COLUMNS = ("borough", "street", "no_civiq")


def count_in_two_campaigns(
    treatments_df: DataFrame, keys: Sequence[str], year_a: int, year_b: int
) -> DataFrame:
    """Count rows per fully populated key in each campaign: one scan, one shuffle and no join."""
    has_all_keys = reduce(and_, map(is_present, keys))
    counts = [
        F.count_if(F.col("campaign") == year).alias(f"n_{year}")
        for year in (year_a, year_b)
    ]
    filtered_df = treatments_df.filter(
        F.col("campaign").isin(year_a, year_b) & has_all_keys
    )
    return filtered_df.groupBy(*keys).agg(*counts)


def compare_common_parks(
    treatments_df: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Return parks in both campaigns, with `n_<year>` for each and the difference as `n_change`.

    Each campaign is aggregated first, so the join is one-to-one.
    """

    def count_campaign_trees(campaign: int) -> DataFrame:
        counts_df = count_park_trees(
            treatments_df.filter(F.col("campaign") == campaign)
        )
        return counts_df.withColumnRenamed("n_trees", f"n_{campaign}")

    joined_df = count_campaign_trees(earlier_year).join(
        count_campaign_trees(later_year), "nom_parc"
    )
    return joined_df.withColumn(
        "n_change", F.col(f"n_{later_year}") - F.col(f"n_{earlier_year}")
    )


def find_parks_in_one_campaign_only(
    treatments_df: DataFrame, year_a: int, year_b: int
) -> DataFrame:
    """Return parks in exactly one of two campaigns, with that `campaign` and their `n_trees`."""
    n_a = F.col(f"n_{year_a}")
    n_b = F.col(f"n_{year_b}")
    return (
        count_in_two_campaigns(treatments_df, ["nom_parc"], year_a, year_b)
        .filter((n_a == 0) | (n_b == 0))
        .select(
            "nom_parc",
            F.when(n_a > 0, year_a).otherwise(year_b).alias("campaign"),
            (n_a + n_b).alias("n_trees"),
        )
    )


def find_common_addresses(
    treatments_df: DataFrame, year_a: int, year_b: int
) -> DataFrame:
    """Return complete addresses found in both campaigns, with `n_<year>` for each.

    Addresses are compared as strings, so "0042" does not match "42".
    """
    counts_df = count_in_two_campaigns(treatments_df, ADDRESS_COLUMNS, year_a, year_b)
    return counts_df.filter((F.col(f"n_{year_a}") > 0) & (F.col(f"n_{year_b}") > 0))


def find_parks_in_every_campaign(treatments_df: DataFrame) -> DataFrame:
    """Return parks in every campaign, numbered by name, with their min and max tree counts."""
    counts = materialize(
        count_all_trees(treatments_df, "campaign"), years=F.collect_set("campaign")
    )
    common_parks_df = (
        counts.frame.filter("nom_parc IS NOT NULL")
        .groupBy("nom_parc")
        .agg(
            F.count("*").alias("n_campaigns"),
            F.min("n_trees").alias("min_trees"),
            F.max("n_trees").alias("max_trees"),
        )
        .filter(F.col("n_campaigns") == len(counts.metrics["years"]))
    )
    numbered_df = with_row_number(common_parks_df, ["nom_parc"], "line_no")
    return numbered_df.select("line_no", "nom_parc", "min_trees", "max_trees")


def campaign_summary(treatments_df: DataFrame) -> DataFrame:
    """Return tree and park counts for each campaign.

    `n_new_parks` counts parks absent from all earlier campaigns. `n_lapsed_parks` counts parks
    treated in the previous year but not in this one.
    """
    year = F.col("campaign").cast("bigint")
    in_park = F.col("nom_parc").isNotNull()
    # After aggregation a park has one row per campaign, so its window is small at any tree count.
    park_window = Window.partitionBy("nom_parc").orderBy("campaign")
    counts_df = count_all_trees(treatments_df, "campaign").withColumns(
        {
            "is_new": in_park & F.lag(year).over(park_window).isNull(),
            "lapses": in_park & ~F.lead(year).over(park_window).eqNullSafe(year + 1),
        }
    )
    # Emit an extra row for each lapsing park so it is counted as lapsed in the following year.
    offsets = F.when(F.col("lapses"), F.lit([0, 1])).otherwise(F.lit([0]))
    exploded_df = counts_df.withColumn("offset", F.explode(offsets))
    is_original = F.col("offset") == 0
    return (
        exploded_df.groupBy((year + F.col("offset")).alias("year"))
        .agg(
            total("n_trees", is_original).alias("n_trees"),
            total("n_trees", is_original & in_park).alias("n_park_trees"),
            F.count_if(is_original & in_park).alias("n_parks"),
            F.count_if(is_original & F.col("is_new")).alias("n_new_parks"),
            F.count_if(~is_original).alias("n_lapsed_parks"),
        )
        .filter(F.col("n_trees") > 0)
        .select(
            F.col("year").cast("int").alias("campaign"),
            "n_trees",
            "n_park_trees",
            F.try_divide("n_park_trees", "n_trees").alias("park_share"),
            "n_parks",
            "n_new_parks",
            "n_lapsed_parks",
        )
    )


def campaign_overlap(treatments_df: DataFrame) -> DataFrame:
    """Return park counts, intersection size and Jaccard similarity for each pair of campaigns."""
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_common")
    return (
        period_overlap(treatments_df, "campaign", "nom_parc")
        .withColumnsRenamed({"a": "campaign_a", "b": "campaign_b"})
        .withColumn("jaccard", F.try_divide("n_common", union_size))
    )
