"""Trees per park: counts, rankings, subtotals and the comparison with the official register.

Each treatment row counts as one tree, and rows are not deduplicated. A row is in a park if its
`nom_parc` is neither null nor empty. Names are compared without normalization.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, null_if_empty, total
from arbortally.operators.counts import key_counts, subtotals
from arbortally.operators.joins import with_group_totals
from arbortally.operators.ordering import top_k_per_group, with_row_number
from arbortally.scratch import materialize
from arbortally.sinks.reports import report_text

TOP_K = 10


def ranking_order() -> list[Column]:
    """Return the sort keys for all rankings: tree count descending, then name."""
    return [-F.col("n_trees"), F.col("nom_parc")]


def list_campaigns(df: DataFrame) -> list[int]:
    """Return the distinct campaign years in ascending order."""
    return sorted(row["campaign"] for row in df.select("campaign").distinct().collect())


def count_park_trees(treatments: DataFrame, *group_cols: str) -> DataFrame:
    """Count trees in parks as `n_trees`, grouped by `nom_parc` and `group_cols`."""
    return key_counts(treatments, "nom_parc", "n_trees", group_cols)


def count_all_trees(treatments: DataFrame, *group_cols: str) -> DataFrame:
    """Count trees like `count_park_trees`, including those outside parks under a null name."""
    park_name = null_if_empty("nom_parc").alias("nom_parc")
    return treatments.groupBy(*group_cols, park_name).agg(F.count("*").alias("n_trees"))


def get_top_parks(treatments: DataFrame, *group_cols: str, k: int = TOP_K) -> DataFrame:
    """Return the top `k` parks by tree count in each group, with their rank as `place`."""
    top_parks = top_k_per_group(
        count_park_trees(treatments, *group_cols), group_cols, ranking_order(), k
    )
    return top_parks.select(*group_cols, "place", "nom_parc", "n_trees")


def format_top_parks(treatments: DataFrame, k: int = TOP_K) -> DataFrame:
    """Format each campaign's top `k` parks as one `report_text`, empty if it has no parks."""
    # Null park names sort last and are not rendered, but keep their campaign in the output.
    is_outside_park = F.isnull("nom_parc")
    counts = count_all_trees(treatments, "campaign")
    top_parks = top_k_per_group(
        counts, ["campaign"], [is_outside_park, *ranking_order()], k
    )
    return report_text(
        top_parks, ["place"], ["nom_parc", "n_trees"], ["campaign"], ~is_outside_park
    )


def park_ranking(treatments: DataFrame) -> DataFrame:
    """Rank all parks by descending tree count to show how concentrated the treatments are.

    `place` breaks ties by name, while tied parks have the same `shared_rank`. `running_trees` and
    `running_share` are cumulative from the top-ranked park through the current row.
    """
    numbered = with_row_number(
        count_park_trees(treatments),
        ranking_order(),
        "place",
        {"running_trees": "n_trees"},
    )
    ranked = materialize(numbered, all_trees=total("n_trees"))
    return with_group_totals(
        ranked.frame, ["n_trees"], F.min("place").alias("shared_rank")
    ).select(
        "place",
        "nom_parc",
        "n_trees",
        "shared_rank",
        "running_trees",
        (F.col("running_trees") / ranked.metrics["all_trees"]).alias("running_share"),
    )


def count_rollup(treatments: DataFrame) -> DataFrame:
    """Roll up counts of trees, trees in parks and distinct parks at four levels.

    `level` 0 is the grand total, 1 a campaign, 2 a borough in a campaign, and 3 a park in that
    borough, with trees outside parks under a null name. Subtotals are built from the level 3
    counts, so the treatment rows are aggregated once.
    """
    return subtotals(
        count_all_trees(treatments, "campaign", "borough"),
        ["campaign", "borough", "nom_parc"],
        total("n_trees").alias("n_trees"),
        total("n_trees", F.col("nom_parc").isNotNull()).alias("n_park_trees"),
        F.count_distinct("nom_parc").alias("n_parks"),
    )


def build_park_campaign_matrix(
    treatments: DataFrame, campaigns: Iterable[int]
) -> DataFrame:
    """Pivot to one row per park, with `n_<year>` per listed campaign and all-campaign totals."""
    campaign_totals = [
        total("n_trees", F.col("campaign") == y).alias(f"n_{y}") for y in campaigns
    ]
    return (
        count_park_trees(treatments, "campaign")
        .groupBy("nom_parc")
        .agg(
            *campaign_totals,
            F.sum("n_trees").alias("n_trees"),
            F.min("campaign").alias("first_campaign"),
            F.max("campaign").alias("last_campaign"),
            F.count("*").alias("n_campaigns"),
        )
    )


def compute_register_coverage(treatments: DataFrame, register: DataFrame) -> DataFrame:
    """Assign each name in either table a `status`: `treated`, `never_treated` or `unregistered`.

    Both sides are aggregated before the join, so duplicate names in the register do not inflate
    the tree counts.
    """
    treated_parks = (
        treatments.filter(is_present("nom_parc"))
        .groupBy("nom_parc")
        .agg(F.count("*").alias("n_trees"), F.max("campaign").alias("last_campaign"))
    )
    status = (
        F.when(F.col("n_trees") == 0, "never_treated")
        .when(F.col("n_entries") == 0, "unregistered")
        .otherwise("treated")
    )
    return (
        key_counts(register, "nom_parc", "n_entries")
        .join(treated_parks, "nom_parc", "full")
        .fillna(0, ["n_entries", "n_trees"])
        .withColumn("status", status)
    )
