"""Tree-level analyses keyed by `tree_id`, within and across campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, total
from arbortally.operators.joins import lookup_join
from arbortally.plans.parks import count_all_trees
from arbortally.scratch import materialize

CAMPAIGN_TREE_KEY = ["campaign", "tree_id"]


def audit_duplicates(treatments: DataFrame) -> DataFrame:
    """Return trees that appear more than once in a campaign.

    `n_rows` is the row count. `n_versions` counts distinct rows ignoring `received_at`, so it is 1
    for a record that was redelivered unchanged. `n_names` counts distinct park names. Duplicates
    are first identified on the two key columns, so only those rows are compared across all
    columns.
    """
    rows_with_id = treatments.filter(F.col("tree_id").isNotNull()).drop("received_at")
    duplicate_keys = (
        rows_with_id.groupBy(*CAMPAIGN_TREE_KEY)
        .count()
        .filter("count >= 2")
        .drop("count")
    )
    return (
        lookup_join(rows_with_id, duplicate_keys, CAMPAIGN_TREE_KEY, "left_semi")
        .groupBy(*rows_with_id.columns)
        .agg(F.count("*").alias("n_copies"))
        .groupBy(*CAMPAIGN_TREE_KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_distinct(F.when(is_present("nom_parc"), F.col("nom_parc"))).alias(
                "n_names"
            ),
        )
    )


def retreated_trees(treatments: DataFrame) -> DataFrame:
    """Per campaign and park: its distinct trees, and how many of them were treated before.

    The counts are of trees also treated one year earlier, two years earlier, and never before. An
    earlier treatment counts under whatever name it was recorded, or none.
    """
    rows_with_id = treatments.filter(F.col("tree_id").isNotNull())
    deduped = materialize(
        count_all_trees(rows_with_id, *CAMPAIGN_TREE_KEY).drop("n_trees")
    ).frame
    histories = deduped.groupBy("tree_id").agg(F.collect_set("campaign").alias("years"))
    park_rows = deduped.filter("nom_parc IS NOT NULL")
    year = F.col("campaign").cast("bigint")
    return (
        lookup_join(park_rows, histories, ["tree_id"])
        .groupBy("campaign", "nom_parc")
        .agg(
            F.count("*").alias("n_distinct_trees"),
            F.count_if(F.array_contains("years", year - 1)).alias("n_year_before"),
            F.count_if(F.array_contains("years", year - 2)).alias("n_two_years_before"),
            F.count_if(F.array_min("years") == year).alias("n_first_time"),
        )
    )


def find_trees_due(
    treatments: DataFrame, campaign: int, years_protected: int = 2
) -> DataFrame:
    """Count the trees per park whose protection has expired by an upcoming campaign.

    `n_due` counts trees last treated exactly `years_protected` years earlier, `n_overdue` longer
    ago, and `n_protected` more recently. Each tree is counted under its latest recorded park, or
    under a null name if it never had one.
    """
    years_elapsed = campaign - F.col("last_campaign")
    return (
        treatments.filter(F.isnotnull("tree_id") & (F.col("campaign") < campaign))
        .groupBy("tree_id")
        .agg(F.max("campaign").alias("last_campaign"), _latest_park().alias("nom_parc"))
        .groupBy("nom_parc")
        .agg(
            F.count_if(years_elapsed == years_protected).alias("n_due"),
            F.count_if(years_elapsed > years_protected).alias("n_overdue"),
            F.count_if(years_elapsed < years_protected).alias("n_protected"),
        )
        .filter("n_due + n_overdue > 0")
    )


def find_omitted_park_names(treatments: DataFrame) -> DataFrame:
    """Find parks that are undercounted in a campaign because crews omitted the park name.

    A missing name is imputed from those recorded for the same tree, preferring the same campaign,
    then a name that the campaign uses for any tree, then the nearest campaign. Ties are broken by
    latest campaign, then ascending name. `n_omitted` counts the imputed rows, and `n_recorded` the
    rows that already have the name.
    """
    counts = materialize(count_all_trees(treatments, *CAMPAIGN_TREE_KEY))
    named = counts.frame.filter("nom_parc IS NOT NULL")
    unnamed = counts.shrink(lambda df: df.filter("nom_parc IS NULL").drop("nom_parc"))
    history = named.select(
        "tree_id", "nom_parc", F.col("campaign").cast("bigint").alias("year")
    )
    park_totals = named.groupBy("campaign", "nom_parc").agg(
        F.sum("n_trees").alias("n_recorded")
    )
    tree_matches = lookup_join(history, unnamed, ["tree_id"])
    candidates = lookup_join(
        tree_matches, park_totals, ["campaign", "nom_parc"], "left"
    )

    year_gap = F.abs(F.col("year") - F.col("campaign"))
    sort_keys = [
        year_gap > 0,
        F.isnull("n_recorded"),
        year_gap,
        -F.col("year"),
        "nom_parc",
    ]
    return (
        candidates.groupBy(*CAMPAIGN_TREE_KEY, "n_trees")
        .agg(F.min(F.struct(*sort_keys, "n_recorded")).alias("best"))
        .select("campaign", "best.nom_parc", "best.n_recorded", "n_trees")
        .fillna({"n_recorded": 0})
        .groupBy("campaign", "nom_parc", "n_recorded")
        .agg(total("n_trees").alias("n_omitted"))
    )


def _latest_park() -> Column:
    """Return an aggregate selecting the latest non-empty park name, breaking ties by name order."""
    latest_first = F.struct(-F.col("campaign"), "nom_parc")
    return F.min(F.when(is_present("nom_parc"), latest_first))["nom_parc"]
