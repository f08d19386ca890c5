"""Fuzzy matching of name variants that probably refer to the same park.

Name comparisons run on distinct names with their counts, never on the raw treatment rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present
from arbortally.functions.names import fingerprint
from arbortally.operators.components import with_component
from arbortally.operators.cooccurrence import shared_member_links
from arbortally.operators.edit_distance import edit_distance_join, single_edit_links
from arbortally.operators.joins import with_group_totals
from arbortally.operators.projection import with_column_once
from arbortally.plans.campaigns import count_in_two_campaigns
from arbortally.plans.parks import ranking_order, count_park_trees
from arbortally.scratch import materialize


def usual_name() -> Column:
    """Return an aggregate selecting the name with the most trees, breaking ties by name order."""
    return F.min_by("nom_parc", F.struct(*ranking_order())).alias("usual_name")


def with_fingerprint(names: DataFrame) -> DataFrame:
    """Add each name's `fingerprint` and drop names that contain no letters or digits."""
    fingerprinted = with_column_once(
        names, "fingerprint", fingerprint(F.col("nom_parc"))
    )
    return fingerprinted.filter(F.col("fingerprint") != "")


def group_spelling_variants(treatments: DataFrame) -> DataFrame:
    """Return each name with the totals and most frequent spelling of its fingerprint group."""
    names = materialize(with_fingerprint(count_park_trees(treatments))).frame
    totals = [F.count("*").alias("n_spellings"), F.sum("n_trees").alias("group_trees")]
    return with_group_totals(names, ["fingerprint"], *totals, usual_name()).select(
        "nom_parc", "fingerprint", "n_trees", "n_spellings", "group_trees", "usual_name"
    )


def find_common_parks_by_fingerprint(
    treatments: DataFrame, first: int, second: int
) -> DataFrame:
    """Return fingerprints found in both campaigns, with each year's tree count and minimum name.

    `exact_match` is false for parks that an exact name comparison would miss.
    """
    n_first = F.col(f"n_{first}")
    n_second = F.col(f"n_{second}")
    in_both = (n_first > 0) & (n_second > 0)
    return (
        with_fingerprint(
            count_in_two_campaigns(treatments, ["nom_parc"], first, second)
        )
        .groupBy("fingerprint")
        .agg(
            F.min(F.when(n_first > 0, F.col("nom_parc"))).alias(f"name_{first}"),
            F.min(F.when(n_second > 0, F.col("nom_parc"))).alias(f"name_{second}"),
            F.sum(n_first).alias(f"n_{first}"),
            F.sum(n_second).alias(f"n_{second}"),
            F.bool_or(in_both).alias("exact_match"),
        )
        .filter(in_both)
    )


def near_common_parks(
    treatments: DataFrame, earlier: int, later: int, max_distance: int = 2
) -> DataFrame:
    """Match the later campaign's new names to all earlier names within `max_distance` edits.

    `is_nearest` flags each new name's closest matches, including ties.
    """
    old_col = f"name_{earlier}"
    new_col = f"name_{later}"
    names = materialize(
        count_in_two_campaigns(treatments, ["nom_parc"], earlier, later)
    ).frame
    in_earlier = F.col(f"n_{earlier}") > 0
    pairs = edit_distance_join(
        names.filter(~in_earlier).select(F.col("nom_parc").alias(new_col)),
        names.filter(in_earlier).select(F.col("nom_parc").alias(old_col)),
        max_distance,
    )
    matches = with_group_totals(
        materialize(pairs).frame, [new_col], F.min("distance").alias("least")
    )
    is_nearest = F.col("distance") == F.col("least")
    return matches.select(new_col, old_col, "distance", is_nearest.alias("is_nearest"))


def cluster_typos(treatments: DataFrame) -> DataFrame:
    """Cluster names transitively by single edits, adding cluster totals and the most used name."""
    # Use numeric IDs to avoid shuffling each full name once per character.
    with_ids = count_park_trees(treatments).withColumn(
        "id", F.monotonically_increasing_id()
    )
    names = materialize(with_ids).frame
    clustered = with_component(
        names, "id", single_edit_links(names, "id", "nom_parc"), "cluster"
    )
    totals = [
        usual_name(),
        F.count("*").alias("n_names"),
        F.sum("n_trees").alias("cluster_trees"),
    ]
    return with_group_totals(clustered, ["cluster"], *totals).select(
        "nom_parc", "n_trees", "usual_name", "n_names", "cluster_trees"
    )


def find_shared_tree_links(treatments: DataFrame) -> DataFrame:
    """Return links between names that share at least two trees.

    One shared tree may be a mistyped ID; two are evidence of the same park.
    """
    return shared_member_links(
        treatments.filter(is_present("nom_parc")), "nom_parc", "tree_id"
    )


def group_aliases(treatments: DataFrame) -> DataFrame:
    """Group names transitively by shared trees, adding each group's totals and minimum name.

    This tracks a park across a rename, which string similarity cannot detect.
    """
    names = materialize(count_park_trees(treatments)).frame
    components = with_component(
        names, "nom_parc", find_shared_tree_links(treatments), "group"
    )
    totals = [
        F.min("nom_parc").alias("group_name"),
        F.count("*").alias("n_names"),
        F.sum("n_trees").alias("group_trees"),
    ]
    return with_group_totals(components, ["group"], *totals).drop("group", "n_trees")
