"""Spatial clustering of treated trees by their coordinates, including trees outside parks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import null_if_empty, total
from arbortally.operators.components import with_component
from arbortally.operators.ordering import with_row_number_per_group
from arbortally.operators.tiles import precluster_points
from arbortally.plans.parks import ranking_order
from arbortally.scratch import materialize


def cluster_treatment_sites(
    treatments: DataFrame, radius_metres: float = 30.0
) -> DataFrame:
    """Group each campaign's rows into sites by single-linkage clustering within `radius_metres`.

    `place` ranks sites by descending `n_trees`, then by the `x` and `y` of their minimum point.
    `n_park_trees` counts the rows with a park name, and `main_park` is the most frequent name.
    Rows without finite coordinates are excluded.
    """
    has_finite_coords = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    park_name = null_if_empty("nom_parc").alias("nom_parc")
    # Adding zero normalizes -0.0 to 0.0.
    coords = [(F.col(axis) + 0).alias(axis) for axis in "xy"]
    valid_rows = treatments.filter(has_finite_coords).select(
        "campaign", *coords, park_name
    )
    points, links = precluster_points(
        valid_rows, ["campaign"], radius_metres, "n_trees"
    )
    has_park = F.isnotnull("nom_parc")
    # Sort-based aggregation is fast here only if the first key is a high-cardinality primitive.
    site_key = ["i", "j", "campaign"]
    sites = materialize(
        with_component(points, "cell", links, "site")
        .select("site.i", "site.j", *valid_rows.columns, "n_trees")
        .groupBy(*site_key, "nom_parc")
        .agg(
            F.sum("n_trees").alias("n_trees"), F.min(F.struct("x", "y")).alias("least")
        )
        .groupBy(*site_key)
        .agg(
            F.min("least").alias("least"),
            F.sum("n_trees").alias("n_trees"),
            total("n_trees", has_park).alias("n_park_trees"),
            F.min(F.when(has_park, F.struct(*ranking_order())))["nom_parc"].alias(
                "main_park"
            ),
        )
        .drop("i", "j")
    ).frame
    ranked = with_row_number_per_group(
        sites, ["campaign"], [-F.col("n_trees"), "least"], "place"
    )
    return ranked.select(
        "campaign", "place", "least.*", "n_trees", "n_park_trees", "main_park"
    )
