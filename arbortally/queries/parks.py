"""Counts, rankings and data profiles of the treatments table."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.operators import profiles
from arbortally.plans import parks, sites, trees
from arbortally.queries.inputs import CURRENT_CAMPAIGN, treatments
from arbortally.sources.tables import read_table

_FIRST_CAMPAIGN = 2011
_KEY_COLUMNS = ["tree_id", "borough", "no_civiq", "street", "species", "nom_parc"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, populated and distinct values of each candidate key per campaign."""
    columns = [*_KEY_COLUMNS, "remark"]
    return profiles.column_profile(
        treatments(spark, data_dir), columns, per=["campaign"]
    )


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each candidate key."""
    top_values_df = profiles.top_values(
        treatments(spark, data_dir), _KEY_COLUMNS, parks.TOP_K
    )
    return top_values_df.withColumnRenamed("n_rows", "n_trees")


def top_parks_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten parks by tree count for each campaign and borough."""
    return parks.get_top_parks(treatments(spark, data_dir), "campaign", "borough")


def park_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all parks by tree count, with their cumulative share of the total."""
    return parks.park_ranking(treatments(spark, data_dir))


def count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tree and park counts by campaign, borough and park."""
    return parks.count_rollup(treatments(spark, data_dir))


def park_campaign_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each park's tree counts into one column per campaign from 2011 to 2016."""
    campaigns = range(_FIRST_CAMPAIGN, CURRENT_CAMPAIGN + 1)
    return parks.build_park_campaign_matrix(treatments(spark, data_dir), campaigns)


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treatments with the park register, flagging never-treated and unregistered parks."""
    register_df = read_table(spark, data_dir, "park_register")
    return parks.compute_register_coverage(treatments(spark, data_dir), register_df)


def repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tree IDs within each campaign and report whether their rows differ."""
    return trees.audit_duplicates(treatments(spark, data_dir))


def retreated_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each park's trees that were treated one or two years earlier, or never before."""
    return trees.retreated_trees(treatments(spark, data_dir))


def trees_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees per park that are due or overdue for treatment in 2017."""
    return trees.find_trees_due(treatments(spark, data_dir), CURRENT_CAMPAIGN + 1)


def omitted_park_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parks that are undercounted because some of their tree records lack a park name."""
    return trees.find_omitted_park_names(treatments(spark, data_dir))


def treatment_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each campaign's trees into sites using a 30-metre distance threshold, largest first."""
    return sites.cluster_treatment_sites(treatments(spark, data_dir))
