"""Entity resolution queries for park names."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs.report_batch import write_campaign_reports
from arbortally.plans import spellings
from arbortally.plans.master_list import master_list, resolve_counts
from arbortally.plans.parks import list_campaigns, count_all_trees
from arbortally.plans.report_set import build_numbered_report_lines
from arbortally.queries.inputs import CURRENT_CAMPAIGN, PREVIOUS_CAMPAIGN, treatments
from arbortally.scratch import materialize, new_scratch_path
from arbortally.sources.tables import read_table


def park_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group park names by fingerprint, ignoring case, accents, punctuation and word order."""
    return spellings.group_spelling_variants(treatments(spark, data_dir))


def common_parks_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks common to 2015 and 2016, matching spelling variants by fingerprint."""
    return spellings.find_common_parks_by_fingerprint(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )


def near_common_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each park name that is new in 2016 to the 2015 names at edit distance 1 or 2."""
    return spellings.near_common_parks(
        treatments(spark, data_dir), PREVIOUS_CAMPAIGN, CURRENT_CAMPAIGN
    )


def park_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster park names that are transitively linked by single typos."""
    return spellings.cluster_typos(treatments(spark, data_dir))


def park_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group park names that are transitively linked by shared tree IDs."""
    return spellings.group_aliases(treatments(spark, data_dir))


def park_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recorded name to its canonical park.

    Also regenerates the campaign reports using the canonical parks.
    """
    master_df = _build_master_list(spark, data_dir)
    write_campaign_reports(
        treatments(spark, data_dir), new_scratch_path(spark, "reports"), master_df
    )
    return master_df


def resolved_park_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each campaign's six reports, with names resolved to canonical parks."""
    counts_by_name_df = count_all_trees(treatments(spark, data_dir), "campaign")
    resolved_df = materialize(
        resolve_counts(counts_by_name_df, _build_master_list(spark, data_dir))
    ).frame
    return build_numbered_report_lines(resolved_df, list_campaigns(resolved_df))


def _build_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("treatments", "park_register", "name_pairs")
    return master_list(*[read_table(spark, data_dir, name) for name in table_names])
