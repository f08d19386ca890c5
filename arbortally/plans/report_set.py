"""The six standard reports of a campaign, all derived from one table of counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbortally.functions.keys import total
from arbortally.functions.report_lines import render_line
from arbortally.operators.ordering import top_k_per_group, with_row_number_per_group
from arbortally.plans.parks import TOP_K, ranking_order

REPORTS = (
    "tree_count",
    "park_tree_count",
    "distinct_parks",
    "trees_per_park",
    "top_parks",
    "common_parks",
)
ENTRY_ORDER = ("place", "nom_parc")


def build_report_entries(counts: DataFrame, campaigns: Sequence[int]) -> DataFrame:
    """Build each `line` of each `report` for `campaigns`, with `ENTRY_ORDER` as the sort keys.

    `counts` is the per-campaign output of `parks.count_all_trees`. It should be materialized, as it
    is read once per report. `common_parks` compares a campaign with the previous year.
    """
    parks = counts.filter(F.col("nom_parc").isNotNull())
    # A requested campaign with no rows still reports zero for both counts.
    requested_campaigns = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(campaigns)).cast("array<int>")).alias("campaign")
    )
    totals = (
        counts.unionByName(requested_campaigns, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(
            total("n_trees").alias("tree_count"),
            total("n_trees", F.col("nom_parc").isNotNull()).alias("park_tree_count"),
        )
    )
    prev_campaign = F.lag("campaign").over(
        Window.partitionBy("nom_parc").orderBy("campaign")
    )
    common_parks = parks.withColumn("last", prev_campaign).filter(
        F.col("last") + 1 == F.col("campaign")
    )
    top_parks = top_k_per_group(parks, ["campaign"], ranking_order(), TOP_K)

    def select_entries(
        df: DataFrame, report: str, line: Column, sort_col: str
    ) -> DataFrame:
        return df.select(
            "campaign", F.lit(report).alias("report"), sort_col, line.alias("line")
        )

    name = F.col("nom_parc")
    name_and_count = render_line("nom_parc", "n_trees")
    reports = [
        totals.unpivot("campaign", None, "report", "line").withColumn(
            "line", render_line("line")
        ),
        select_entries(parks, "distinct_parks", name, "nom_parc"),
        select_entries(parks, "trees_per_park", name_and_count, "nom_parc"),
        select_entries(top_parks, "top_parks", name_and_count, "place"),
        select_entries(common_parks, "common_parks", name, "nom_parc"),
    ]
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )
    return entries.filter(F.col("campaign").isin(list(campaigns)))


def build_numbered_report_lines(
    counts: DataFrame, campaigns: Sequence[int]
) -> DataFrame:
    """Return the lines from `build_report_entries` with a 1-based `line_no` within each report."""
    entries = build_report_entries(counts, campaigns)
    numbered = with_row_number_per_group(
        entries, ["campaign", "report"], ENTRY_ORDER, "line_no"
    )
    return numbered.select("campaign", "report", "line_no", "line")
