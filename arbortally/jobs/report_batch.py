"""Restartable job that writes the six standard reports for each campaign in a treatments table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.plans.master_list import resolve_counts
from arbortally.plans.parks import list_campaigns, count_all_trees
from arbortally.plans.report_set import ENTRY_ORDER, REPORTS, build_report_entries
from arbortally.scratch import materialize
from arbortally.sinks.reports import ReportFolders

_log = logging.getLogger(__name__)


def write_campaign_reports(
    treatments_df: DataFrame, output_dir: str, master_df: DataFrame | None = None
) -> DataFrame:
    """Write `<output_dir>/campaign=<year>/report=<name>` and return one summary row per report.

    Each row has the report's `n_entries`, `n_bytes`, `first_entry` and `last_entry`. Rerunning on
    the same table skips completed reports and writes the rest. Use a new output directory if the
    input data has changed.

    If `master_df` (see `plans.master_list`) is given, raw names are resolved to canonical parks.
    """
    raw_counts_df = count_all_trees(treatments_df, "campaign")
    counts_df = materialize(
        raw_counts_df if master_df is None else resolve_counts(raw_counts_df, master_df)
    ).frame
    campaigns = list_campaigns(counts_df)
    entries_df = materialize(build_report_entries(counts_df, campaigns)).frame

    sink = ReportFolders(treatments_df.sparkSession, output_dir, ["campaign", "report"])
    report_keys = [(campaign, report) for campaign in campaigns for report in REPORTS]
    pending_keys = [key for key in report_keys if not sink.is_finished(key)]
    _log.info(
        "writing %d of %d reports to %s",
        len(pending_keys),
        len(report_keys),
        output_dir,
    )
    if pending_keys:
        is_pending = F.concat_ws("/", "campaign", "report").isin(
            [f"{c}/{r}" for c, r in pending_keys]
        )
        sink.write(entries_df.filter(is_pending), ENTRY_ORDER, pending_keys)

    sort_key = F.struct(*ENTRY_ORDER)
    summary_df = entries_df.groupBy("campaign", "report").agg(
        F.count("*").alias("n_entries"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
        F.min_by("line", sort_key).alias("first_entry"),
        F.max_by("line", sort_key).alias("last_entry"),
    )
    campaigns_df = counts_df.select("campaign").distinct()
    all_reports_df = campaigns_df.withColumn("report", F.explode(F.lit(list(REPORTS))))
    return all_reports_df.join(summary_df, ["campaign", "report"], "left").fillna(0)
