"""CDC rules for the corrections feed, shared by the batch merge and the streaming counts.

Each change is keyed by campaign and tree. It deletes all rows with that key; an upsert then inserts
one row with the new values. Only the latest change per key applies, so the feed may contain late,
duplicate and out-of-order records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.plans.trees import CAMPAIGN_TREE_KEY

UPSERT = "upsert"
DELETE = "delete"


def filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Keep upserts and deletes whose campaign and tree keys are both non-null."""
    return changes_df.filter(F.col("change_kind").isin(UPSERT, DELETE)).dropna(
        subset=CAMPAIGN_TREE_KEY
    )


def latest_change_value(column: str) -> Column:
    """Aggregate `column` to its value in the latest change, breaking ties by highest change ID."""
    return F.max_by(column, F.struct("changed_at", "change_id")).alias(column)


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest valid change for each tree in each campaign."""
    agg_exprs = [
        latest_change_value(name)
        for name in changes_df.columns
        if name not in CAMPAIGN_TREE_KEY
    ]
    return filter_valid_changes(changes_df).groupBy(*CAMPAIGN_TREE_KEY).agg(*agg_exprs)
