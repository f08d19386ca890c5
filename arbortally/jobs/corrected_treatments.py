"""Merge change feeds of corrections into a stored treatments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.layouts import TREATMENT_COLUMNS, to_ddl_schema
from arbortally.operators.joins import lookup_join
from arbortally.plans.corrections import (
    DELETE,
    filter_valid_changes,
    get_latest_changes,
)
from arbortally.plans.parks import list_campaigns
from arbortally.plans.trees import CAMPAIGN_TREE_KEY
from arbortally.scratch import materialize
from arbortally.sinks.tables import PartitionedTable

CORRECTABLE_COLUMNS = ["campaign", "tree_id", "borough", "nom_parc", "dbh"]
_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "change_kind": "string",
}
_START = "start"


class CorrectedTreatments:
    """Treatments table partitioned by campaign. Upserts populate only `CORRECTABLE_COLUMNS`.

    Corrected rows store their change metadata, and deleted trees are kept as tombstones. As a
    result, a late-arriving older change cannot overwrite a newer one, and applying a feed is
    idempotent. See `plans.corrections` for the merge rules.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(
            spark,
            path,
            to_ddl_schema(TREATMENT_COLUMNS | _CHANGE_COLUMNS),
            ["campaign"],
        )

    def create(self, treatments_df: DataFrame) -> None:
        """Initialize the table with the uncorrected rows. Subsequent calls are no-ops."""
        initial_df = treatments_df.withColumns(
            {name: F.lit(None) for name in _CHANGE_COLUMNS}
        )
        self.table.replace_partitions(initial_df, label=_START)

    def apply(self, changes_df: DataFrame) -> None:
        """Merge a change feed atomically, rewriting only the affected campaign partitions."""
        if not self.table.has(_START):
            raise RuntimeError(
                "store the treatments with `create` before applying changes"
            )
        valid_changes_df = filter_valid_changes(changes_df).select(
            *CORRECTABLE_COLUMNS, *_CHANGE_COLUMNS
        )
        campaigns = list_campaigns(valid_changes_df)
        if not campaigns:
            return
        existing_df = self.table.read().filter(F.col("campaign").isin(campaigns))
        is_corrected = F.col("change_id").isNotNull()
        applied_changes_df = existing_df.filter(is_corrected).select(
            *valid_changes_df.columns
        )
        latest_changes = materialize(
            get_latest_changes(valid_changes_df.unionByName(applied_changes_df))
        )
        changed_keys = latest_changes.shrink(lambda df: df.select(*CAMPAIGN_TREE_KEY))
        unchanged_df = lookup_join(
            existing_df.filter(~is_corrected),
            changed_keys,
            CAMPAIGN_TREE_KEY,
            "left_anti",
        )
        merged_df = unchanged_df.unionByName(
            latest_changes.frame, allowMissingColumns=True
        )
        self.table.replace_partitions(merged_df)

    def read(self) -> DataFrame:
        """Return non-deleted rows. `change_id` identifies the row's upsert, or is null if none."""
        current_df = self.table.read().filter(~F.col("change_kind").eqNullSafe(DELETE))
        return current_df.select(*TREATMENT_COLUMNS, "change_id")
