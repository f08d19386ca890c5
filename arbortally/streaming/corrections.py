"""Incremental per-park counts over a stream of corrections that add, move and delete trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present
from arbortally.operators.joins import lookup_join
from arbortally.plans.corrections import (
    UPSERT,
    latest_change_value,
    filter_valid_changes,
)
from arbortally.plans.parks import count_park_trees
from arbortally.plans.trees import CAMPAIGN_TREE_KEY
from arbortally.scratch import materialize
from arbortally.sinks.tables import MergingTable, PartitionedTable
from arbortally.streaming.job import StreamingJob

_INITIAL_VERSION_TAG = "start"


class CorrectedCounts(StreamingJob):
    """Maintains `n_trees` per campaign and park. Call `create` once before streaming changes.

    Each batch writes only deltas: for every tree with a newer change, it retracts the tree's
    previous contribution and adds the new one. To compute retractions, the job stores the original
    per-tree counts and each corrected tree's latest change. See `plans.corrections` for the rules.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        latest_changes = MergingTable(
            spark,
            f"{job_dir}/winners",
            "campaign int, tree_id bigint, changed_at timestamp, change_id bigint, nom_parc string",
            keys=CAMPAIGN_TREE_KEY,
            combine=[
                latest_change_value(name)
                for name in ("changed_at", "change_id", "nom_parc")
            ],
        )
        super().__init__(job_dir, latest_changes)
        self.originals = PartitionedTable(
            spark,
            f"{job_dir}/originals",
            "campaign int, tree_id bigint, nom_parc string, n_trees bigint",
            ["campaign"],
        )
        self.counts = MergingTable(
            spark,
            f"{job_dir}/counts",
            "campaign int, nom_parc string, n_trees bigint",
            keys=["campaign", "nom_parc"],
            combine=[F.sum("n_trees").alias("n_trees")],
        )

    def create(self, treatments_df: DataFrame) -> None:
        """Write the initial counts, before any corrections. Subsequent calls are no-ops."""
        self.originals.replace_partitions(
            count_park_trees(treatments_df, *CAMPAIGN_TREE_KEY),
            label=_INITIAL_VERSION_TAG,
        )
        self.counts.merge(_sum_counts(self.originals.read()), _INITIAL_VERSION_TAG)

    def read(self) -> DataFrame:
        return self.counts.read().filter(F.col("n_trees") > 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if not self.counts.has(_INITIAL_VERSION_TAG):
            raise RuntimeError(
                "store the starting counts with `create` before streaming changes"
            )
        new_park = F.when(F.col("change_kind") == UPSERT, F.col("nom_parc")).alias(
            "nom_parc"
        )
        return filter_valid_changes(stream_df).select(
            *CAMPAIGN_TREE_KEY, "changed_at", "change_id", new_park
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        change = F.struct("changed_at", "change_id", "nom_parc")
        latest_df = batch_df.groupBy(*CAMPAIGN_TREE_KEY).agg(F.max(change).alias("new"))
        incoming = materialize(latest_df, campaigns=F.collect_set("campaign"))
        incoming_keys = incoming.shrink(lambda df: df.select(*CAMPAIGN_TREE_KEY))
        existing_df = (
            lookup_join(
                self.table.read_unfolded(),
                incoming_keys,
                CAMPAIGN_TREE_KEY,
                "left_semi",
            )
            .groupBy(*CAMPAIGN_TREE_KEY)
            .agg(F.max(change).alias("old"))
        )
        updates = materialize(
            incoming.frame.join(existing_df, CAMPAIGN_TREE_KEY, "left").filter(
                "old IS NULL OR new > old"
            )
        )
        first_change_keys = updates.shrink(
            lambda df: df.filter("old IS NULL").select(*CAMPAIGN_TREE_KEY)
        )
        affected_partitions_df = self.originals.read().filter(
            F.col("campaign").isin(incoming.metrics["campaigns"])
        )
        originals_df = lookup_join(
            affected_partitions_df, first_change_keys, CAMPAIGN_TREE_KEY, "left_semi"
        )
        deltas_df = (
            originals_df.select(
                "campaign", "nom_parc", (-F.col("n_trees")).alias("n_trees")
            )
            .union(updates.frame.select("campaign", "old.nom_parc", F.lit(-1)))
            .union(updates.frame.select("campaign", "new.nom_parc", F.lit(1)))
            .filter(is_present("nom_parc"))
        )
        # Write the counts first. If the job stops between the two writes, the retried batch
        # computes the same updates, skips the counts by their label, and writes the latest changes.
        self.counts.merge(_sum_counts(deltas_df), label)
        self.table.merge(updates.frame.select(*CAMPAIGN_TREE_KEY, "new.*"), label)


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("campaign", "nom_parc").agg(
        F.sum("n_trees").alias("n_trees")
    )
