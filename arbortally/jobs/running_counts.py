"""Stored per-park counts, updated incrementally without reprocessing earlier deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.keys import total
from arbortally.plans.parks import count_park_trees
from arbortally.sinks.tables import SnapshotTable

_log = logging.getLogger(__name__)

_SCHEMA = (
    "campaign int, nom_parc string, n_before bigint, n_trees bigint, outcome string"
)


class RunningCounts:
    """Running `n_trees` per campaign and park, with the latest delivery's merge outcome.

    `n_before` is the count before that delivery, and `outcome` is `inserted`, `updated` or
    `unchanged`.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self.table = SnapshotTable(spark, table_path, _SCHEMA)

    def add(self, delivery_id: str, treatments_df: DataFrame) -> None:
        """Merge a delivery into the counts, skipping it if `delivery_id` was already processed."""
        if not delivery_id:
            raise ValueError(
                "a delivery needs an id, or a repeat of it would be counted again"
            )
        if self.table.has(delivery_id):
            _log.warning("delivery %r was added before; skipping it", delivery_id)
            return
        existing_df = self.read().select(
            "campaign", "nom_parc", F.col("n_trees").alias("n_before")
        )
        increments_df = count_park_trees(treatments_df, "campaign").withColumnRenamed(
            "n_trees", "n_added"
        )
        outcome = (
            F.when(F.col("n_before") == 0, "inserted")
            .when(F.col("n_added") == 0, "unchanged")
            .otherwise("updated")
        )
        merged_df = (
            existing_df.unionByName(increments_df, allowMissingColumns=True)
            .groupBy("campaign", "nom_parc")
            .agg(total("n_before").alias("n_before"), total("n_added").alias("n_added"))
            .withColumns(
                {"n_trees": F.col("n_before") + F.col("n_added"), "outcome": outcome}
            )
        )
        self.table.replace(merged_df, label=delivery_id)

    def read(self) -> DataFrame:
        return self.table.read()
