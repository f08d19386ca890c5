"""Streaming aggregations over treatment rows.

Each job starts with a streaming aggregate, so partial aggregation reduces a hot park key to one
row per task before it reaches the state store. Only the keys updated by a batch are written. Counts
never decrease, so a key's maximum stored value is its current value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.days import utc_day
from arbortally.functions.keys import is_present, total
from arbortally.operators.ordering import top_k_per_group
from arbortally.plans.parks import TOP_K, ranking_order, count_park_trees
from arbortally.sinks.tables import MergingTable, SnapshotTable
from arbortally.streaming.job import StreamingJob

_MICROS_PER_HOUR = 3_600_000_000


class TopParks(StreamingJob):
    """Publishes each campaign's top `k` parks by tree count after every batch."""

    def __init__(self, spark: SparkSession, job_dir: str, k: int = TOP_K):
        schema = "campaign int, place int, nom_parc string, n_trees bigint"
        super().__init__(job_dir, SnapshotTable(spark, f"{job_dir}/top", schema))
        self._k = k

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_park_trees(stream_df, "campaign")

    def store(self, batch_df: DataFrame, label: str) -> None:
        # A park outside the previous top k can only enter it if its count increased in this batch.
        candidates_df = (
            batch_df.unionByName(self.read().drop("place"))
            .groupBy("campaign", "nom_parc")
            .agg(F.max("n_trees").alias("n_trees"))
        )
        top_k_df = top_k_per_group(
            candidates_df, ["campaign"], ranking_order(), self._k
        )
        self.table.replace(top_k_df, label)


class ParkList(StreamingJob):
    """Maintains the distinct parks, each with its earliest and latest `received_at`."""

    def __init__(self, spark: SparkSession, job_dir: str):
        table = MergingTable(
            spark,
            f"{job_dir}/parks",
            "nom_parc string, first_received_at timestamp, last_received_at timestamp",
            keys=["nom_parc"],
            combine=self._span("first_received_at", "last_received_at"),
        )
        super().__init__(job_dir, table)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        park_rows_df = stream_df.filter(is_present("nom_parc"))
        return park_rows_df.groupBy("nom_parc").agg(
            *self._span("received_at", "received_at")
        )

    @staticmethod
    def _span(min_col: str, max_col: str) -> list[Column]:
        return [
            F.min(min_col).alias("first_received_at"),
            F.max(max_col).alias("last_received_at"),
        ]


class DailyCounts(StreamingJob):
    """Maintains treated tree counts per UTC day and borough.

    A row received more than `late_after_hours` after its treatment counts only in `n_late`.
    Lateness uses the row's own timestamps, so the result is independent of processing time.
    """

    def __init__(self, spark: SparkSession, job_dir: str, late_after_hours: int = 168):
        table = MergingTable(
            spark,
            f"{job_dir}/days",
            "treated_on date, borough string, n_trees bigint, n_park_trees bigint, n_late bigint",
            keys=["treated_on", "borough"],
            combine=[
                F.max(name).alias(name)
                for name in ("n_trees", "n_park_trees", "n_late")
            ],
        )
        super().__init__(job_dir, table)
        self._late_after_hours = late_after_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        treated_micros = F.unix_micros("treated_at")
        received_micros = F.unix_micros("received_at")
        is_late = (
            received_micros - treated_micros > self._late_after_hours * _MICROS_PER_HOUR
        )
        return (
            stream_df.filter(F.col("treated_at").isNotNull())
            .groupBy(utc_day("treated_at").alias("treated_on"), "borough")
            .agg(
                F.count_if(~is_late).alias("n_trees"),
                F.count_if(~is_late & is_present("nom_parc")).alias("n_park_trees"),
                F.count_if(is_late).alias("n_late"),
            )
        )


class DistinctTrees(StreamingJob):
    """Maintains each park's exact distinct count of tagged trees and its count of untagged rows.

    The state has an entry for every tree, so a large stream needs the RocksDB state store.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        table = MergingTable(
            spark,
            f"{job_dir}/counts",
            "campaign int, nom_parc string, n_distinct_trees bigint, n_untagged bigint",
            keys=["campaign", "nom_parc"],
            combine=[
                F.sum("n_distinct_trees").alias("n_distinct_trees"),
                F.max("n_untagged").alias("n_untagged"),
            ],
        )
        super().__init__(job_dir, table)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # `dropDuplicates` would shuffle every duplicate of a hot key to one task, which an
        # aggregate avoids. A tree is new if it has appeared only in the current batch.
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            stream_df.filter(is_present("nom_parc"))
            .select(
                "campaign", "nom_parc", "tree_id", _batch_time().alias("batch_time")
            )
            .groupBy("campaign", "nom_parc", "tree_id")
            .agg(is_new.alias("is_new"), F.count("*").alias("n_rows"))
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        is_tagged = F.col("tree_id").isNotNull()
        updates_df = batch_df.groupBy("campaign", "nom_parc").agg(
            F.count_if(is_tagged & F.col("is_new")).alias("n_distinct_trees"),
            total("n_rows", ~is_tagged).alias("n_untagged"),
        )
        self.table.merge(updates_df, label)


class CommonParks(StreamingJob):
    """Appends each park once, in the first batch by which it has appeared in both streams.

    Consumes `CommonParks.both(first_df, second_df)`.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        table = MergingTable(
            spark,
            f"{job_dir}/parks",
            "nom_parc string, announced_at timestamp",
            keys=["nom_parc"],
            combine=[F.min("announced_at").alias("announced_at")],
        )
        super().__init__(job_dir, table)

    @staticmethod
    def both(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
        """Union the `nom_parc` columns of two streams, with `is_first` identifying the source."""
        flagged_first_df = first_df.select("nom_parc", F.lit(True).alias("is_first"))
        return flagged_first_df.unionByName(
            second_df.select("nom_parc", F.lit(False).alias("is_first"))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Keep one state entry per park, holding its first batch time in each stream. Joining two
        # deduplicated streams would keep several entries and shuffle every row of a hot key.
        is_first = F.col("is_first")
        batch_time = F.col("batch_time")
        return (
            stream_df.filter(is_present("nom_parc"))
            .withColumn("batch_time", _batch_time())
            .groupBy("nom_parc")
            .agg(
                F.min(F.when(is_first, batch_time)).alias("in_first_since"),
                F.min(F.when(~is_first, batch_time)).alias("in_second_since"),
            )
            .withColumn("announced_at", _batch_time())
            .filter("in_first_since IS NOT NULL AND in_second_since IS NOT NULL")
            .filter("announced_at IN (in_first_since, in_second_since)")
        )


def _batch_time() -> Column:
    """Return the micro-batch timestamp, which identifies a batch and is stable across retries."""
    return F.current_timestamp()
