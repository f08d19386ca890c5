"""Stored HyperLogLog sketches for estimating distinct parks and trees without rescanning rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.plans.estimates import build_borough_sketches, estimate_distinct_counts
from arbortally.sinks.tables import MergingTable


class DistinctSketches:
    """Park and tree HLL sketches, at most 32 KB each, per campaign and borough."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.table = MergingTable(
            spark,
            table_path,
            "campaign int, borough string, parks binary, trees binary",
            keys=["campaign", "borough"],
            combine=[
                F.hll_union_agg(sketch_col).alias(sketch_col)
                for sketch_col in ("parks", "trees")
            ],
        )

    def add(self, treatments_df: DataFrame) -> None:
        """Merge rows into the sketches. Previously added rows have no effect."""
        self.table.merge(build_borough_sketches(treatments_df))

    def estimates(self) -> DataFrame:
        return estimate_distinct_counts(self.table.read_unfolded())
