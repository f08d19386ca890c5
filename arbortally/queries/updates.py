"""Incremental batch updates to stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.jobs.corrected_treatments import (
    CORRECTABLE_COLUMNS,
    CorrectedTreatments,
)
from arbortally.jobs.running_counts import RunningCounts
from arbortally.queries.inputs import treatments
from arbortally.scratch import new_scratch_path
from arbortally.sources.tables import read_table

_SECOND_DELIVERY_FROM = datetime(2016, 8, 1, tzinfo=UTC)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored treatments and return the result."""
    table = CorrectedTreatments(spark, new_scratch_path(spark, "treatments"))
    table.create(treatments(spark, data_dir))
    table.apply(read_table(spark, data_dir, "treatment_changes"))
    return table.read().select(*CORRECTABLE_COLUMNS, "change_id")


def park_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store counts for rows received before August 2016, then upsert counts for the rest."""
    treatments_df = treatments(spark, data_dir)
    is_first_batch = F.col("received_at") < F.lit(_SECOND_DELIVERY_FROM)
    counts = RunningCounts(spark, new_scratch_path(spark, "counts"))
    counts.add("first", treatments_df.filter(is_first_batch))
    counts.add("second", treatments_df.filter(~is_first_batch))
    return counts.read()
