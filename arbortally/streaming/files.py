"""Streaming counts over CSV files that arrive in a per-campaign inbox directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.layouts import PARK_POSITION
from arbortally.plans.deliveries import union_campaigns
from arbortally.plans.parks import count_all_trees
from arbortally.sinks.tables import MergingTable
from arbortally.sources.csv_lines import parse_scanned_lines
from arbortally.sources.csv_records import Reading, field_at, records
from arbortally.sources.tables import file_stream
from arbortally.sources.text_splits import locate_lines
from arbortally.streaming.job import StreamingJob


def stream_inboxes(
    spark: SparkSession, inboxes: Mapping[int, str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from each campaign's inbox directory. Files must be moved in atomically.

    `files_per_batch` splits a backlog into several micro-batches.
    """
    reader = file_stream(spark, files_per_batch).option("recursiveFileLookup", True)
    return union_campaigns(
        {year: locate_lines(reader.text(path)) for year, path in inboxes.items()}
    )


class FileCounts(StreamingJob):
    """Maintains `n_trees` per campaign and park, counting trees outside parks under a null name.

    Consumes `stream_inboxes`. Fields are read by position, so ragged records are counted too.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        table = MergingTable(
            spark,
            f"{job_dir}/counts",
            "campaign int, nom_parc string, n_trees bigint",
            keys=["campaign", "nom_parc"],
            combine=[F.sum("n_trees").alias("n_trees")],
        )
        super().__init__(job_dir, table)

    def store(self, batch_df: DataFrame, label: str) -> None:
        trees_df = records(parse_scanned_lines(batch_df), Reading.POSITIONAL).select(
            "campaign", field_at(PARK_POSITION).alias("nom_parc")
        )
        self.table.merge(count_all_trees(trees_df, "campaign"), label)
