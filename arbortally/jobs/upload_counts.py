"""Persisted per-park counts over uploaded files, where a re-upload replaces the previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.layouts import PARK_HEADER
from arbortally.operators.joins import lookup_join
from arbortally.plans.parks import count_park_trees
from arbortally.scratch import materialize
from arbortally.sinks.tables import SnapshotTable
from arbortally.sources.uploads import upload_records

_VERSION_COLUMNS = ["file_name", "sent_at", "upload_id"]
_FILE_COUNTS_SCHEMA = "file_name string, sent_at timestamp, upload_id bigint, nom_parc string, n_trees bigint"
_PARK_COUNTS_SCHEMA = "nom_parc string, n_trees bigint, n_files bigint"


class UploadCounts:
    """Maintains `n_trees` and `n_files` per park, based on the latest upload of each file.

    Per-file counts are stored alongside the totals so that a new version of a file replaces exactly
    what the previous one contributed. A marker row with a null park records each file's current
    version, even if the file is empty.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.shares = SnapshotTable(spark, f"{base_path}/shares", _FILE_COUNTS_SCHEMA)
        self.counts = SnapshotTable(spark, f"{base_path}/counts", _PARK_COUNTS_SCHEMA)

    def add(self, uploads: DataFrame) -> None:
        """Upsert uploads idempotently, in any order. Only a file's latest version is parsed, if new."""
        stored_counts = self.shares.read()
        stored_versions = stored_counts.filter("nom_parc IS NULL").select(
            *_VERSION_COLUMNS, F.lit(True).alias("is_stored")
        )
        incoming_versions = uploads.select(
            *_VERSION_COLUMNS, F.lit(False).alias("is_stored")
        )
        latest = materialize(
            stored_versions.unionByName(incoming_versions)
            .groupBy("file_name")
            .agg(F.max(F.struct("sent_at", "upload_id", "is_stored")).alias("latest"))
            .select("file_name", "latest.*")
        )
        unchanged_ids = latest.shrink(
            lambda df: df.filter("is_stored").select("upload_id")
        )
        new_ids = latest.shrink(
            lambda df: df.filter("NOT is_stored").select("upload_id")
        )

        new_uploads = lookup_join(
            uploads.select(*_VERSION_COLUMNS, "content"),
            new_ids,
            ["upload_id"],
            "left_semi",
        )
        trees = upload_records(new_uploads, [PARK_HEADER]).withColumnRenamed(
            PARK_HEADER, "nom_parc"
        )
        new_versions = latest.frame.filter("NOT is_stored").select(*_VERSION_COLUMNS)
        self.shares.replace(
            lookup_join(stored_counts, unchanged_ids, ["upload_id"], "left_semi")
            .unionByName(count_park_trees(trees, *_VERSION_COLUMNS))
            .unionByName(new_versions, allowMissingColumns=True)
        )
        self.counts.replace(
            self.shares.read()
            .filter("nom_parc IS NOT NULL")
            .groupBy("nom_parc")
            .agg(F.sum("n_trees").alias("n_trees"), F.count("*").alias("n_files"))
        )

    def read(self) -> DataFrame:
        return self.counts.read()
