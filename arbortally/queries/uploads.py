"""Queries over spreadsheet files uploaded by crews."""

from pyspark.sql import DataFrame, SparkSession

from arbortally.jobs.upload_counts import UploadCounts
from arbortally.layouts import PARK_HEADER, normalize_column_names
from arbortally.plans import deliveries
from arbortally.queries.inputs import uploads
from arbortally.scratch import new_scratch_path
from arbortally.sources.uploads import decode_uploads, upload_records


def upload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each upload to text with LF line endings and report its detected encoding."""
    return decode_uploads(uploads(spark, data_dir).select("upload_id", "content"))


def upload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tree ID, park, house number and remark from each uploaded record."""
    uploads_df = uploads(spark, data_dir).select("upload_id", "content")
    return normalize_column_names(
        upload_records(uploads_df, ["tree_id", PARK_HEADER, "No_Civiq", "remark"])
    )


def upload_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct headers and flag those that positional parsing would misread."""
    return deliveries.summarize_upload_layouts(uploads(spark, data_dir))


def upload_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return tree counts per park using the latest version of each uploaded file."""
    counts = UploadCounts(spark, new_scratch_path(spark, "upload-counts"))
    counts.add(uploads(spark, data_dir))
    return counts.read()
