"""Readers for the text report directories written by `sinks.reports`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.filesystem import Location
from arbortally.operators.joins import lookup_join
from arbortally.sources import text_splits

MAX_TEXT_BYTES = 16 * 1024 * 1024


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read a report as 1-based `line_no` and `line`, in file name order. Only LF ends a line."""
    rows_df = text_splits.with_row_ids(
        text_splits.locate_lines(spark.read.text(report_dir, lineSep="\n"))
    )
    lines_before = text_splits.lines_before(F.regexp_replace("path", "[^/]*$", ""))
    summaries_df = text_splits.summarize_splits(rows_df).withColumn(
        "lines_before", lines_before
    )
    splits_df = summaries_df.select(*text_splits.SPLIT_COLUMNS)
    lines_df = text_splits.with_line_numbers(
        lookup_join(rows_df, splits_df, ["split_id"], "left")
    )
    return lines_df.select("line_no", "line")


def read_report_text(
    spark: SparkSession, report_dir: str, max_bytes: int = MAX_TEXT_BYTES
) -> str:
    """Read a small report as a string. Raise rather than truncate if it exceeds `max_bytes`."""
    n_bytes = Location(spark, report_dir).n_bytes()
    if n_bytes > max_bytes:
        raise ValueError(
            f"the report in {report_dir} has {n_bytes} bytes; the limit is {max_bytes}"
        )
    parts = (
        spark.read.format("binaryFile")
        .load(report_dir)
        .select("path", "content")
        .collect()
    )
    return b"".join(content for _, content in sorted(parts)).decode("utf-8")
