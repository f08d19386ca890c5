"""Read CSV lines and attach each line's file header.

Files in one delivery may have different columns, so headers are resolved per file.
A file's header is its first non-blank line. The readers here return these columns:

    file_name, line_no, line    every line of every file, including blank lines
    fields                      all fields parsed from the line; empty fields are null
    header, header_line_no      the file's header and its line number; null if all lines are blank
    header_names                the column names in that header
"""

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from arbortally import settings
from arbortally.functions.csv_text import (
    MAX_COLUMNS,
    parse_fields,
    is_blank,
    parse_if_plain,
    split_fields,
)
from arbortally.functions.encoding import UTF_8
from arbortally.operators.joins import lookup_join
from arbortally.operators.projection import with_column_once
from arbortally.scratch import Measured, materialize
from arbortally.sources import line_archive, text_splits

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # AQE would eliminate a scan that returns no rows, along with its observed metrics.
    "spark.sql.adaptive.enabled": False,
}


def read_lines_with_headers(
    spark: SparkSession, path: str, encoding: str = UTF_8
) -> DataFrame:
    """Read parsed lines with their headers from a file, a glob, or all files under a folder.

    `encoding` is UTF-8 or ISO-8859-1. Lines may end with LF or CRLF.
    """
    return parse_scanned_lines(scan_lines(spark, path, encoding))


def read_unparsed_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8
) -> DataFrame:
    """Like `read_lines_with_headers`, but skip parsing `fields`, which is most of the cost."""
    lines_df, _ = _with_headers(scan_lines(spark, path, encoding))
    return lines_df


def parse_scanned_lines(
    scanned_df: DataFrame, common_header: Row | None = None
) -> DataFrame:
    """Add headers and fields to lines from `text_splits.locate_lines`, preserving extra columns.

    Passing the result of `shared_header` as `common_header` needs only one scan and no join. The
    output then has no `file_name` or line numbers, so only modes that drop repeated headers apply.
    """
    if common_header is None:
        return _with_fields(*_with_headers(scanned_df))
    header, n_fields = common_header
    header_columns = {
        "header": F.lit(header),
        "header_names": split_fields(F.lit(header)),
    }
    return _with_fields_at_width(scanned_df.withColumns(header_columns), n_fields)


def parse_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Add headers and parsed fields to a DataFrame of `file_name`, `line_no` and `line`."""
    headers = _measure_headers(line_archive.extract_headers(archive_df))
    return _with_fields(_join_headers(archive_df, headers, "file_name"), headers)


def column_names(lines_df: DataFrame) -> list[str]:
    """Return the distinct column names, ordered by their lowest position in any header."""
    name_rows = (
        lines_df.filter("line_no = header_line_no")
        .select(F.posexplode("header_names").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(f"over {MAX_COLUMNS} column names; do the files have headers?")
    return [row["name"] for row in name_rows]


def find_shared_header_metadata(
    spark: SparkSession,
    path: str,
    n_files: int,
    metadata_expr: Column,
    encoding: str = UTF_8,
) -> Row | None:
    """Evaluate the struct `metadata_expr` on each header `line` and return it if all files match.

    Each file is read by one task, which stops at the first non-blank line. Returns None if the
    values differ or the header count is not exactly `n_files`, as when a file is empty.
    """
    if not n_files:
        return None
    scanned_df = scan_lines(
        settings.session_with(spark, _ONE_TASK_PER_FILE), path, encoding
    )
    observation = Observation()
    is_shared = (F.count("*") == n_files) & (F.min("facts") == F.max("facts"))
    metadata_df = scanned_df.filter(~is_blank(F.col("line"))).select(
        metadata_expr.alias("facts")
    )
    observed_df = metadata_df.observe(
        observation, F.when(is_shared, F.min("facts")).alias("shared")
    )
    observed_df.limit(1).write.format("noop").mode("append").save()
    return observation.get["shared"]


def shared_header(spark: SparkSession, path: str, n_files: int) -> Row | None:
    """Return the header line and its field count if all `n_files` files share it, else None."""
    line = F.col("line")
    return find_shared_header_metadata(
        spark, path, n_files, F.struct(line, F.array_size(split_fields(line)))
    )


def scan_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read every `line` from a file, a glob or a folder, with its `path` and `split_start`."""
    scanned_df = text_splits.locate_lines(
        spark.read.text(path, recursiveFileLookup=True)
    )
    if encoding.upper() == UTF_8:
        return scanned_df
    return scanned_df.withColumn(
        "line", F.decode(F.col("line").cast("binary"), encoding)
    )


def _with_headers(scanned_df: DataFrame) -> tuple[DataFrame, Measured]:
    """Return the numbered lines joined to their headers, and the input split summaries."""
    indexed_df = text_splits.with_row_ids(scanned_df)
    splits = _measure_headers(
        _splits_with_headers(indexed_df), indexes=F.collect_set("name_index")
    )
    lines_df = text_splits.with_line_numbers(
        _join_headers(indexed_df, _resolve_file_names(splits), "split_id")
    )
    return (
        lines_df.filter("line_no >= first_line").drop("first_line", "name_index"),
        splits,
    )


def _measure_headers(headers_df: DataFrame, **metrics: Column) -> Measured:
    header = F.col("header")
    header_columns = {
        "header_names": split_fields(header),
        "layout": F.xxhash64(header),
    }
    most_common_field_count = F.mode(F.array_size("header_names"))
    return materialize(
        headers_df.withColumns(header_columns),
        usual_width=most_common_field_count,
        **metrics,
    )


def _resolve_file_names(splits: Measured) -> Measured:
    """Replace the hashed names of restored files with their original long names."""
    if not splits.metrics["indexes"]:
        return splits
    name_index_df = line_archive.read_name_indexes(
        splits.frame.sparkSession, splits.metrics["indexes"]
    )
    joined_df = lookup_join(
        splits.frame, name_index_df.toDF("file_name", "real"), ["file_name"], "left"
    )
    return materialize(
        joined_df.withColumn("file_name", F.coalesce("real", "file_name")).drop("real")
    )


def _with_fields(lines_df: DataFrame, headers: Measured) -> DataFrame:
    return _with_fields_at_width(lines_df, headers.metrics["usual_width"] or 1)


def _with_fields_at_width(lines_df: DataFrame, expected_field_count: int) -> DataFrame:
    n_fields = min(expected_field_count, MAX_COLUMNS)
    parsed_df = lines_df.withColumn("parsed", parse_if_plain(F.col("line"), n_fields))
    fields = parse_fields(F.col("line"), "parsed", n_fields)
    return with_column_once(parsed_df, "fields", fields).drop("parsed")


def _splits_with_headers(lines_df: DataFrame) -> DataFrame:
    """Summarize each input split, including the name and header of its source file."""
    path = F.col("path")
    non_blank_row_id = F.when(~is_blank(F.col("line")), F.col("row_id"))
    first_non_blank_aggs = [
        F.min(non_blank_row_id).alias("top_row"),
        F.min_by("line", non_blank_row_id).alias("top_line"),
    ]
    first_line = F.col("first_line")
    file_line_offset = first_line - 1 - (first_line != 1).cast("int")
    first_non_blank_line_no = F.when(
        F.isnotnull("top_row"), text_splits.line_number(F.col("top_row"))
    )
    file_window = Window.partitionBy(path)
    return (
        text_splits.summarize_splits(lines_df, *first_non_blank_aggs)
        .withColumn("first_line", line_archive.first_line_number(path))
        .withColumn("lines_before", file_line_offset + text_splits.lines_before(path))
        .select(
            *text_splits.SPLIT_COLUMNS,
            first_line,
            line_archive.stored_name(path).alias("file_name"),
            line_archive.name_index_path(path).alias("name_index"),
            F.min(first_non_blank_line_no).over(file_window).alias("header_line_no"),
            F.min_by("top_line", first_non_blank_line_no)
            .over(file_window)
            .alias("header"),
        )
    )


def _join_headers(lines_df: DataFrame, headers: Measured, join_key: str) -> DataFrame:
    if headers.fits_broadcast:
        return lookup_join(lines_df, headers, [join_key], "left").drop("layout")
    # Joining the few distinct headers separately leaves about 80 bytes of metadata per split or
    # file. That can still be broadcast for roughly 100 TB of input, so the lines are not shuffled.
    header_columns = ["header", "header_names"]
    metadata = headers.shrink(lambda df: df.drop(*header_columns))
    layouts = headers.shrink(lambda df: df.select("layout", *header_columns).distinct())
    return lookup_join(
        lookup_join(lines_df, metadata, [join_key], "left"), layouts, ["layout"], "left"
    ).drop("layout")
