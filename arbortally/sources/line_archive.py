"""Delivered files archived as a table of `file_name`, `line_no` and `line`.

`restore_files` converts such a table back into text files. A single file may be too large for one
task, so each is written in chunks that the CSV readers reassemble:

    <output_dir>/file=<name>.pieces/first_line=<number>/part-....txt

Every chunk is a standalone CSV file. A chunk that does not start at line 1 gets a *leading line*:
a copy of the file's header, or a blank line if the header comes later. A name too long for a
directory is replaced by its digest and recorded in the table `<output_dir>/_index/names`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbortally import settings
from arbortally.filesystem import Location
from arbortally.functions.csv_text import is_blank
from arbortally.functions.encoding import BYTE_ORDER_MARK
from arbortally.operators.joins import lookup_join

_CHUNK_PATH_PATTERN = r"^(.*)/file=([^/]*)\.pieces/first_line=(-?[0-9]+)/[^/]+$"
_NAME_INDEX = "_index/names"
# Partition value escaping can triple a name's length, and directory names are limited to 255 bytes.
_MAX_ESCAPED_NAME_LENGTH = 80


def restore_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write the archived lines to a new directory as UTF-8 with LF, in order and unchanged.

    Lines missing from the archive are written as blank lines to preserve line numbering.
    """
    line_no = F.col("line_no")
    escaped_name = F.url_encode("file_name")
    first_line = line_no - F.pmod(
        line_no - 1, settings.rows_per_task(archive_df.sparkSession)
    )
    is_too_long = F.length(escaped_name) > _MAX_ESCAPED_NAME_LENGTH
    digest = F.sha2("file_name", 256)
    has_later_chunks, has_long_names = archive_df.agg(
        F.some(first_line != 1), F.some(is_too_long)
    ).first()

    chunks_df = (
        _with_leading_line(archive_df)
        if has_later_chunks
        else archive_df.withColumn("lead", F.lit(""))
    ).select(
        F.concat(
            F.when(is_too_long, digest).otherwise(escaped_name), F.lit(".pieces")
        ).alias("file"),
        first_line.alias("first_line"),
        "lead",
        "line_no",
        "line",
    )
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy("file", "first_line").orderBy("line_no")
    )
    leading_line = F.when(
        prev_line_no.isNull() & (F.col("first_line") != 1),
        F.concat("lead", F.lit("\n")),
    )
    padding = F.repeat(
        F.lit("\n"), (line_no - F.coalesce(prev_line_no + 1, "first_line")).cast("int")
    )
    (
        chunks_df.withColumn("line", F.concat_ws("", leading_line, padding, "line"))
        .sortWithinPartitions("file", "first_line", "line_no")
        .drop("line_no", "lead")
        .write.partitionBy("file", "first_line")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
    if has_long_names:
        names_df = (
            archive_df.filter(is_too_long)
            .select(digest.alias("digest"), "file_name")
            .distinct()
        )
        names_df.write.parquet(f"{output_dir}/{_NAME_INDEX}")


def extract_headers(archive_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as `header` and `header_line_no`."""
    return (
        archive_df.filter(~is_blank(F.col("line")))
        .groupBy("file_name")
        .agg(
            F.min_by("line", "line_no").alias("header"),
            F.min("line_no").alias("header_line_no"),
        )
    )


def stored_name(path: Column) -> Column:
    """Return the file name or, for a chunk, the name or digest of its source file."""
    # A chunk's name is escaped three times: by `restore_files`, as a partition value and as a URI.
    restored_name = F.url_decode(
        F.url_decode(F.url_decode(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 2)))
    )
    basename = _decode_uri(F.substring_index(path, "/", -1))
    return F.when(path.rlike(_CHUNK_PATH_PATTERN), restored_name).otherwise(basename)


def name_index_path(path: Column) -> Column:
    """Return the name index path for a chunk named by a digest, or null for any other file."""
    index_path = F.concat(
        _decode_uri(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1)),
        F.lit(f"/{_NAME_INDEX}"),
    )
    return F.when(
        F.regexp_extract(path, _CHUNK_PATH_PATTERN, 2).rlike("^[0-9a-f]{64}$"),
        index_path,
    )


def read_name_indexes(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the `digest` to `file_name` mapping. Chunks moved without their index have no entry."""
    existing_paths = [path for path in paths if Location(spark, path).exists()]
    return (
        spark.read.schema("digest string, file_name string")
        .parquet(*existing_paths)
        .distinct()
    )


def first_line_number(path: Column) -> Column:
    """Return a chunk's first line number, ignoring any leading line, or 1 for a regular file."""
    return F.coalesce(
        F.regexp_extract(path, _CHUNK_PATH_PATTERN, 3).try_cast("bigint"), F.lit(1)
    )


def _with_leading_line(archive_df: DataFrame) -> DataFrame:
    header = F.col("header")
    # Readers strip a BOM at the start of a file, so preserving one from a later line takes two.
    needs_extra_bom = header.startswith(BYTE_ORDER_MARK) & (
        F.col("header_line_no") != 1
    )
    header_copy = F.concat_ws("", F.when(needs_extra_bom, BYTE_ORDER_MARK), header)
    leading_line = F.when(
        F.col("line_no") > F.col("header_line_no"), header_copy
    ).otherwise("")
    return lookup_join(
        archive_df, extract_headers(archive_df), ["file_name"], "left"
    ).withColumn("lead", leading_line)


def _decode_uri(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
