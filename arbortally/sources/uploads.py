"""Parsing of small CSV files stored in a binary `content` column, one row per file.

Upload tables and Spark's `binaryFile` source both use this layout. The files are spreadsheet
exports: their encoding is undeclared, their columns vary, and quoted fields may span lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.csv_text import split_fields, split_records
from arbortally.functions.encoding import (
    decode_text,
    detect_encoding,
    has_byte_order_mark,
)
from arbortally.functions.keys import null_if_empty
from arbortally.operators.projection import with_column_once
from arbortally.sources.csv_records import field_by_name


def decode_uploads(uploads_df: DataFrame) -> DataFrame:
    """Replace `content` with `encoding`, `had_bom` and `csv_text` (decoded, LF line endings)."""
    content = F.col("content")
    decoded_cols = {
        "encoding": detect_encoding(content),
        "had_bom": has_byte_order_mark(content),
        "csv_text": decode_text(content),
    }
    return uploads_df.withColumns(decoded_cols).drop("content")


def upload_records(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode `content` into one row per record, with 1-based `record_no` and string `columns`.

    Each file's first record is its header. Records with too few or too many fields are kept, and
    empty or missing fields are null. No shuffle is required.
    """
    passthrough_cols = [name for name in uploads_df.columns if name != "content"]
    files_df = with_column_once(
        uploads_df, "records", split_records(decode_text(F.col("content")))
    )
    with_header_df = with_column_once(
        files_df, "header_names", split_fields(F.get("records", 0))
    )
    lines_df = with_header_df.select(
        *passthrough_cols,
        "header_names",
        F.posexplode("records").alias("record_no", "line"),
    )
    records_df = lines_df.filter(F.col("record_no") > 0)
    return with_column_once(records_df, "fields", split_fields(F.col("line"))).select(
        *passthrough_cols,
        F.col("record_no").cast("bigint"),
        *[null_if_empty(field_by_name(name)).alias(name) for name in columns],
    )
