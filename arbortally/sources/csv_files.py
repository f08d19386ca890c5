"""Read CSV files into DataFrames of string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from arbortally.functions.csv_text import (
    has_field_count,
    is_blank,
    extract_field,
    split_fields,
    unquote,
)
from arbortally.functions.encoding import UTF_8
from arbortally.functions.keys import null_if_empty
from arbortally.operators.projection import with_column_once
from arbortally.sources.csv_lines import (
    column_names,
    read_lines_with_headers,
    read_unparsed_lines,
    scan_lines,
    find_shared_header_metadata,
)
from arbortally.sources.csv_records import Reading, field_at, field_by_name, records


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    mode: Reading = Reading.LENIENT,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read `file_name` and the given columns, resolving names against each file's own header.

    A field is null if it is empty, missing from a short record or absent from the header. Column
    pruning does not affect which records are returned. If `columns` is omitted, an extra scan
    finds the union of the columns in all files.
    """
    lines_df = read_lines_with_headers(spark, path, encoding)
    names = column_names(lines_df) if columns is None else columns
    field_exprs = [field_by_name(name).alias(name) for name in names]
    return records(lines_df, mode).select("file_name", *field_exprs)


def read_csv_by_position(
    spark: SparkSession, path: str, n_fields: int, encoding: str = UTF_8
) -> DataFrame:
    """Read `file_name` and the first `n_fields` fields as `c0`, `c1`, ..., skipping all headers."""
    records_df = records(
        read_lines_with_headers(spark, path, encoding), Reading.POSITIONAL
    )
    return records_df.select(
        "file_name", *[field_at(i).alias(f"c{i}") for i in range(n_fields)]
    )


def read_csv_column(
    spark: SparkSession,
    path: str,
    column: str | int,
    mode: Reading = Reading.LENIENT,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read a single column as `value`, selected by header name or zero-based position.

    Returns the same records and values as `read_csv` without parsing the other fields.
    """
    line = F.col("line")
    header_names = F.col("header_names")
    position = (
        F.array_position(header_names, column) - 1
        if isinstance(column, str)
        else F.lit(column)
    )
    is_record = mode.keeps(
        fits_header=has_field_count(line, F.array_size(header_names))
    )
    return _extract_values_at(
        read_unparsed_lines(spark, path, encoding).filter(is_record), position
    )


def tally_csv_column(
    spark: SparkSession,
    path: str,
    column: str,
    mode: Reading = Reading.LENIENT,
    encoding: str = UTF_8,
) -> DataFrame:
    """Return (`value`, `weight`) rows whose weights sum to each value's count in `read_csv_column`.

    If all headers have the same field count and `column` position, this takes one scan and no join:
    headers are counted as records, then offset by a single row with a negative weight.
    Mixed layouts and parse modes that drop repeated headers fall back to two scans.
    """
    line = F.col("line")
    lines_df = scan_lines(spark, path, encoding)
    header_names = split_fields(line)
    n_files = len(lines_df.inputFiles())
    metadata_expr = F.struct(
        F.array_size(header_names), F.array_position(header_names, column) - 1
    )
    layout = None
    if mode.keeps_header_copies:
        layout = find_shared_header_metadata(
            spark, path, n_files, metadata_expr, encoding
        )
    if layout is None:
        values_df = read_csv_column(spark, path, column, mode, encoding)
        return values_df.withColumn("weight", F.lit(1))

    n_fields, position = layout
    records_df = lines_df.filter(~is_blank(line))
    if mode is Reading.STRICT:
        records_df = records_df.filter(has_field_count(line, F.lit(n_fields)))
    header_value = null_if_empty(F.lit(column if position >= 0 else ""))
    header_adjustment_df = spark.range(0, 1, 1, 1).select(header_value, F.lit(-n_files))
    return (
        _extract_values_at(records_df, F.lit(position))
        .withColumn("weight", F.lit(1))
        .union(header_adjustment_df)
    )


def read_uniform_csv(
    spark: SparkSession,
    path: str,
    drop_malformed: bool = False,
    infer_types: bool = False,
    types: Mapping[str, str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read files with identical headers using Spark's built-in CSV reader.

    This avoids the header detection scan in `read_csv` and accepts any Spark CSV `options`, such
    as `encoding` or `multiLine`. A mismatched header fails the job instead of being misread.
    `types` maps column names to SQL types and applies at parse time, before any text is lost.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        mode="DROPMALFORMED" if drop_malformed else "PERMISSIVE",
        # With pruning, whether a record is malformed would depend on the columns a query uses.
        columnPruning=False,
    ).options(**options)
    df = reader.csv(path, inferSchema=infer_types)
    if not types:
        return df
    fields = [
        (
            StructField(field.name, DataType.fromDDL(types[field.name]))
            if field.name in types
            else field
        )
        for field in df.schema.fields
    ]
    return reader.schema(StructType(fields)).csv(path)


def _extract_values_at(lines_df: DataFrame, position: Column) -> DataFrame:
    extracted_df = with_column_once(
        lines_df, "field", extract_field(F.col("line"), position)
    )
    return extracted_df.select(null_if_empty(unquote(F.col("field"))).alias("value"))
