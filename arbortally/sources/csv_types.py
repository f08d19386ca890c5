"""CSV schema inference that scans every record instead of a sample."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.csv_text import MAX_COLUMNS
from arbortally.functions.encoding import UTF_8
from arbortally.functions.value_types import (
    compatible_type_mask,
    narrowest_type,
    try_parse_as,
)
from arbortally.sources.csv_lines import read_lines_with_headers
from arbortally.sources.csv_records import Reading, field_at, field_by_name, records

_log = logging.getLogger(__name__)


def infer_types(
    lines_df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer column types from lines with their headers attached, one row per `column_name`.

    `position` is the column's lowest index in any header, and `n_filled` counts its non-empty
    values in well-formed records. `inferred_type` is the first of int, bigint, double, date and
    string that fits all those values. `final_type` is that type unless set in `overrides`.
    """
    name = F.col("column_name")
    # Keep header lines, with null values, so that files with no records still list their columns.
    values_df = (
        lines_df.withColumn("fields", F.when(Reading.CLEAN.keeps(), F.col("fields")))
        .select("*", F.posexplode("header_names").alias("position", "column_name"))
        .filter(F.array_position("header_names", name) == F.col("position") + 1)
        .withColumn("value", field_at(F.col("position")))
    )
    override_exprs = [
        F.when(name == column, dtype) for column, dtype in (overrides or {}).items()
    ]
    return (
        values_df.groupBy("column_name")
        .agg(
            F.min("position").alias("position"),
            F.count("value").alias("n_filled"),
            narrowest_type(F.bit_and(compatible_type_mask(F.col("value")))).alias(
                "inferred_type"
            ),
        )
        .withColumn("final_type", F.coalesce(*override_exprs, F.col("inferred_type")))
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] | None = None,
    expected: Mapping[str, str] | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read well-formed CSV records, casting each column to its inferred or overridden type.

    Pass `expected` to enforce a fixed schema. The result then has exactly those columns, and
    columns with schema drift are cast to the expected type, though `overrides` takes precedence.
    A warning is logged for every column whose inferred type is overridden. Overrides apply to the
    raw text; a value that fails to parse becomes null, and its record is kept.
    """
    lines_df = read_lines_with_headers(spark, path, encoding)
    columns = (
        infer_types(lines_df).orderBy("position", "column_name").take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the headers under {path} name more than {MAX_COLUMNS} columns"
        )
    inferred = {column["column_name"]: column["inferred_type"] for column in columns}
    drifted = {
        name: dtype
        for name, dtype in (expected or {}).items()
        if inferred.get(name) != dtype
    }
    resolved = {**inferred, **drifted, **(overrides or {})}
    schema = {
        name: resolved[name] for name in (inferred if expected is None else expected)
    }
    for name in {**inferred, **schema}:
        inferred_type = inferred.get(name, "absent")
        final_type = schema.get(name, "absent")
        if inferred_type != final_type:
            _log.warning(
                "column %r is %s in %s, overridden to %s",
                name,
                inferred_type,
                path,
                final_type,
            )
    # Use positional aliases until the end, since header names may differ only by case.
    fields = [field_by_name(name).alias(f"c{i}") for i, name in enumerate(schema)]
    values = [
        try_parse_as(F.col(f"c{i}"), dtype) for i, dtype in enumerate(schema.values())
    ]
    return (
        records(lines_df, Reading.CLEAN).select(*fields).select(*values).toDF(*schema)
    )
