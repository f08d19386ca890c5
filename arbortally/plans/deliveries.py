"""Data quality checks to run on delivered files before using their counts.

`deliveries` maps each campaign to its files' lines with headers attached; see `sources.csv_lines`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.csv_text import split_fields
from arbortally.functions.encoding import decode_text
from arbortally.functions.keys import null_if_empty
from arbortally.functions.value_types import try_parse_as
from arbortally.layouts import STRING_TYPE_OVERRIDES, PARK_HEADER, PARK_POSITION
from arbortally.operators.joins import lookup_join
from arbortally.scratch import materialize
from arbortally.sources.csv_records import (
    LINE_KINDS,
    Reading,
    extra_field_count,
    field_at,
    field_by_name,
    line_kind,
    records,
)
from arbortally.sources.csv_types import infer_types


def union_campaigns(dfs_by_campaign: Mapping[int, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, adding each one's mapping key as a `campaign` column."""
    labelled_dfs = [
        df.withColumn("campaign", F.lit(year)) for year, df in dfs_by_campaign.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def audit_files(deliveries: Mapping[int, DataFrame]) -> DataFrame:
    """Count each file's total (`n_lines`), blank, header, too short, too long and valid lines."""
    return (
        union_campaigns(deliveries)
        .withColumn("kind", line_kind())
        .groupBy("campaign", "file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in LINE_KINDS
            ],
        )
    )


def infer_column_types(deliveries: Mapping[int, DataFrame]) -> DataFrame:
    """Return the inferred type and the final load type of each campaign's columns."""
    inferred = {
        year: infer_types(lines, STRING_TYPE_OVERRIDES)
        for year, lines in deliveries.items()
    }
    return union_campaigns(inferred).select(
        "campaign", "column_name", "n_filled", "inferred_type", "final_type"
    )


def compare_parse_modes(lines: DataFrame) -> DataFrame:
    """Return parks whose counts differ between the lenient, strict and positional parse modes.

    Each line is parsed once and counted under both the park name read by header and the park name
    read by position.
    """
    mode_counts = (
        records(lines, Reading.LENIENT)
        .groupBy(
            field_by_name(PARK_HEADER).alias("headed"),
            field_at(PARK_POSITION).alias("placed"),
        )
        .agg(
            F.count("*").alias("n_lenient"),
            F.count_if(Reading.STRICT.keeps()).alias("n_strict"),
            F.count_if(Reading.POSITIONAL.keeps()).alias("n_positional"),
        )
    )
    count_cols = ["n_lenient", "n_strict", "n_positional"]
    unpivot_expr = (
        "stack(2, headed, n_lenient, n_strict, 0L, placed, 0L, 0L, n_positional)"
    )
    return (
        mode_counts.selectExpr(unpivot_expr)
        .toDF("nom_parc", *count_cols)
        .filter(F.col("nom_parc").isNotNull())
        .groupBy("nom_parc")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in count_cols])
        .filter(F.least(*count_cols) != F.greatest(*count_cols))
    )


def repair_unquoted_commas(deliveries: Mapping[int, DataFrame]) -> DataFrame:
    """Return records with extra fields, with their `n_extra` count and repaired park name.

    An unquoted comma splits a name across several fields. Those fields are concatenated, and the
    result is accepted only if it exactly matches the name in a well-formed record of any campaign;
    otherwise `nom_parc` is null.
    """
    has_extra_fields = extra_field_count() > 0
    name_parts = F.slice("fields", PARK_POSITION + 1, extra_field_count() + 1)
    has_park_position = F.array_size("header_names") > PARK_POSITION
    repaired_name = F.when(
        has_park_position, F.array_join(name_parts, ",", null_replacement="")
    )
    origin = F.struct(
        "campaign", "file_name", "line_no", extra_field_count().alias("n_extra")
    )
    # One scan feeds both join sides: valid records have a null origin and deduplicate by name.
    names = materialize(
        records(union_campaigns(deliveries), Reading.POSITIONAL)
        .filter(extra_field_count() >= 0)
        .select(
            F.when(has_extra_fields, origin).alias("origin"),
            F.when(has_extra_fields, repaired_name)
            .otherwise(field_at(PARK_POSITION))
            .alias("name"),
        )
        .distinct()
    )
    known_names = names.shrink(
        lambda df: df.filter("origin IS NULL").select(
            "name", F.lit(True).alias("is_known")
        )
    )
    repairs = lookup_join(
        names.frame.filter("origin IS NOT NULL"), known_names, ["name"], "left"
    )
    return repairs.select(
        "origin.*", F.when(F.col("is_known"), F.col("name")).alias("nom_parc")
    )


def reconcile_deliveries(
    deliveries: Mapping[int, DataFrame], treatments: DataFrame
) -> DataFrame:
    """Reconcile the delivered files with the table per tree to explain report discrepancies.

    `n_in_files` counts a tree's well-formed records and `n_in_table` its table rows. `files_park`
    and `table_park` hold its minimum park name found only on that side. `status` reports the first
    mismatch. Trees without a parsable ID are grouped into one row per campaign. The two sides are
    unioned and aggregated rather than joined, so heavily duplicated IDs cause no join fan-out.
    """
    file_rows = records(union_campaigns(deliveries), Reading.CLEAN).select(
        "campaign",
        try_parse_as(field_by_name("tree_id"), "bigint").alias("tree_id"),
        field_by_name(PARK_HEADER).alias("name"),
        F.lit(True).alias("is_filed"),
    )
    table_rows = treatments.filter(F.col("campaign").isin(*deliveries)).select(
        "campaign", "tree_id", null_if_empty("nom_parc"), F.lit(False)
    )
    from_file = F.col("is_filed")
    n_in_files = F.col("n_in_files")
    n_in_table = F.col("n_in_table")
    status = (
        F.when(F.isnull("tree_id"), "untagged")
        .when(n_in_table == 0, "files_only")
        .when(n_in_files == 0, "table_only")
        .when(F.coalesce("files_park", "table_park").isNotNull(), "park_differs")
        .when(n_in_files != n_in_table, "count_differs")
        .otherwise("agrees")
    )
    return (
        file_rows.union(table_rows)
        .groupBy("campaign", "tree_id", "name")
        .agg(
            F.count_if(from_file).alias("n_in_files"),
            F.count_if(~from_file).alias("n_in_table"),
        )
        .groupBy("campaign", "tree_id")
        .agg(
            F.sum(n_in_files).alias("n_in_files"),
            F.sum(n_in_table).alias("n_in_table"),
            F.min(F.when(n_in_table == 0, F.col("name"))).alias("files_park"),
            F.min(F.when(n_in_files == 0, F.col("name"))).alias("table_park"),
        )
        .withColumn("status", status)
    )


def summarize_upload_layouts(uploads: DataFrame) -> DataFrame:
    """Return each distinct header line in the uploads with the index of its park column.

    `fits_position` indicates whether the park column can be read by position in these files.
    """
    header = F.regexp_extract(decode_text(F.col("content")), r"[^\n]++", 0).alias(
        "header"
    )
    col_names = split_fields(F.col("header"))
    park_ordinal = F.nullif(F.array_position(col_names, PARK_HEADER), F.lit(0))
    return (
        uploads.groupBy(header)
        .agg(F.count("*").alias("n_uploads"))
        .withColumn(
            "n_columns",
            F.when(F.col("header") == "", 0).otherwise(F.array_size(col_names)),
        )
        .withColumn("park_index", park_ordinal.cast("int") - 1)
        .withColumn("fits_position", F.col("park_index").eqNullSafe(PARK_POSITION))
    )
