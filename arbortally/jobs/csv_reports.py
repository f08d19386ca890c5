"""Generate the six standard reports from a campaign's raw CSV files.

`path` is a file, glob pattern or directory. The two count reports return a single row with
`n_trees`. The four list reports are written as sorted text to the new directory `output`, and are
also returned with line numbers.

Each job takes a `reader`, which defines how records are parsed and which field holds the park. The
default resolves the park column from each file's own header and drops malformed records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.functions.encoding import UTF_8
from arbortally.functions.keys import null_if_empty
from arbortally.functions.report_lines import render_line
from arbortally.layouts import PARK_HEADER, PARK_POSITION
from arbortally.operators.counts import key_counts, present_count, row_count, top_keys
from arbortally.operators.overlap import common_keys
from arbortally.plans.deliveries import union_campaigns
from arbortally.plans.parks import TOP_K
from arbortally.plans.report_set import REPORTS, build_numbered_report_lines
from arbortally.scratch import checkpoint, materialize, new_scratch_path, scratch_scope
from arbortally.sinks.reports import ReportFolders, write_numbered_report
from arbortally.sources.csv_files import (
    read_csv_column,
    read_uniform_csv,
    tally_csv_column,
)
from arbortally.sources.csv_records import Reading
from arbortally.sources.reports import MAX_TEXT_BYTES, read_report_text

Reader = Callable[[SparkSession, str], DataFrame]
"""Reads a path into rows of `nom_parc` and `weight`, where the weights sum to the tree count."""


def make_header_reader(
    parse_mode: Reading = Reading.STRICT, encoding: str = UTF_8
) -> Reader:
    """Create a reader that resolves the `Nom_parc` column from each file's own header."""

    def read(spark: SparkSession, path: str) -> DataFrame:
        trees_df = tally_csv_column(spark, path, PARK_HEADER, parse_mode, encoding)
        return trees_df.toDF("nom_parc", "weight")

    return read


def make_positional_reader(
    position: int = PARK_POSITION, encoding: str = UTF_8
) -> Reader:
    """Create a reader that takes the park name from the field at `position`.

    Ragged records are kept and repeated headers are dropped.
    """

    def read(spark: SparkSession, path: str) -> DataFrame:
        trees_df = read_csv_column(spark, path, position, Reading.POSITIONAL, encoding)
        return _select_parks_with_unit_weight(trees_df, "value")

    return read


def make_shared_header_reader(
    drop_malformed: bool = True, **options: str | bool
) -> Reader:
    """Create a reader like `make_header_reader`, backed by Spark's CSV source.

    All files must have the same header.
    """

    def read(spark: SparkSession, path: str) -> DataFrame:
        return _select_parks_with_unit_weight(
            read_uniform_csv(spark, path, drop_malformed, **options), PARK_HEADER
        )

    return read


STRICT = make_header_reader()


def tree_count(spark: SparkSession, path: str, reader: Reader = STRICT) -> DataFrame:
    """Count the treated trees."""
    return row_count(reader(spark, path), "n_trees", "weight")


def park_tree_count(
    spark: SparkSession, path: str, reader: Reader = STRICT
) -> DataFrame:
    """Count the treated trees located in a park."""
    return present_count(reader(spark, path), "nom_parc", "n_trees", "weight")


def distinct_parks(
    spark: SparkSession, path: str, output: str, reader: Reader = STRICT
) -> DataFrame:
    """List the distinct parks with treated trees, sorted by name."""
    return _write_names(
        _count_trees_per_park(reader(spark, path)).select("nom_parc"), output
    )


def trees_per_park(
    spark: SparkSession, path: str, output: str, reader: Reader = STRICT
) -> DataFrame:
    """Count the treated trees per park, sorted by park name."""
    counts_df = _count_trees_per_park(reader(spark, path))
    report_df = write_numbered_report(
        counts_df, ["nom_parc"], ["nom_parc", "n_trees"], output
    )
    return report_df.select("line_no", "nom_parc", "n_trees", "line")


def top_parks(
    spark: SparkSession, path: str, output: str, reader: Reader = STRICT, k: int = TOP_K
) -> DataFrame:
    """List the top `k` parks by treated tree count, breaking ties by name."""
    report_df = checkpoint(
        top_keys(reader(spark, path), "nom_parc", k, "n_trees", "weight").select(
            F.col("place").cast("bigint").alias("line_no"),
            "nom_parc",
            "n_trees",
            render_line("nom_parc", "n_trees").alias("line"),
        )
    )
    report_df.select("line").write.text(output)
    return report_df


def common_parks(
    spark: SparkSession,
    path: str,
    other_path: str,
    output: str,
    reader: Reader = STRICT,
) -> DataFrame:
    """List the parks treated in both campaigns, sorted by name. The CSV layouts may differ."""
    campaign_dfs = [
        _count_trees_per_park(reader(spark, input_path))
        for input_path in (path, other_path)
    ]
    return _write_names(common_keys(*campaign_dfs, "nom_parc"), output)


COUNT_REPORTS = {job.__name__: job for job in (tree_count, park_tree_count)}
LIST_REPORTS = {
    job.__name__: job
    for job in (distinct_parks, trees_per_park, top_parks, common_parks)
}


def collect_report(
    spark: SparkSession,
    report_name: str,
    *paths: str,
    reader: Reader = STRICT,
    max_bytes: int = MAX_TEXT_BYTES,
) -> int | str:
    """Collect a report to the driver as a count or as text, cleaning up any temporary output.

    A list report larger than `max_bytes` raises an error instead of being truncated; write such
    reports to a directory.
    """
    with scratch_scope():
        if report_name in COUNT_REPORTS:
            return COUNT_REPORTS[report_name](spark, *paths, reader=reader).first()[
                "n_trees"
            ]
        scratch_dir = new_scratch_path(spark, "report")
        LIST_REPORTS[report_name](spark, *paths, output=scratch_dir, reader=reader)
        return read_report_text(spark, scratch_dir, max_bytes)


def write_all_reports(
    spark: SparkSession,
    path: str,
    previous_path: str,
    output: str,
    reader: Reader = STRICT,
) -> DataFrame:
    """Write all six reports to `<output>/report=<name>`, parsing each campaign's files once.

    Returns rows of `report`, `line_no` and `line`. Only `common_parks` uses `previous_path`.
    """
    current_id, previous_id = 1, 0
    trees_df = union_campaigns(
        {current_id: reader(spark, path), previous_id: reader(spark, previous_path)}
    )
    grouped = trees_df.groupBy("campaign", null_if_empty("nom_parc").alias("nom_parc"))
    counts_df = materialize(
        grouped.agg(F.sum("weight").alias("n_trees")).filter("n_trees > 0")
    ).frame
    lines_df = build_numbered_report_lines(counts_df, [current_id]).drop("campaign")
    ReportFolders(spark, output, ["report"]).write(
        lines_df, ["line_no"], [(r,) for r in REPORTS]
    )
    return lines_df


def _select_parks_with_unit_weight(records_df: DataFrame, park_col: str) -> DataFrame:
    return records_df.select(
        F.col(park_col).alias("nom_parc"), F.lit(1).alias("weight")
    )


def _count_trees_per_park(trees_df: DataFrame) -> DataFrame:
    return key_counts(trees_df, "nom_parc", "n_trees", weight="weight")


def _write_names(names_df: DataFrame, output: str) -> DataFrame:
    report_df = write_numbered_report(names_df, ["nom_parc"], ["nom_parc"], output)
    return report_df.select("line_no", "nom_parc")
