"""Parsing and validation of published text reports whose source records no longer exist.

An archive has one row per line: `edition_id`, `campaign`, `report`, `line_no` and `line`. An
edition has up to three reports: `parks` lists names, and `counts` and `top` list names with counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import null_if_empty
from arbortally.functions.report_lines import parse_count_line
from arbortally.operators.ordering import top_k_per_group, with_row_number_per_group
from arbortally.operators.projection import with_column_once
from arbortally.plans.parks import TOP_K, ranking_order, count_park_trees


def read_back(archive_df: DataFrame) -> DataFrame:
    """Parse each line into `nom_parc` and `n_trees`; both are null when `readable` is false."""
    parsed_line = F.when(
        F.col("report").isin("counts", "top"), parse_count_line(F.col("line"))
    )
    name = F.when(F.col("report") == "parks", null_if_empty("line")).otherwise(
        F.col("entry.name")
    )
    new_cols = {
        "nom_parc": name,
        "n_trees": F.col("entry.count"),
        "readable": name.isNotNull(),
    }
    return (
        with_column_once(archive_df, "entry", parsed_line)
        .withColumns(new_cols)
        .drop("entry")
    )


def check_consistency(archive_df: DataFrame) -> DataFrame:
    """Count unparseable `counts` lines and check report consistency for each edition.

    `parks_sorted`: the park list is strictly ascending. `names_agree`: it matches the names in the
    parsed `counts` lines. `top_agrees`: the top list matches the ten largest of those lines.

    Entries are numbered and compared by position instead of being collected into arrays, so a
    single edition can be as large as the whole archive.
    """
    is_counts = F.col("report") == "counts"
    lines_df = read_back(archive_df)
    entries_df = lines_df.filter(
        F.col("report").isin("parks", "top") | (is_counts & F.col("readable"))
    )
    numbered_df = with_row_number_per_group(
        entries_df, ["edition_id", "report"], ["line_no"], "position"
    )
    counts_df = lines_df.filter(is_counts & F.col("readable"))
    top_counts_df = top_k_per_group(
        counts_df, ["edition_id"], [*ranking_order(), "line_no"], TOP_K
    )

    position = F.col("position")
    park_cells = F.array(
        _cell_struct("park", position, "line"),
        _cell_struct("previous_park", position + 1, "line"),
    )
    line_cells = (
        F.when(F.col("report") == "parks", park_cells)
        .when(is_counts, F.array(_cell_struct("counted_name", position, "nom_parc")))
        .otherwise(F.array(_cell_struct("top_line", position, "line")))
    )
    top_count_cells = F.array(_cell_struct("largest_line", F.col("place"), "line"))
    pivot_cols = ("park", "previous_park", "counted_name", "top_line", "largest_line")
    checks_df = (
        numbered_df.select("edition_id", F.inline(line_cells))
        .union(top_counts_df.select("edition_id", F.inline(top_count_cells)))
        .groupBy("edition_id", "position")
        .agg(
            *[
                F.max(F.when(F.col("cell") == name, F.col("value"))).alias(name)
                for name in pivot_cols
            ]
        )
        .groupBy("edition_id")
        .agg(
            F.bool_and(F.col("park") > F.col("previous_park")).alias("parks_sorted"),
            F.bool_and(F.col("park").eqNullSafe(F.col("counted_name"))).alias(
                "names_agree"
            ),
            F.bool_and(F.col("top_line").eqNullSafe(F.col("largest_line"))).alias(
                "top_agrees"
            ),
        )
    )
    editions_df = lines_df.groupBy("edition_id").agg(
        F.count_if(is_counts & ~F.col("readable")).alias("n_unreadable")
    )
    # Checks with nothing to compare (e.g. empty lists) evaluate to null; treat them as passing.
    return editions_df.join(checks_df, "edition_id", "left").fillna(True)


def build_park_history(archive_df: DataFrame, treatments_df: DataFrame) -> DataFrame:
    """Return `n_trees` per park and campaign, backfilled from archived reports.

    `source` is `records` or `archive`. Editions for the same year come from different offices, so
    their counts are summed. Names are deduplicated within an edition, keeping the first line.
    """
    published_df = (
        read_back(archive_df.filter(F.col("report") == "counts"))
        .filter("readable")
        .groupBy("edition_id", "campaign", "nom_parc")
        .agg(F.min_by("n_trees", "line_no").alias("n_trees"))
        .groupBy("campaign", "nom_parc")
        .agg(F.try_sum("n_trees").alias("n_published"))
    )
    source = F.when(F.isnull("n_trees"), "archive").otherwise("records")
    recorded_df = count_park_trees(treatments_df, "campaign")
    return published_df.join(recorded_df, ["nom_parc", "campaign"], "full").select(
        "nom_parc",
        "campaign",
        F.coalesce("n_trees", "n_published").alias("n_trees"),
        source.alias("source"),
    )


def _cell_struct(name: str, position: Column, value_col: str) -> Column:
    return F.struct(
        F.lit(name).alias("cell"),
        position.alias("position"),
        F.col(value_col).alias("value"),
    )
