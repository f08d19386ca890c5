"""Line numbering for text files that are read in parallel.

Spark divides a large file into splits and does not number its lines. A first scan aggregates each
split into one summary row; joining the summaries to a second scan numbers every line without
shuffling the text or reading a whole file in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_COLUMNS = ["split_id", "first_row", "n_lines", "lines_before"]


def locate_lines(text_df: DataFrame) -> DataFrame:
    """Select `line`, `path` and `split_start` from a batch or streaming text file scan."""
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add `split_id` and a `row_id` that is consecutive within each split."""
    return _with_fixed_splits(lines_df).withColumns(
        {
            "split_id": F.xxhash64("path", "split_start"),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def summarize_splits(rows_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per split with its location, `first_row`, `n_lines` and any `extra_aggs`."""
    return rows_df.groupBy("split_id").agg(
        F.first("path").alias("path"),
        # Including `collect_set` makes Spark use object hash aggregation for the string aggregates.
        # Otherwise it would fall back to sort aggregation and sort every scanned line by split.
        F.collect_set("split_start")[0].alias("split_start"),
        F.min("row_id").alias("first_row"),
        F.count("*").alias("n_lines"),
        *extra_aggs,
    )


def lines_before(*document_keys: Column | str) -> Column:
    """For each split summary, count the lines in its document's earlier splits, in path order."""
    preceding_splits = (
        Window.partitionBy(*document_keys)
        .orderBy("path", "split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("n_lines").over(preceding_splits), F.lit(0))


def line_number(row_id: Column) -> Column:
    """Return the 1-based line number for `row_id`, using the `SPLIT_COLUMNS` of its split."""
    return F.col("lines_before") + row_id - F.col("first_row") + 1


def with_line_numbers(joined_df: DataFrame) -> DataFrame:
    """Replace row ids with `line_no` for lines left-joined to their split summaries.

    Fails the job if a line is outside its split's range, since it cannot be read correctly.
    """
    in_split = (F.col("row_id") - F.col("first_row")).between(0, F.col("n_lines") - 1)
    # Including the partition id makes the assertion non-deterministic, which blocks predicate
    # pushdown past it. A pushed-down filter would silently drop the unmatched lines.
    message = F.format_string(
        "partition %d changed between two scans", F.spark_partition_id()
    )
    return (
        joined_df.filter(F.assert_true(in_split, message).isNull())
        .withColumn("line_no", line_number(F.col("row_id")))
        .drop(*SPLIT_COLUMNS, "path", "split_start", "row_id")
    )


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Return the same rows with the file split boundaries pinned across queries.

    Spark would otherwise recompute the splits for each query from the current configuration and
    available cores. The rows stay in the JVM, and nothing is persisted.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)
