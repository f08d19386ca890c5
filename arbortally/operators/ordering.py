"""Row numbering and top-k without moving an entire table or group into a single task.

`order` is a list of columns or expressions, all sorted ascending with nulls first; negate a count
to sort descending. Strings sort by code point. The sort keys should leave no ties.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbortally.functions.keys import ColumnOrName, as_column, named, total
from arbortally.operators.joins import with_group_totals
from arbortally.scratch import checkpoint

Order = Sequence[ColumnOrName]

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
# Part files have five-digit numbers, so filenames would sort incorrectly beyond this limit.
MAX_RANGES = 100_000


def range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Sort globally, capping the partition count so that part filenames sort in the same order."""
    sort_keys = [as_column(key) for key in order]
    exceeds_limit = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES
    )
    partitioned_df = df.repartitionByRange(
        *([MAX_RANGES] if exceeds_limit else []), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys)


def with_row_number(
    df: DataFrame,
    order: Order,
    name: str,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number and optional running sums of integer columns.

    `running_sums` maps output column names to input column names.

    Rows are range-partitioned and sorted. Each partition is numbered independently and offset by
    the totals of the preceding partitions, so the driver collects only one summary row per
    partition. Without running sums, the result also stays sorted within and across partitions.
    """
    running_sums = running_sums or {}
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    partitioned_df = checkpoint(
        range_partition_and_sort(df, order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_index", F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        )
    )
    sums = [
        total(input_col).alias(output_col)
        for output_col, input_col in running_sums.items()
    ]
    summaries = (
        partitioned_df.groupBy("_range").agg(F.count("*").alias(name), *sums).collect()
    )

    def get_partition_offset(output_col: str) -> Column:
        partition_totals = {
            summary["_range"]: summary[output_col] for summary in summaries
        }
        return range_offset(partition_totals, "_range")

    window = Window.partitionBy("_range").orderBy("_index")
    new_cols = {name: get_partition_offset(name) + F.col("_index") + 1}
    for output_col, input_col in running_sums.items():
        new_cols[output_col] = get_partition_offset(output_col) + F.coalesce(
            F.sum(input_col).over(window), F.lit(0)
        )
    return partitioned_df.withColumns(new_cols).drop("_range", "_index")


def with_row_number_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, supporting arbitrarily large groups."""
    # A struct join key is never null, so groups with null values still match their aggregates.
    numbered_df = with_row_number(df, [*group_cols, *order], name).withColumn(
        "_group", F.struct(*group_cols)
    )
    return (
        with_group_totals(numbered_df, ["_group"], F.min(name).alias("_first"))
        .withColumn(name, F.col(name) - F.col("_first") + 1)
        .drop("_group", "_first")
    )


def top_k(df: DataFrame, order: Order, k: int, name: str = "place") -> DataFrame:
    """Return the first `k` rows in order, ranked from 1. Each task emits only its local top `k`."""
    sort_keys = [as_column(key) for key in order]
    row = F.struct(*map(named, df.columns)).alias("row")
    sorted_rows = F.sort_array(F.collect_list(F.struct(F.struct(*sort_keys), row)))
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(sorted_rows.alias("best"))
        .select(F.posexplode("best").alias("index", "entry"))
        .select("entry.row.*", (F.col("index") + 1).alias(name))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark's window group limit keeps only `k` rows per group in each task before the shuffle, which
    avoids skew. It applies only to small `k`; larger values use range-partitioned row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        window = Window.partitionBy(*group_cols).orderBy(*map(as_column, order))
        ranked_df = df.withColumn(name, F.row_number().over(window))
    else:
        ranked_df = with_row_number_per_group(df, group_cols, order, name)
    return ranked_df.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def range_offset(partition_totals: Mapping[int, int], partition_id_col: str) -> Column:
    """Return the sum of `partition_totals` over partitions before the one in `partition_id_col`."""
    totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(totals, initial=0))
    return F.get(F.expr(f"array({offsets})"), F.col(partition_id_col))
