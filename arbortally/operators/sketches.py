"""Fixed-size sketches, built per task and then merged."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.operators.counts import has_key
from arbortally.operators.ordering import top_k

_PARTITIONS_PER_MERGE = 1000


class Sketch(NamedTuple):
    """A pair of aggregates: one builds a sketch from rows, the other merges partial sketches."""

    build: Column
    merge: Callable[[Column], Column]


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Return one row per group with one column per sketch. Empty input yields no rows.

    Sketches are merged in two stages. A single aggregation would send a group's sketches from all
    input partitions to one task, which can mean hundreds of gigabytes for a large table.
    """
    build_exprs = [sketch.build.alias(name) for name, sketch in sketches.items()]
    merge_exprs = [
        sketch.merge(named(name)).alias(name) for name, sketch in sketches.items()
    ]
    return (
        df.withColumn("_batch", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE))
        .groupBy(*group_cols, "_batch")
        .agg(*build_exprs)
        # Group by a constant: a global aggregate of empty input would return unreadable sketches.
        .groupBy(*group_cols, F.lit(True))
        .agg(*merge_exprs)
        .select(*group_cols, *sketches)
    )


def find_frequent_keys(
    df: DataFrame, key: str, min_share: float, estimate_col: str
) -> DataFrame:
    """Return the heavy hitters with their estimated counts and rank (`place`).

    Every key with at least `min_share` of the keyed rows is returned, and none with under half that
    share. A sketch with m counters has an error of at most 3.5 / m of the rows (Anderson et al.,
    "A high-performance algorithm for identifying frequent items in data streams", 2017). m is set
    to bound the error at `min_share` / 8, and the reporting threshold is 0.75 * `min_share`.
    """
    n_counters = F.lit(math.ceil(3.5 * 8 / min_share))
    max_keys = math.ceil(2 / min_share)
    sketches = {
        "counters": Sketch(
            F.call_function("approx_top_k_accumulate", named(key), n_counters),
            lambda sketch: F.call_function("approx_top_k_combine", sketch, n_counters),
        ),
        "n_rows": Sketch(F.count("*"), F.sum),
    }
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("counters"), F.lit(max_keys)
    )
    frequent_keys_df = (
        build_sketches(df.filter(has_key(df, key)), [], sketches)
        .select("n_rows", F.inline(estimates))
        .filter(F.col("count") >= 0.75 * min_share * F.col("n_rows"))
        .select(F.col("item").alias(key), F.col("count").alias(estimate_col))
    )
    return top_k(frequent_keys_df, [-named(estimate_col), key], max_keys)
