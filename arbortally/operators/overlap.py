"""Intersections and overlap counts for sets of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.operators.counts import Key, distinct_keys, has_key, resolve_key_name
from arbortally.scratch import checkpoint


def common_keys(
    left_df: DataFrame, right_df: DataFrame, key: Key, method: str = "intersect"
) -> DataFrame:
    """Return the distinct keys found in both DataFrames, using `intersect` or an inner `join`.

    Both sides are deduplicated first. Otherwise `intersect` would join the raw rows and shuffle
    every duplicate of a hot key to a single task.
    """
    key_name = resolve_key_name(left_df, key)
    left_keys_df = distinct_keys(left_df, key).toDF("key")
    right_keys_df = distinct_keys(right_df, key).toDF("key")
    if method == "intersect":
        return left_keys_df.intersect(right_keys_df).toDF(key_name)
    if method == "join":
        return left_keys_df.join(right_keys_df, "key").toDF(key_name)
    raise ValueError(f"method must be 'intersect' or 'join', not {method!r}")


def period_pairs(df: DataFrame, period_col: str) -> DataFrame:
    """Return one row for each pair of periods (such as years) with `a` < `b`."""
    periods_df = df.agg(F.sort_array(F.collect_set(period_col)).alias("periods"))
    return _ordered_pairs(periods_df, F.col("periods")).filter("a < b").select("a", "b")


def period_overlap(df: DataFrame, period_col: str, key: str) -> DataFrame:
    """Return distinct key counts `n_a`, `n_b` and `n_common` for each pair of periods `a` < `b`.

    To avoid a self-join on the key, each key is reduced to the set of periods it occurs in. Keys
    are counted per set, and only those few distinct sets are exploded into period pairs.
    """
    present_key = F.when(has_key(df, key), named(key))
    period_sets_df = (
        df.select(period_col, present_key.alias("key"))
        .distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(period_col)).alias("periods"))
        .groupBy("periods")
        .agg(F.count("key").alias("n_keys"))
    )
    pair_counts_df = checkpoint(
        _ordered_pairs(period_sets_df, F.col("periods"))
        .groupBy("a", "b")
        .agg(F.sum("n_keys").alias("n_common"))
    )
    period_counts_df = pair_counts_df.filter("a = b").select("a", "n_common")
    return (
        period_pairs(period_counts_df, "a")
        .join(period_counts_df.toDF("a", "n_a"), "a")
        .join(period_counts_df.toDF("b", "n_b"), "b")
        .join(pair_counts_df, ["a", "b"], "left")
        .select(
            "a", "b", "n_a", "n_b", F.coalesce("n_common", F.lit(0)).alias("n_common")
        )
    )


def _ordered_pairs(df: DataFrame, periods: Column) -> DataFrame:
    exploded_df = df.select("*", F.posexplode(periods).alias("_index", "a"))
    return exploded_df.withColumn(
        "b", F.explode(F.slice(periods, F.col("_index") + 1, F.size(periods)))
    )
