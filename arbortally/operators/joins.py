"""Skew-resistant joins against a lookup table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from arbortally import settings
from arbortally.functions.keys import named
from arbortally.scratch import Measured, materialize

# Keeps the broadcast list of salted keys under 2 MB. Keys beyond this limit are joined unsalted;
# each of them accounts for less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame, lookup: DataFrame | Measured, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to `lookup`, which has few rows per key.

    The lookup table is materialized to measure its size. If small enough, it is broadcast to avoid
    shuffling `df`. Otherwise both sides are shuffled and each hot key is salted in proportion to
    its row count. Detecting hot keys takes an extra scan of the join key columns of `df`.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if not isinstance(lookup, Measured):
        lookup = materialize(lookup)
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.frame), list(on), how)
    return _salted_join(df, lookup.frame, on, how)


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null group key get nulls.

    A window would give the same result, but would shuffle each entire group into a single task.
    """
    return lookup_join(df, df.groupBy(*group_cols).agg(*agg_exprs), group_cols, "left")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # Equal values of different numeric types hash differently, so cast both to the wider type.
    key_schema = df.select(*on).union(lookup_df.select(*on)).schema
    key_hash = F.xxhash64(*[named(key.name).cast(key.dataType) for key in key_schema])
    n_salts = F.ceil(F.count("*") / settings.rows_per_task(df.sparkSession))
    hot_keys_df = materialize(
        df.groupBy(key_hash.alias("_hot_key"))
        .agg(n_salts.alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .limit(_MAX_SALTED_KEYS)
    ).frame
    n_buckets = F.coalesce(F.col("_n_salts"), F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    # Hashing row values spreads a key confined to one partition; the partition ID spreads exact
    # duplicates. Unlike a random salt, this is deterministic across task retries.
    hash_cols = [
        named(field.name)
        for field in df.schema
        if _is_deterministic_type(field.dataType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), n_buckets)
    salted_df = add_salt(df, F.when(n_buckets > 1, salt).otherwise(0))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    # Force a sort-merge join: the planner sees only the compressed size and might still broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _is_deterministic_type(dtype: DataType) -> bool:
    """Check whether a type is stable across task retries; collections and float sums may not be."""
    if isinstance(dtype, StructType):
        return all(_is_deterministic_type(field.dataType) for field in dtype)
    stable_types = (
        IntegralType,
        StringType,
        BinaryType,
        BooleanType,
        DateType,
        TimestampType,
    )
    return isinstance(dtype, stable_types)
