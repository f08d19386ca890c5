"""Profiling of multiple key columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, named, total
from arbortally.operators.ordering import top_k_per_group


def column_profile(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return `n_null`, `n_empty`, `n_present` and `n_distinct` for each `column_name`.

    `n_distinct` is exact and excludes null and empty values. `per` lists extra grouping columns.
    """
    value = F.col("key_value")
    return (
        _value_counts(df, columns, per)
        .groupBy(*per, "column_name")
        .agg(
            total("n_rows", value.isNull()).alias("n_null"),
            total("n_rows", value == "").alias("n_empty"),
            total("n_rows", is_present(value)).alias("n_present"),
            F.count_if(is_present(value)).alias("n_distinct"),
        )
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-null, non-empty values of each column.

    The output columns are `column_name`, `place`, `key_value` and `n_rows`. Values are returned as
    strings, but ties are broken using the sort order of the column's original type.
    """
    value = F.col("key_value")
    typed_values = [
        F.when(F.col("column_name") == name, value.try_cast(df.schema[name].dataType))
        for name in columns
    ]
    counts_df = _value_counts(df, columns, ()).filter(is_present(value))
    top_df = top_k_per_group(
        counts_df, ["column_name"], [-F.col("n_rows"), *typed_values], k
    )
    return top_df.select("column_name", "place", "key_value", "n_rows")


def _value_counts(
    df: DataFrame, columns: Sequence[str], per: Sequence[str]
) -> DataFrame:
    strings_df = df.select(
        *per, *[named(name).cast("string").alias(name) for name in columns]
    )
    return (
        strings_df.unpivot(
            list(per), [named(name) for name in columns], "column_name", "key_value"
        )
        .groupBy(*per, "column_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
    )
