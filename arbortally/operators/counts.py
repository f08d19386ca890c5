"""Row and key counts. Key columns are specified by name or by 0-based position.

All counts use partial aggregation before the shuffle, so a hot key costs one row per task.
Each row counts once, or by its value in the `weight` column if one is given.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arbortally.functions.keys import is_present, named, total
from arbortally.operators.ordering import top_k

Key = str | int


def resolve_key_name(df: DataFrame, key: Key) -> str:
    return df.columns[key] if isinstance(key, int) else key


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def has_key(df: DataFrame, key: Key) -> Column:
    """Return a predicate that checks the key is non-null and, for string columns, non-empty."""
    name = resolve_key_name(df, key)
    return is_present(name) if is_string_column(df, name) else named(name).isNotNull()


def row_count(
    df: DataFrame, count_col: str = "n_rows", weight: str | None = None
) -> DataFrame:
    """Count rows, including duplicates, and return a single-row DataFrame."""
    return df.agg(_n_rows(weight).alias(count_col))


def present_count(
    df: DataFrame, key: Key, count_col: str = "n_rows", weight: str | None = None
) -> DataFrame:
    """Count rows with a non-missing key and return a single-row DataFrame."""
    return row_count(df.filter(has_key(df, key)), count_col, weight)


def distinct_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return the distinct non-missing keys."""
    return (
        df.filter(has_key(df, key)).select(named(resolve_key_name(df, key))).distinct()
    )


def key_counts(
    df: DataFrame,
    key: Key,
    count_col: str = "n_rows",
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows per key within each group of `group_cols`."""
    keyed = df.filter(has_key(df, key))
    counts = keyed.groupBy(*group_cols, named(resolve_key_name(df, key))).agg(
        _n_rows(weight).alias(count_col)
    )
    return counts if weight is None else counts.filter(named(count_col) != 0)


def top_keys(
    df: DataFrame,
    key: Key,
    k: int = 10,
    count_col: str = "n_rows",
    weight: str | None = None,
) -> DataFrame:
    """Return the `k` most frequent keys and their rank (`place`), breaking ties by ascending key."""
    counts = key_counts(df, key, count_col, weight=weight)
    return top_k(counts, [-named(count_col), resolve_key_name(df, key)], k)


def subtotals(df: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by each prefix of `keys`; `level` is the prefix length and other keys are null.

    Unlike `rollup`, this returns the grand total (level 0) even for empty input.
    """
    prefixes = [keys[:length] for length in range(1, len(keys) + 1)]
    level = (len(keys) - F.bit_count(F.grouping_id())).alias("level")
    grouped = df.groupingSets(prefixes, *keys).agg(level, *measures)
    grand_total = df.agg(F.lit(0).alias("level"), *measures)
    all_levels = grouped.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("level", *keys, *grand_total.columns[1:])


def _n_rows(weight: str | None) -> Column:
    return F.count("*") if weight is None else total(weight)
