"""Helpers for adding operator results to document DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import ColumnOrName, as_column
from arbortally.operators.joins import lookup_join
from arbortally.operators.ordering import top_k_per_group


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def text_key(text: ColumnOrName) -> Column:
    """Return a 128-bit digest of the text as a join key, since ids may be null or duplicated."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def pack_rows(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_cols`."""
    return docs.select(
        F.struct("*").alias("row"), *[temp_cols[name].alias(name) for name in temp_cols]
    )


def unpack_rows(packed: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `new_cols`, replacing same-named ones."""
    passthrough_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return packed.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        *[new_cols[name].alias(name) for name in new_cols],
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    packed = pack_rows(docs, result=struct_col)
    fields = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{field: F.col("result")[field] for field in fields})


def sample_per_label(docs: DataFrame, text: str, label: str, n_texts: int) -> DataFrame:
    """Sample up to `n_texts` distinct texts per non-null label, as `label`, `draw` and `text`.

    Texts are selected by their hash (`draw`), so the sample is independent of ids and partitioning.
    """
    hashed_texts = docs.select(
        as_column(label).alias("label"),
        F.xxhash64(text_or_empty(text)).alias("draw"),
        text_or_empty(text).alias("text"),
    ).filter(F.col("label").isNotNull())
    sampled_keys = top_k_per_group(
        hashed_texts.drop("text").distinct(), ["label"], ["draw"], n_texts
    )
    return lookup_join(
        hashed_texts, sampled_keys.drop("place"), ["label", "draw"], "left_semi"
    ).distinct()
