"""Projection that prevents repeated evaluation of an expensive expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It
    does not inline through a generator, so a single-element `explode` acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
