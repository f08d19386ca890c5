import pytest
from pyspark.sql import functions as F

from arbortally.operators.joins import lookup_join, with_group_totals
from tests.support import collect_multiset, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows are identical and a sixth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 != 0, F.col("id") % 100)
    return spark.range(3000, numPartitions=30).select(key.alias("key"))


@pytest.fixture
def table(spark):
    rows = [(key, f"v{key}") for key in range(60)] + [(7, "second"), (None, "null")]
    return spark.createDataFrame(rows, "key bigint, value string")


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, table, how):
    assert collect_multiset(
        lookup_join(skewed, table, ["key"], how)
    ) == collect_multiset(skewed.join(table, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_distributed_across_partitions(skewed, table):
    joined_df = lookup_join(skewed, table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        n
        for _, n in collect_tuples(joined_df.filter("key = 0").groupBy("task").count())
    ]
    assert sum(partition_sizes) == 1500
    assert max(partition_sizes) <= 500


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_in_single_input_partition_is_redistributed(spark, table):
    unhashable_col = F.struct(F.array(F.create_map("id", "id"))).alias("notes")
    df = spark.range(1500, numPartitions=1).select(
        "id", F.lit(0).alias("key"), unhashable_col
    )
    joined_df = lookup_join(df, table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [n for _, n in collect_tuples(joined_df.groupBy("task").count())]
    assert sum(partition_sizes) == 1500
    assert max(partition_sizes) <= 500


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_rows_are_preserved_when_join_key_types_differ(skewed, table):
    int_key_df = skewed.select(F.col("key").cast("int"))
    assert collect_multiset(
        lookup_join(int_key_df, table, ["key"])
    ) == collect_multiset(int_key_df.join(table, "key"))


def test_rejects_join_types_incompatible_with_salting(skewed, table):
    with pytest.raises(ValueError, match="how"):
        lookup_join(skewed, table, ["key"], "full")


@pytest.mark.usefixtures("any_size")
def test_group_totals_are_joined_to_every_row(skewed):
    totals = collect_multiset(
        with_group_totals(skewed, ["key"], F.count("*").alias("n"))
    )
    assert totals.pop((None, None)) == 500
    assert all(n == n_rows for (_, n), n_rows in totals.items())
    assert totals.total() == 2500
