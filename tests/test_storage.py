"""Test versioned table storage and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arbortally import scratch, settings
from arbortally.sinks.tables import MergingTable, PartitionedTable, SnapshotTable
from arbortally.sinks.versions import VersionStore
from tests.support import session_settings, collect_tuples

SCHEMA = "year int, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_interrupted_write_is_not_visible_and_can_be_retried(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.read()) == []
    table.replace(rows((1, 1)), "a-b/c é")
    with pytest.raises(InterruptedError), VersionStore(spark, str(tmp_path)).add(
        "next"
    ) as version:
        rows((9, 9)).write.parquet(version.path)
        raise InterruptedError
    assert collect_tuples(table.read()) == [(1, 1)]

    table.replace(table.read().withColumn("n", F.col("n") + 1), "next")
    table.replace(rows((8, 8)), "a-b/c é")
    assert collect_tuples(table.read()) == [(1, 2)]
    first_version = VersionStore(spark, str(tmp_path)).finished()[0]
    assert table.superseded() == [first_version.path, version.path]


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((1, 1)))
    with pytest.raises(RuntimeError, match="another job"), VersionStore(
        spark, str(tmp_path)
    ).add():
        SnapshotTable(spark, str(tmp_path), SCHEMA).replace(rows((2, 2)))
    assert collect_tuples(table.read()) == [(2, 2)]


def test_replace_partitions_overwrites_only_affected_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["year"])
    table.replace_partitions(rows((1, 10), (2, 20), (2, 21), (3, 30)))
    table.replace_partitions(rows((2, 22)), also_if_empty=[3])
    assert sorted(collect_tuples(table.read())) == [(1, 10), (2, 22)]
    assert table.superseded() == []
    table.replace_partitions(rows((1, 11)))
    assert sorted(collect_tuples(table.read())) == [(1, 11), (2, 22)]
    assert len(table.superseded()) == 1


def test_merge_is_correct_and_idempotent_across_compaction(spark, tmp_path, rows):
    table = MergingTable(
        spark, str(tmp_path), SCHEMA, ["year"], [F.sum("n").alias("n")]
    )
    n_updates = MergingTable.VERSIONS_PER_FOLD + 2
    update_df = rows((1, 1), (None, 2)).coalesce(1).checkpoint()
    for label in [*range(n_updates), 0, 5]:
        table.merge(update_df, str(label))
    assert set(collect_tuples(table.read())) == {(1, n_updates), (None, 2 * n_updates)}
    assert table.read_unfolded().count() == 4


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    def get_folder(materialized):
        return Path(materialized.frame.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_folder(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_dir = get_folder(scratch.materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_broadcast_eligibility_uses_uncompressed_size(spark):
    materialized = scratch.materialize(
        spark.range(100).select(F.array(F.repeat(F.lit("a"), 1000)))
    )
    assert materialized.n_rows == 100
    assert materialized.fits_broadcast
    with session_settings(spark, {settings.BROADCAST_BYTES: 100_000}):
        assert not materialized.fits_broadcast
        assert materialized.shrink(lambda df: df.distinct()).fits_broadcast


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_small_intermediate_results_are_written_to_fewer_files(spark):
    df = spark.range(100, numPartitions=5)
    with scratch.steps_of_about(100):
        materialized = scratch.materialize(df)
    assert (materialized.n_rows, len(materialized.frame.inputFiles())) == (100, 1)
    assert len(scratch.materialize(df).frame.inputFiles()) == 5
