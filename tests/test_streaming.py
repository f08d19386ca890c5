"""Test streaming jobs against the batch SQL, using out-of-order micro-batches and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from arbortally import settings
from arbortally.queries import streams_sql
from arbortally.sources.line_archive import restore_files
from arbortally.sources.tables import read_table, stream_parquet
from arbortally.streaming.corrections import CorrectedCounts
from arbortally.streaming.files import FileCounts, stream_inboxes
from arbortally.streaming.job import STATE_STORE
from arbortally.streaming.treatments import (
    CommonParks,
    DailyCounts,
    DistinctTrees,
    ParkList,
    TopParks,
)
from tests.awkward_data import generate_tables, to_arrow
from tests.support import (
    assert_matches_sql,
    stopped_at_commit,
    collect_tuples,
    write_files,
)


def _run_stream_with_restarts(
    spark, input_dir, table_name, run_job, commits_per_batch=1
):
    """Stream the table as five files, interrupting `run_job` before and after a batch commit."""
    rows = generate_tables()[table_name]
    random.Random(3).shuffle(rows)
    input_dir.mkdir()

    def write_and_stream(*parts):
        for part in parts:
            pq.write_table(
                to_arrow(table_name, rows[part::5]), input_dir / f"{part}.parquet"
            )
        return stream_parquet(spark, str(input_dir), files_per_batch=1)

    with stopped_at_commit(2 * commits_per_batch):
        run_job(write_and_stream(0, 1))
    with stopped_at_commit(1 + commits_per_batch, after=True):
        run_job(write_and_stream(2, 3))
    run_job(write_and_stream(4))
    return run_job(write_and_stream())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (TopParks, streams_sql.STREAM_TOP_PARKS),
        (ParkList, streams_sql.STREAM_NEW_PARKS),
        (DailyCounts, streams_sql.STREAM_DAILY_COUNTS),
        (DistinctTrees, streams_sql.STREAM_DISTINCT_TREES),
    ],
    ids=["top parks", "park list", "daily counts", "distinct trees"],
)
def test_treatment_jobs_match_batch_sql_after_restarts(
    spark, tmp_path, awkward_dir, job, sql
):
    def run_job(stream):
        return job(spark, f"{tmp_path}/job").catch_up(stream)

    assert_matches_sql(
        _run_stream_with_restarts(spark, tmp_path / "inbox", "treatments", run_job),
        sql,
        awkward_dir,
    )


def test_each_common_park_is_emitted_exactly_once(spark, tmp_path, awkward_dir):
    job = CommonParks(spark, f"{tmp_path}/job")

    def run_job(stream):
        campaign_streams = stream.filter("campaign = 2015"), stream.filter(
            "campaign = 2016"
        )
        return job.catch_up(CommonParks.both(*campaign_streams))

    _run_stream_with_restarts(spark, tmp_path / "inbox", "treatments", run_job)
    emitted_df = job.table.read_unfolded()
    assert emitted_df.select("announced_at").distinct().count() > 2
    emitted_parks = emitted_df.select("nom_parc")
    assert_matches_sql(emitted_parks, streams_sql.STREAM_COMMON_PARKS, awkward_dir)


def test_corrected_counts_match_batch_sql_after_restarts(spark, tmp_path, awkward_dir):
    job = CorrectedCounts(spark, f"{tmp_path}/job")
    treatments = read_table(spark, awkward_dir, "treatments")
    job.create(treatments)

    def run_job(stream):
        job.create(treatments)
        return job.catch_up(stream)

    counts = _run_stream_with_restarts(
        spark, tmp_path / "inbox", "treatment_changes", run_job, commits_per_batch=2
    )
    assert_matches_sql(counts, streams_sql.STREAM_CORRECTED_COUNTS, awkward_dir)


def test_park_reenters_top_k_with_cumulative_count(spark, tmp_path):
    job = TopParks(spark, f"{tmp_path}/job", k=1)
    input_dir = f"{tmp_path}/inbox"
    top_parks = []
    for names in ("AA", "BBB", "AA"):
        batch_df = spark.createDataFrame(
            [(2016, n) for n in names], "campaign int, nom_parc string"
        )
        batch_df.write.mode("append").parquet(input_dir)
        top_parks += collect_tuples(
            job.catch_up(stream_parquet(spark, input_dir)).select("nom_parc", "n_trees")
        )
    assert top_parks == [("A", 2), ("B", 3), ("A", 4)]


def test_incoming_csv_files_are_counted_exactly_once(spark, tmp_path):
    input_dirs = {year: f"{tmp_path}/{year}" for year in (2015, 2016)}
    write_files(
        input_dirs[2015],
        {"a.csv": '\nh\n,,,,,,"A, B"\nh\nshort\n', "b.csv": "h\n,,,,,,C\n"},
    )
    write_files(input_dirs[2016], {"a.csv": ",,,,,,Nom_parc\n,,,,,,C,extra\n"})

    def run_job():
        stream = stream_inboxes(spark, input_dirs, files_per_batch=1)
        return set(
            collect_tuples(FileCounts(spark, f"{tmp_path}/job").catch_up(stream))
        )

    with stopped_at_commit(2, after=True):
        run_job()
    write_files(
        input_dirs[2016], {"later.csv": "other header\n,,,,,,C\n", "empty.csv": ""}
    )
    assert run_job() == {
        (2015, "A, B", 1),
        (2015, None, 1),
        (2015, "C", 1),
        (2016, "C", 2),
    }


def test_file_split_across_micro_batches_loses_no_records(spark, tmp_path):
    rows = [
        ("t.csv", line_no, line)
        for line_no, line in enumerate(["header", *[",,,,,,A"] * 5], 1)
    ]
    archive = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    with settings.overridden(spark, {settings.ROWS_PER_TASK: 3}):
        restore_files(archive, f"{tmp_path}/inbox")
    stream = stream_inboxes(spark, {2016: f"{tmp_path}/inbox"}, files_per_batch=1)
    assert collect_tuples(FileCounts(spark, f"{tmp_path}/job").catch_up(stream)) == [
        (2016, "A", 5)
    ]


@pytest.mark.parametrize("is_chosen", [False, True])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, tmp_path, awkward_dir, is_chosen
):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    overrides = {STATE_STORE: hdfs_provider} if is_chosen else {}
    with settings.overridden(spark, overrides):
        stream = stream_parquet(spark, f"{awkward_dir}/treatments.parquet")
        query = ParkList(spark, f"{tmp_path}/job").start(stream)
        assert spark.conf.get(STATE_STORE, None) == overrides.get(STATE_STORE)
        query.awaitTermination()
    assert ("rocksdb" in query.lastProgress.json) != is_chosen
