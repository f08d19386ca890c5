"""Tests for table update jobs: incremental and out-of-order batches, replays, and recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from arbortally.jobs.campaign_load import CampaignTable
from arbortally.jobs.corrected_treatments import (
    CORRECTABLE_COLUMNS,
    CorrectedTreatments,
)
from arbortally.jobs.running_counts import RunningCounts
from arbortally.jobs.upload_counts import UploadCounts
from arbortally.queries.updates_sql import APPLY_CORRECTIONS
from arbortally.queries.uploads_sql import UPLOAD_LATEST_COUNTS
from arbortally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    stopped_at_commit,
    collect_tuples,
    write_files,
)


def _split_by_hash(df, id_column):
    return [
        df.filter(F.pmod(F.xxhash64(id_column), 3) == bucket) for bucket in range(3)
    ]


def test_load_overwrites_one_campaign_and_resumes_after_interruption(spark, tmp_path):
    # Synthetic files with an invalid value, a repeated header, and rows with too few/many fields.
    header = "Nom_parc,dbh,treated_on\n"
    old = write_files(
        tmp_path / "old", {"a.csv": f"{header}A,n/d,2015-06-01\n\n{header}B\nC,,,\n"}
    )
    new = write_files(tmp_path / "new", {"b.csv": "dbh,Nom_parc\n1.5,D\n"})
    header_only = write_files(tmp_path / "nothing", {"c.csv": header})
    table = CampaignTable(spark, f"{tmp_path}/table")

    def collect_records():
        columns = ["campaign", "file_name", "line_no", "nom_parc", "dbh", "treated_on"]
        return sorted(collect_tuples(table.records().select(*columns)))

    def list_2015_files():
        return set(tmp_path.glob("table/*/campaign=2015/*/part-*"))

    with stopped_at_commit(2):
        table.load({2015: old, 2016: new}, run_id="night")
    record_2015 = (2015, "a.csv", 2, "A", None, date(2015, 6, 1))
    assert collect_records() == [record_2015]
    files_before = list_2015_files()

    table.load({2015: old, 2016: new}, run_id="night")
    table.load({2016: new})
    assert collect_records() == [record_2015, (2016, "b.csv", 2, "D", 1.5, None)]
    table.load({2016: header_only})
    assert collect_records() == [record_2015]
    assert list_2015_files() == files_before
    assert sorted(
        collect_tuples(table.quarantine().select("line_no", "reason", "line"))
    ) == [
        (4, "repeated_header", header.strip()),
        (5, "too_few_fields", "B"),
        (6, "too_many_fields", "C,,,"),
    ]


def test_corrections_are_idempotent_and_order_independent(spark, tmp_path, awkward_dir):
    treatments = read_table(spark, awkward_dir, "treatments")
    batches = _split_by_hash(
        read_table(spark, awkward_dir, "treatment_changes"), "change_id"
    )
    table = CorrectedTreatments(spark, str(tmp_path))
    table.create(treatments)
    table.apply(batches[2])
    with stopped_at_commit(1):
        table.apply(batches[0])
    table.create(treatments)
    for batch in batches:
        table.apply(batch)
    stored = table.read()
    assert_matches_sql(
        stored.select(*CORRECTABLE_COLUMNS, "change_id"), APPLY_CORRECTIONS, awkward_dir
    )
    assert (
        stored.filter("change_id IS NULL")
        .drop("change_id")
        .exceptAll(treatments)
        .isEmpty()
    )
    assert len(list(tmp_path.glob("*/campaign=2014"))) == 1


def test_applying_corrections_before_create_raises(spark, tmp_path, awkward_dir):
    changes = read_table(spark, awkward_dir, "treatment_changes")
    with pytest.raises(RuntimeError, match="create"):
        CorrectedTreatments(spark, str(tmp_path)).apply(changes)


def test_replayed_delivery_is_counted_once(spark, tmp_path):
    def make_delivery(*names):
        return spark.createDataFrame(
            [(2016, n) for n in names], "campaign int, nom_parc string"
        )

    counts = RunningCounts(spark, str(tmp_path))
    counts.add("june", make_delivery("A", "B", "B", None))
    with stopped_at_commit(1):
        counts.add("july", make_delivery("B", "C", ""))
    for _ in range(2):
        counts.add("june", make_delivery("A", "B", "B", None))
        counts.add("july", make_delivery("B", "C", ""))
    assert sorted(collect_tuples(counts.read().drop("campaign"))) == [
        ("A", 1, 1, "unchanged"),
        ("B", 2, 3, "updated"),
        ("C", 0, 1, "inserted"),
    ]


def test_upload_counts_are_idempotent_and_order_independent(
    spark, tmp_path, awkward_dir
):
    batches = _split_by_hash(
        read_table(spark, awkward_dir, "crew_uploads"), "upload_id"
    )
    counts = UploadCounts(spark, str(tmp_path))
    counts.add(batches[2])
    counts.add(batches[0])
    with stopped_at_commit(2):
        counts.add(batches[1])
    counts.add(batches[1])
    counts.add(batches[2])
    assert_matches_sql(counts.read(), UPLOAD_LATEST_COUNTS, awkward_dir)
