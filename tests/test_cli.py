from pathlib import Path

import pytest

from arbortally.cli import main
from arbortally.jobs.campaign_load import CampaignTable
from arbortally.jobs.corrected_treatments import (
    CORRECTABLE_COLUMNS,
    CorrectedTreatments,
)
from arbortally.jobs.running_counts import RunningCounts
from arbortally.jobs.upload_counts import UploadCounts
from arbortally.queries import (
    campaigns_sql,
    csv_reports_sql,
    streams_sql,
    updates_sql,
    uploads_sql,
)
from arbortally.sources.tables import table_path
from arbortally.streaming.files import FileCounts
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    read_folder_text,
    collect_tuples,
    write_files,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        main(list(map(str, arguments)), spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    lines = [
        "a,b,c,d,e,f,Nom_parc",
        ',,,,,,"B, PARC"',
        ',,,,,,"B, PARC"',
        ",,,,,,A",
        "short",
    ]
    return write_files(tmp_path / "inbox", {"trees.csv": "\n".join(lines)})


def test_reports_are_printed_or_written_and_clean_up_checkpoints(
    spark, run, inbox, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("arbortally/*"))
    assert run("tree_count", inbox) == "3\n"
    assert run("tree_count", inbox, "--reading", "positional") == "4\n"
    assert run("top_parks", inbox) == "B, PARC,2\nA,1\n"
    assert run("common_parks", inbox, inbox, "--output", tmp_path / "out") == ""
    assert read_folder_text(tmp_path / "out") == "A\nB, PARC\n"
    assert set(checkpoint_dir.glob("arbortally/*")) == paths_before


def test_commands_on_campaign_folders(spark, run, inbox, tmp_path):
    assert "trees.csv" in run("audit", f"2016={inbox}")
    run("load", tmp_path / "table", f"2016={inbox}")
    assert CampaignTable(spark, f"{tmp_path}/table").records().count() == 3
    run("watch_files", tmp_path / "live", f"2016={inbox}")
    assert (2016, "B, PARC", 2) in collect_tuples(
        FileCounts(spark, f"{tmp_path}/live").read()
    )


def test_commands_on_tables(spark, run, awkward_dir, tmp_path):
    treatments_path = table_path(awkward_dir, "treatments")
    run("query", "campaign_summary", awkward_dir, "--output", tmp_path / "summary")
    run(
        "correct",
        tmp_path / "fixed",
        treatments_path,
        table_path(awkward_dir, "treatment_changes"),
    )
    run("add_uploads", tmp_path / "uploads", table_path(awkward_dir, "crew_uploads"))
    run("add_delivery", tmp_path / "counts", "first", treatments_path)
    assert "top_parks" in run("reports", treatments_path, tmp_path / "reports")

    assert RunningCounts(spark, f"{tmp_path}/counts").read().count() > 0
    corrected_df = CorrectedTreatments(spark, f"{tmp_path}/fixed").read()
    for actual_df, sql in [
        (spark.read.parquet(f"{tmp_path}/summary"), campaigns_sql.CAMPAIGN_SUMMARY),
        (
            corrected_df.select(*CORRECTABLE_COLUMNS, "change_id"),
            updates_sql.APPLY_CORRECTIONS,
        ),
        (
            UploadCounts(spark, f"{tmp_path}/uploads").read(),
            uploads_sql.UPLOAD_LATEST_COUNTS,
        ),
    ]:
        assert_matches_sql(actual_df, sql, awkward_dir)


def test_report_listing_is_not_truncated(spark, run, tmp_path):
    treatments_df = spark.range(2010, 2020).selectExpr(
        "int(id) AS campaign", "'A' AS nom_parc"
    )
    treatments_df.write.parquet(f"{tmp_path}/rows")
    assert (
        run("reports", tmp_path / "rows", tmp_path / "reports").count("trees_per_park")
        == 10
    )


def test_export_reconciles_with_source_table(spark, run, sample_dir, tmp_path):
    treatments_path = table_path(sample_dir, "treatments")
    run("export", treatments_path, tmp_path / "csv")
    run(
        "reconcile",
        treatments_path,
        f"2016={tmp_path}/csv/campaign=2016",
        "--output",
        tmp_path / "out",
    )
    statuses_df = spark.read.parquet(f"{tmp_path}/out").select("status").distinct()
    assert sorted(collect_tuples(statuses_df)) == [("agrees",), ("untagged",)]


def test_report_runs_on_restored_files(run, awkward_dir, tmp_path):
    run("restore", table_path(awkward_dir, "trees_2016_lines"), tmp_path / "files")
    [(expected,)] = (
        connect_duckdb(awkward_dir).sql(csv_reports_sql.PARK_TREE_COUNT).fetchall()
    )
    assert run("park_tree_count", tmp_path / "files") == f"{expected}\n"


def test_streaming_commands(spark, run, awkward_dir, tmp_path):
    treatments_path, changes_path = (
        table_path(awkward_dir, name) for name in ("treatments", "treatment_changes")
    )
    run(
        "watch_treatments",
        "top_parks",
        tmp_path / "a",
        treatments_path,
        "--output",
        tmp_path / "top",
    )
    run(
        "watch_changes",
        tmp_path / "b",
        treatments_path,
        changes_path,
        "--output",
        tmp_path / "counts",
    )
    assert "ÉRABLE" in run(
        "watch_common", tmp_path / "c", treatments_path, treatments_path
    )
    top_df, counts_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("top", "counts")
    )
    assert_matches_sql(top_df, streams_sql.STREAM_TOP_PARKS, awkward_dir)
    assert_matches_sql(counts_df, streams_sql.STREAM_CORRECTED_COUNTS, awkward_dir)


def test_queries_are_listed_with_descriptions(run):
    assert "top_parks: The ten parks with the most trees" in run("queries")


@pytest.mark.parametrize(
    "arguments", [["load", "t", "folder"], ["query", "nonesuch", "d"], []]
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
