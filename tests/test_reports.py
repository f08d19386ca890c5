"""Test the exact report text when written to one or multiple part files."""

import random

import pytest
from pyspark.errors import AnalysisException

from arbortally.filesystem import Location
from arbortally.jobs import csv_reports
from arbortally.jobs.report_batch import write_campaign_reports
from arbortally.plans.report_set import REPORTS
from arbortally.sinks.reports import report_text, write_report
from arbortally.sources.reports import read_report, read_report_text
from tests.support import list_part_files, read_folder_text, collect_tuples, write_files

# Names in code-point order. "ORME,3" precedes "ORME (S2),2"; sorting whole lines would swap them.
PARK_COUNTS = {
    "9E AVENUE": 1,
    "CÈDRE, PARC DU": 4,
    "L'ORME": 2,
    "NA": 1,
    "ORME": 3,
    "ORME (S2)": 2,
    "ORME, PARC": 5,
    "ORME-EST": 1,
    "ORMEAU": 1,
    "Orme": 2,
    "ZONE": 3,
    "ÉRABLE": 4,
}
CURRENT_YEAR_PARKS = [name for name, n in PARK_COUNTS.items() for _ in range(n)] + [
    ""
] * 5
PREVIOUS_YEAR_PARKS = ["ÉRABLE", "ÉRABLE", "ORME, PARC", "orme", "SAULE", ""]
EXPECTED_REPORTS = {
    "tree_count": "34\n",
    "park_tree_count": "29\n",
    "distinct_parks": "".join(f"{name}\n" for name in PARK_COUNTS),
    "trees_per_park": "".join(f"{name},{n}\n" for name, n in PARK_COUNTS.items()),
    "top_parks": "ORME, PARC,5\nCÈDRE, PARC DU,4\nÉRABLE,4\nORME,3\nZONE,3\n"
    "L'ORME,2\nORME (S2),2\nOrme,2\n9E AVENUE,1\nNA,1\n",
    "common_parks": "ORME, PARC\nÉRABLE\n",
}
EMPTY_REPORTS = dict.fromkeys(REPORTS, "") | {
    "tree_count": "0\n",
    "park_tree_count": "0\n",
}


def _write_campaign_csv(folder, park_names):
    park_names = random.Random(1).sample(park_names, len(park_names))
    lines = ["c0,c1,c2,c3,c4,c5,Nom_parc", *[f'1,,,,,,"{name}"' for name in park_names]]
    return write_files(folder, {"trees.csv": "\n".join(lines) + "\n"})


def _run_reports_individually(spark, path, previous_path, output_dir, reader):
    reports = {}
    for job in (csv_reports.tree_count, csv_reports.park_tree_count):
        reports[job.__name__] = f"{job(spark, path, reader).first()['n_trees']}\n"
    for job in (
        csv_reports.distinct_parks,
        csv_reports.trees_per_park,
        csv_reports.top_parks,
    ):
        job(spark, path, f"{output_dir}/{job.__name__}", reader)
        reports[job.__name__] = read_folder_text(f"{output_dir}/{job.__name__}")
    csv_reports.common_parks(spark, path, previous_path, f"{output_dir}/common", reader)
    return reports | {"common_parks": read_report_text(spark, f"{output_dir}/common")}


@pytest.fixture
def years(tmp_path):
    return _write_campaign_csv(
        tmp_path / "now", CURRENT_YEAR_PARKS
    ), _write_campaign_csv(tmp_path / "before", PREVIOUS_YEAR_PARKS)


@pytest.mark.parametrize(
    "reader",
    [csv_reports.make_positional_reader(), csv_reports.make_shared_header_reader()],
)
def test_alternative_readers_produce_same_reports_on_clean_files(
    spark, tmp_path, years, reader
):
    assert (
        _run_reports_individually(spark, *years, tmp_path / "out", reader)
        == EXPECTED_REPORTS
    )


@pytest.mark.usefixtures("as_if_large")
def test_reports_preserve_order_across_part_files(spark, tmp_path, years):
    assert (
        _run_reports_individually(spark, *years, tmp_path / "out", csv_reports.STRICT)
        == EXPECTED_REPORTS
    )
    assert len(list_part_files(tmp_path / "out/trees_per_park")) > 3


def test_empty_campaign_produces_zero_counts_and_empty_lists(spark, tmp_path):
    path = _write_campaign_csv(tmp_path / "in", [])
    assert (
        _run_reports_individually(
            spark, path, path, tmp_path / "each", csv_reports.STRICT
        )
        == EMPTY_REPORTS
    )
    csv_reports.write_all_reports(spark, path, path, f"{tmp_path}/all")
    assert {
        name: read_folder_text(tmp_path / f"all/report={name}") for name in REPORTS
    } == EMPTY_REPORTS


@pytest.mark.usefixtures("any_size")
def test_writes_all_reports_in_one_run(spark, tmp_path, years):
    csv_reports.write_all_reports(spark, *years, f"{tmp_path}/out")
    assert {
        name: read_folder_text(tmp_path / f"out/report={name}") for name in REPORTS
    } == EXPECTED_REPORTS


def test_write_fails_if_output_folder_exists(spark, years):
    with pytest.raises(AnalysisException, match="already exists"):
        csv_reports.distinct_parks(spark, years[0], output=years[1])


@pytest.fixture
def treatments(spark):
    rows = [(2016, name) for name in CURRENT_YEAR_PARKS] + [
        (2015, name) for name in PREVIOUS_YEAR_PARKS
    ]
    return spark.createDataFrame([*rows, (2013, None)], "campaign int, nom_parc string")


def _read_batch_reports(folder, campaign):
    return {
        name: read_folder_text(f"{folder}/campaign={campaign}/report={name}")
        for name in REPORTS
    }


@pytest.mark.usefixtures("any_size")
def test_restarted_batch_keeps_committed_reports_and_rewrites_uncommitted(
    tmp_path, treatments, monkeypatch
):
    original_create_empty = Location.create_empty

    def fail_before_success_marker(location):
        if location.path.endswith("campaign=2016/report=trees_per_park/_SUCCESS"):
            raise InterruptedError
        original_create_empty(location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_empty", fail_before_success_marker)
        write_campaign_reports(treatments, str(tmp_path))
    committed_files = list_part_files(tmp_path / "campaign=2016/report=distinct_parks")
    uncommitted_files = list_part_files(
        tmp_path / "campaign=2016/report=trees_per_park"
    )

    manifest = sorted(collect_tuples(write_campaign_reports(treatments, str(tmp_path))))
    assert _read_batch_reports(tmp_path, 2016) == EXPECTED_REPORTS
    assert _read_batch_reports(tmp_path, 2013) == EMPTY_REPORTS | {"tree_count": "1\n"}
    assert committed_files and all(path.exists() for path in committed_files)
    assert uncommitted_files and not any(path.exists() for path in uncommitted_files)
    assert (
        len(manifest) == len(list(tmp_path.glob("campaign=*/report=*/_SUCCESS"))) == 18
    )
    for campaign, report, _, n_bytes, *_ in manifest:
        assert n_bytes == len(_read_batch_reports(tmp_path, campaign)[report].encode())

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert (
        sorted(collect_tuples(write_campaign_reports(treatments, str(tmp_path))))
        == manifest
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.usefixtures("as_if_large")
def test_report_round_trip_preserves_text_and_line_order(spark, tmp_path):
    rows = [
        (i, f"name\r {i}" if i % 7 else None, "two\nlines" * (i == 5))
        for i in range(900)
    ]
    df = spark.createDataFrame(rows[::-1], "id int, name string, note string")
    expected = "".join(f"{name or ''},{i},{note}\n" for i, name, note in rows)
    output_dir = f"{tmp_path}/out"
    fields = ["name", "id", "note"]

    write_report(df, ["id"], fields, output_dir)
    assert read_folder_text(output_dir) == expected
    assert report_text(df, ["id"], fields).first()["report_text"] == expected
    lines = expected.split("\n")[:-1]
    assert sorted(collect_tuples(read_report(spark, output_dir))) == list(
        enumerate(lines, 1)
    )
    with pytest.raises(ValueError, match="limit"):
        read_report_text(spark, output_dir, max_bytes=100)


def test_report_text_handles_empty_input_and_rejects_non_dataframe(spark):
    assert collect_tuples(report_text(spark.range(0), ["id"], ["id"])) == [("",)]
    with pytest.raises(TypeError, match="DataFrame"):
        report_text([1, 2], ["id"], ["id"])
