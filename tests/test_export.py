import math
import re

import pytest

from arbortally.jobs.campaign_export import export_campaigns, read_export
from arbortally.jobs.csv_reports import collect_report
from arbortally.layouts import TREATMENT_COLUMNS, to_ddl_schema
from tests.support import collect_multiset, list_part_files, collect_tuples, write_files

HEADER = b"tree_id,borough,No_Civiq,street,species,dbh,Nom_parc,treated_on,x,y,remark\n"
# Synthetic strings that CSV writers tend to corrupt.
EDGE_CASE_STRINGS = [" a ", '"', '""', 'a"b', "c\\", '\\"', "#", "NA"]
EDGE_CASE_STRINGS += ["\0", 'x\0"y,\0', "\ufeff", "é," * 20_000]


def test_export_round_trips_strings_and_numbers_and_is_readable_by_reports(
    spark, tmp_path
):
    base_row = {"campaign": 2016, "dbh": 1e-7, "x": -math.inf, "street": "a\r\nb\rc\n"}
    rows = [
        {**base_row, "tree_id": n, "nom_parc": t, "remark": t}
        for n, t in enumerate(EDGE_CASE_STRINGS)
    ]
    export_dir = tmp_path / "export"
    export_campaigns(
        spark.createDataFrame(rows, to_ddl_schema(TREATMENT_COLUMNS)), str(export_dir)
    )

    actual_df = read_export(spark, str(export_dir)).select(
        "tree_id", "nom_parc", "remark", *base_row
    )
    expected = [
        (n, t, t, 2016, 1e-7, -math.inf, "a b c ")
        for n, t in enumerate(EDGE_CASE_STRINGS)
    ]
    assert sorted(collect_tuples(actual_df)) == expected
    partition_dir = export_dir / "campaign=2016"
    assert all(
        file.read_bytes().startswith(HEADER) for file in list_part_files(partition_dir)
    )
    assert collect_report(spark, "park_tree_count", str(partition_dir)) == len(
        EDGE_CASE_STRINGS
    )


def _round_trip_export(spark, tmp_path, rows):
    export_campaigns(
        spark.createDataFrame(rows, to_ddl_schema(TREATMENT_COLUMNS)),
        f"{tmp_path}/export",
    )
    return read_export(spark, f"{tmp_path}/export")


def test_read_export_uses_single_scan_without_join(spark, tmp_path, capsys):
    _round_trip_export(
        spark, tmp_path, [{"campaign": 2015}, {"campaign": 2016}]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == plan.count("from_csv") == 1
    assert not re.search("Exchange|Join|ExistingRDD", plan)


@pytest.mark.usefixtures("as_if_large")
def test_null_duplicate_and_header_like_rows_round_trip_across_splits(spark, tmp_path):
    header_like_row = {
        name: name for name in ("borough", "street", "species", "remark")
    }
    header_like_row |= {
        "campaign": 2016,
        "no_civiq": "No_Civiq",
        "nom_parc": "Nom_parc",
    }
    rows = [
        {"campaign": 2015},
        {"campaign": 2016, "tree_id": 7, "nom_parc": ""},
        header_like_row,
    ]
    actual_df = _round_trip_export(spark, tmp_path, rows * 400)
    expected = [(2015, None, None), (2016, 7, None), (2016, None, "Nom_parc")]
    assert collect_multiset(
        actual_df.select("campaign", "tree_id", "nom_parc")
    ) == dict.fromkeys(expected, 400)


def test_empty_export_has_no_records(spark, tmp_path):
    assert _round_trip_export(spark, tmp_path, []).count() == 0


def test_read_export_resolves_columns_from_each_file_header(spark, tmp_path):
    texts = {
        "campaign=2015/a.csv": "Nom_parc,tree_id\nA,1\n",
        "campaign=2016/b.csv": "tree_id,Nom_parc\n2,B\n",
    }
    actual_df = read_export(spark, write_files(tmp_path, texts))
    expected = [(2015, 1, "A"), (2016, 2, "B")]
    assert (
        sorted(collect_tuples(actual_df.select("campaign", "tree_id", "nom_parc")))
        == expected
    )
