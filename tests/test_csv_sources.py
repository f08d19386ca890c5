import gzip
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from arbortally import settings
from arbortally.sources import text_splits
from arbortally.sources.csv_files import (
    read_csv,
    read_csv_by_position,
    read_csv_column,
    read_uniform_csv,
    tally_csv_column,
)
from arbortally.sources.csv_lines import (
    read_lines_with_headers,
    find_shared_header_metadata,
)
from arbortally.sources.csv_records import Reading
from arbortally.sources.csv_types import read_typed_csv
from arbortally.sources.line_archive import restore_files
from arbortally.sources.uploads import upload_records
from tests.support import (
    collect_multiset,
    session_settings,
    collect_tuples,
    write_files,
)

# Synthetic data: empty names, a repeated header, a blank line, and rows with too few or too many fields.
DIRTY_CSV = """id,Nom_parc,tail
1,"ORME, PARC",x
2,,x
3,"",x
4, ,x
5,NA,x
6,"LE ""GRAND"", PARC",x
id,Nom_parc,tail

7
8,LONG,x,extra
9,ÉRABLE,x
"""
WELL_FORMED_ROWS = {
    ("1", "ORME, PARC"),
    ("2", None),
    ("3", None),
    ("4", " "),
    ("5", "NA"),
    ("6", 'LE "GRAND", PARC'),
    ("9", "ÉRABLE"),
}
REPEATED_HEADER_ROWS = {("id", "Nom_parc")}
RAGGED_ROWS = {("7", None), ("8", "LONG")}


@pytest.fixture
def dirty(tmp_path):
    return write_files(tmp_path, {"dirty.csv": DIRTY_CSV})


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        (Reading.LENIENT, WELL_FORMED_ROWS | REPEATED_HEADER_ROWS | RAGGED_ROWS),
        (Reading.STRICT, WELL_FORMED_ROWS | REPEATED_HEADER_ROWS),
        (Reading.POSITIONAL, WELL_FORMED_ROWS | RAGGED_ROWS),
        (Reading.CLEAN, WELL_FORMED_ROWS),
    ],
)
def test_parse_mode_keeps_same_records_regardless_of_column_pruning(
    spark, dirty, reading, expected
):
    df = read_csv(spark, dirty, ["id", "Nom_parc"], reading)
    assert set(collect_tuples(df.drop("file_name"))) == expected
    assert df.count() == len(expected)


def test_reads_fields_by_position(spark, dirty):
    df = read_csv_by_position(spark, f"{dirty}/dirty.csv", 2)
    assert df.columns == ["file_name", "c0", "c1"]
    assert set(collect_tuples(df)) == {
        ("dirty.csv", *row) for row in WELL_FORMED_ROWS | RAGGED_ROWS
    }


@pytest.mark.parametrize("reading", [Reading.LENIENT, Reading.STRICT])
def test_single_column_reader_matches_read_csv(spark, tmp_path, reading):
    # Synthetic lines: random sequences of quotes, commas and edge-case characters.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('""",,ab é\0\x85🌳', k=rng.randrange(12)))
        for _ in range(4000)
    ]
    lines += ['1,"' + '""' * 20_000 + '",3', "," * 30_000]
    headers = ["id,park,tail", 'park,"a,b"', "id,other", "park", "," * 30_000 + "park"]
    texts = {
        f"{n}.csv": "\n".join(["", header, *lines, header])
        for n, header in enumerate(headers)
    }
    folder = write_files(tmp_path, {**texts, "blank.csv": "\n \n"})
    expected = collect_multiset(
        read_csv(spark, folder, ["park"], reading).select("park")
    )
    assert collect_multiset(read_csv_column(spark, folder, "park", reading)) == expected


@pytest.mark.parametrize(
    "column, reading, extra, is_one_scan",
    [
        ("Nom_parc", Reading.STRICT, {"dirty.csv": DIRTY_CSV}, True),
        ("Nom_parc", Reading.LENIENT, {"dirty.csv": DIRTY_CSV}, True),
        ("Nom_parc", Reading.STRICT, {}, True),
        ("absent", Reading.STRICT, {}, True),
        ("Nom_parc", Reading.CLEAN, {"dirty.csv": DIRTY_CSV}, False),
        ("Nom_parc", Reading.STRICT, {"moved.csv": "Nom_parc,id,tail\nC,1,x\n"}, False),
        ("Nom_parc", Reading.STRICT, {"narrow.csv": "id,Nom_parc\n1,C\n"}, False),
        ("Nom_parc", Reading.STRICT, {"blank.csv": " \n", "empty.csv": ""}, False),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_tally_weights_sum_to_record_counts(
    spark, tmp_path, column, reading, extra, is_one_scan
):
    texts = {
        "late.csv": " \n" * 1000 + "id,Nom_parc,tail\n" + "1,A,x\n2,,x\n" * 200,
        "quoted.csv": '\N{BYTE ORDER MARK}"tag","Nom_parc","a,b"\r\n"1","B, PARC","x"',
        "bare.csv": "id,Nom_parc,tail",
    }
    folder = write_files(tmp_path, texts | extra)
    actual = Counter()
    weighted_values = collect_tuples(tally_csv_column(spark, folder, column, reading))
    for value, weight in weighted_values:
        actual[(value,)] += weight
    assert actual == collect_multiset(read_csv_column(spark, folder, column, reading))
    assert any(weight < 0 for _, weight in weighted_values) == is_one_scan


def test_headers_are_compared_without_full_file_scan(spark, tmp_path):
    # Deliberately truncate the gzip file so that a full read would fail.
    compressed = gzip.compress(
        b"\nid\n" + random.Random(0).randbytes(1 << 20).hex("\n", 8).encode()
    )
    (tmp_path / "torn.csv.gz").write_bytes(compressed[:-1000])
    folder = write_files(tmp_path, {"a.csv": "id\n1\n"})
    conf_before = spark.conf.getAll
    assert find_shared_header_metadata(spark, folder, 2, F.struct("line")) == ("id",)
    assert spark.conf.getAll == conf_before


def test_header_reader_session_inherits_caller_config(spark):
    caller_session = SparkSession.builder.config(
        "spark.executor.memory", "2g"
    ).getOrCreate()
    with session_settings(caller_session, {"fs.example.endpoint": "here"}):
        isolated_session = settings.session_with(
            caller_session, {settings.ROWS_PER_TASK: 7}
        )
    assert isolated_session.conf.get("fs.example.endpoint") == "here"
    assert (
        settings.rows_per_task(isolated_session) == 7 != settings.rows_per_task(spark)
    )


@pytest.mark.parametrize("texts", [{}, {"empty.csv": ""}, {"blank.csv": "\n"}])
def test_tally_returns_no_rows_for_empty_input(spark, tmp_path, texts):
    assert tally_csv_column(spark, write_files(tmp_path, texts), "id").count() == 0


def test_reads_single_column_by_position(spark, dirty):
    expected = collect_multiset(read_csv_by_position(spark, dirty, 2).select("c1"))
    assert (
        collect_multiset(read_csv_column(spark, dirty, 1, Reading.POSITIONAL))
        == expected
    )


def test_splits_are_summarized_without_sorting(spark, dirty, capsys):
    lines_df = text_splits.with_row_ids(
        text_splits.locate_lines(spark.read.text(dirty))
    )
    text_splits.summarize_splits(lines_df, F.min_by("line", "row_id")).explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("drop_malformed", [False, True])
def test_single_scan_reader_returns_expected_records(spark, dirty, drop_malformed):
    expected = (
        WELL_FORMED_ROWS
        | REPEATED_HEADER_ROWS
        | (set() if drop_malformed else RAGGED_ROWS)
    )
    df = read_uniform_csv(spark, dirty, drop_malformed)
    assert set(collect_tuples(df.select("id", "Nom_parc"))) == expected
    assert df.count() == len(expected)


def test_mixed_schemas_are_supported_except_by_uniform_reader(spark, tmp_path):
    windows_csv = "\N{BYTE ORDER MARK}park,id\r\nB,2"
    texts = {"a.csv": "id,park\n1,A\n", "b +%é.csv": windows_csv, "c.csv": "id\n3\n"}
    folder = write_files(tmp_path, texts)
    assert sorted(collect_tuples(read_csv(spark, folder))) == [
        ("a.csv", "1", "A"),
        ("b +%é.csv", "2", "B"),
        ("c.csv", "3", None),
    ]
    with pytest.raises(Exception, match="CSV header"):
        read_uniform_csv(spark, folder).collect()


def test_same_named_files_in_different_folders_use_their_own_headers(spark, tmp_path):
    folder = write_files(
        tmp_path, {"north/t.csv": "a,b\n1,2\n", "south/t.csv": "b,a\n3,4\n"}
    )
    assert sorted(collect_tuples(read_csv(spark, folder, ["a"]))) == [
        ("t.csv", "1"),
        ("t.csv", "4"),
    ]


def test_reads_compressed_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"park\nA\n"))
    (tmp_path / "empty.csv").write_bytes(b"")
    assert collect_tuples(read_csv(spark, str(tmp_path), ["park"])) == [
        ("a.csv.gz", "A")
    ]


def test_reads_latin_1_files(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "espèce\nÉRABLE\n"}, "latin-1")
    df = read_csv(spark, folder, ["espèce"], encoding="ISO-8859-1")
    assert collect_tuples(df) == [("a.csv", "ÉRABLE")]
    assert collect_tuples(read_uniform_csv(spark, folder, encoding="ISO-8859-1")) == [
        ("ÉRABLE",)
    ]


def test_quoted_newline_ends_record_unless_multiline_is_enabled(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": 'id,remark\n1,"two\nlines"\n'})
    assert read_csv(spark, folder, ["id"]).count() == 2
    assert collect_tuples(read_uniform_csv(spark, folder, multiLine=True)) == [
        ("1", "two\nlines")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_numbers_lines_across_splits_and_finds_header_in_later_split(spark, tmp_path):
    lines = (
        [" " * 50] * 100
        + ["the,header"]
        + [f"{i},{'x' * (i % 90)}" for i in range(300)]
    )
    folder = write_files(
        tmp_path, {"a.csv": "\n".join(lines), "b.csv": "other\n" + "y" * 5000}
    )
    lines_df = read_lines_with_headers(spark, folder).filter("file_name = 'a.csv'")
    assert sorted(collect_tuples(lines_df.select("line_no", "line"))) == list(
        enumerate(lines, 1)
    )
    assert set(collect_tuples(lines_df.select("header", "header_line_no"))) == {
        ("the,header", 101)
    }


def test_read_preserves_session_config_and_ignores_later_changes(spark, tmp_path):
    lines_df = read_lines_with_headers(
        spark, write_files(tmp_path, {"a.csv": "h\n" + "line\n" * 1000})
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert lines_df.filter(Reading.POSITIONAL.keeps()).count() == 1000


def test_file_modified_between_scans_raises_instead_of_dropping_lines(spark, tmp_path):
    lines_df = read_lines_with_headers(
        spark, write_files(tmp_path, {"a.csv": "h\n" + "line\n" * 1000})
    )
    write_files(tmp_path, {"a.csv": "h\n" + "l\n" * 2500})
    with pytest.raises(Exception, match="changed between two scans"):
        lines_df.filter(Reading.POSITIONAL.keeps()).count()


@pytest.mark.usefixtures("as_if_large")
def test_restored_part_files_reassemble_into_original_file(spark, tmp_path):
    lines = [f'{i},"é, {i}"' for i in range(90)] + [""]
    rows = [("t.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    archive_df = spark.createDataFrame(
        rows[::-1], "file_name string, line_no bigint, line string"
    )
    restore_files(archive_df, f"{tmp_path}/out")
    part_files = sorted(
        tmp_path.rglob("part-*"), key=lambda path: int(path.parent.name.split("=")[1])
    )
    assert len(part_files) == 4
    first_part, *remaining_parts = [
        path.read_text(encoding="utf-8").splitlines() for path in part_files
    ]
    assert {part[0] for part in remaining_parts} == {lines[0]}
    assert first_part + [line for part in remaining_parts for line in part[1:]] == lines


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_restore_preserves_boms_and_long_file_names_for_any_part_size(
    spark, tmp_path, rows_per_task
):
    lines = ["", "", "\N{BYTE ORDER MARK}park,id", *["\N{BYTE ORDER MARK}A,1"] * 4]
    rows = [
        ("é" * 200 + ".csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    archive_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    with session_settings(spark, {settings.ROWS_PER_TASK: rows_per_task}):
        restore_files(archive_df, f"{tmp_path}/o u+t")
    lines_df = read_lines_with_headers(spark, str(tmp_path))
    assert sorted(collect_tuples(lines_df.select(*archive_df.columns))) == rows
    actual = collect_tuples(
        lines_df.filter(Reading.STRICT.keeps()).select("header", "fields")
    )
    assert actual == [(lines[2], ["\N{BYTE ORDER MARK}A", "1"])] * 4


def test_parsing_is_independent_of_line_length_and_other_lines(spark, tmp_path):
    wide_csv = f'park,id,remark\n"ORME" EST,1,\n"ORME" EST,2,{"x" * 21_000}\n'
    texts = {
        "a.csv": wide_csv,
        "b.csv": wide_csv,
        "narrow.csv": 'park,id\n"ORME" EST,3\n',
    }
    df = read_csv(spark, write_files(tmp_path, texts), ["park"])
    assert collect_tuples(df.select("park")) == [("ORME EST",)] * 5


TYPED_CSV = "id,No_Civiq,dbh,day,Nom_parc\n1,007,1.5,2016-06-01,\n2,12,2,,\n"


def test_types_are_inferred_except_where_overridden(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": TYPED_CSV})
    overrides = {"No_Civiq": "string"}
    for df in (
        read_typed_csv(spark, folder, overrides),
        read_uniform_csv(spark, folder, infer_types=True, types=overrides),
    ):
        assert [dtype for _, dtype in df.dtypes] == [
            "int",
            "string",
            "double",
            "date",
            "string",
        ]
        assert sorted(collect_tuples(df)) == [
            (1, "007", 1.5, date(2016, 6, 1), None),
            (2, "12", 2.0, None, None),
        ]


def test_typed_reader_supports_case_variant_and_dotted_column_names(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "park,PARK,a.b\nA,1,2.5\n"})
    df = read_typed_csv(spark, folder)
    assert df.dtypes == [("park", "string"), ("PARK", "int"), ("a.b", "double")]
    assert collect_tuples(df) == [("A", 1, 2.5)]


def test_schema_drift_is_logged_and_read_as_null(spark, tmp_path, caplog):
    folder = write_files(tmp_path, {"a.csv": "dbh\n1.5\nn/d\n"})
    df = read_typed_csv(spark, folder, expected={"dbh": "double", "crew": "int"})
    assert set(collect_tuples(df)) == {(1.5, None), (None, None)}
    assert "'dbh' is string" in caplog.text
    assert "'crew' is absent" in caplog.text


def test_override_takes_precedence_over_expected_schema_and_is_logged(
    spark, tmp_path, caplog
):
    folder = write_files(tmp_path, {"a.csv": "tag,crew\n0042,7\n"})
    df = read_typed_csv(
        spark, folder, {"tag": "string"}, {"tag": "bigint", "crew": "int"}
    )
    assert collect_tuples(df) == [("0042", 7)]
    assert "'tag' is int" in caplog.text
    assert "'crew'" not in caplog.text


def test_parses_uploads_from_binary_file_source(spark, tmp_path):
    write_files(tmp_path, {"a.csv": 'note,park\r\n"x\r\ny",PRÉ\r\n\r\nz'}, "latin-1")
    files_df = spark.read.format("binaryFile").load(str(tmp_path)).select("content")
    assert collect_tuples(upload_records(files_df, ["park", "note"])) == [
        (1, "PRÉ", "x\ny"),
        (2, None, "z"),
    ]
