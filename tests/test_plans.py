"""Test the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from arbortally.jobs import csv_reports
from arbortally.layouts import LAYOUT_2016
from arbortally.operators import ordering
from arbortally.operators.bloom import BloomFilter
from arbortally.operators.counts import top_keys
from arbortally.operators.overlap import common_keys
from arbortally.queries.catalog import QUERIES
from arbortally.sinks.reports import write_report
from arbortally.sources.csv_files import read_csv
from arbortally.sources.csv_types import read_typed_csv
from arbortally.sources.tables import read_table
from tests.support import list_part_files, session_settings, write_files

# HotSpot interprets a longer method instead of compiling it, which is dozens of times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, overrides):
        yield capture_plan


@pytest.fixture
def delivery(tmp_path):
    return write_files(tmp_path, {"a.csv": ",".join(LAYOUT_2016) + "\n"})


def test_csv_is_parsed_once_in_jvm_without_shuffle(spark, explain, delivery):
    plan = explain(read_csv(spark, delivery).filter("Nom_parc <> ''"))
    assert plan.count("from_csv") == 1
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


def test_strict_reader_extracts_park_once_in_single_scan_without_join(
    spark, explain, delivery
):
    plan = explain(csv_reports.STRICT(spark, delivery).filter("nom_parc <> ''"))
    assert plan.count("regexp_extract") == plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan)


def test_typed_csv_codegen_stays_below_jit_method_size_limit(spark, explain, delivery):
    plan = explain(read_typed_csv(spark, delivery, expected=LAYOUT_2016), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_top_keys_avoids_global_sort(spark, explain, sample_dir):
    plan = explain(top_keys(read_table(spark, sample_dir, "treatments"), "nom_parc"))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["top_parks_per_borough", "top_values_per_column", "text_report"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, explain, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", explain(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(("threshold", "n_moves"), [("10MB", 3), (-1, 4)])
def test_common_keys_deduplicates_before_each_exchange(
    spark, explain, sample_dir, threshold, n_moves
):
    tables = [
        read_table(spark, sample_dir, name) for name in ("treatments", "park_register")
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = explain(common_keys(*tables, "nom_parc"))
    assert (
        re.findall(r"Exchange .*\n\W*(?:\d+\) )?(\w+)", plan)
        == ["HashAggregate"] * n_moves
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, explain, sample_dir):
    plan = explain(QUERIES["parks_in_one_year_only"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(campaign, \[2015,2016\]\)", plan)
    assert "ReadSchema: struct<campaign:int,nom_parc:string>" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "source", "n_scans"),
    [
        ("count_rollup", "FileScan", 1),
        ("text_report", "treatments.parquet", 1),
        ("retreated_trees", "treatments.parquet", 0),
        ("report_consistency", "Scan ExistingRDD", 1),
    ],
)
def test_final_plan_has_no_redundant_scans(
    spark, explain, awkward_dir, name, source, n_scans
):
    assert explain(QUERIES[name](spark, awkward_dir)).count(source) == n_scans


def test_report_part_file_count_is_capped_at_max_ranges(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(ordering, "MAX_RANGES", 3)
    write_report(spark.range(1000), [-F.col("id")], ["id"], f"{tmp_path}/report")
    assert len(list_part_files(tmp_path / "report")) == 3


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    bloom_filter = BloomFilter.of(spark.range(20_000), "id")
    assert 8 * bloom_filter.blocks.n_bytes <= 16 * 20_000
    matched_keys = {
        key for (key,) in bloom_filter.screen(spark.range(70_000), "id").collect()
    }
    assert matched_keys >= set(range(20_000))
    assert len(matched_keys) <= 20_000 + 0.002 * 50_000


@pytest.mark.parametrize("name", ["upload_decode", "upload_scan", "report_read_back"])
def test_parsing_avoids_shuffles_and_python_udfs(spark, explain, sample_dir, name):
    assert not re.search("Exchange|Python", explain(QUERIES[name](spark, sample_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "campaign_overlap",
        "approx_campaign_overlap",
        "near_common_parks",
        "park_ranking",
    ],
)
def test_comparison_queries_avoid_cross_joins(spark, explain, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", explain(QUERIES[name](spark, awkward_dir))
    )
