from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arbortally.jobs.report_batch import write_campaign_reports
from arbortally.plans.master_list import (
    _pair_similar_representatives,
    master_list,
    resolve_counts,
)
from arbortally.queries import names
from arbortally.scratch import materialize
from arbortally.sources.tables import read_table
from tests.support import connect_duckdb, read_folder_text, collect_tuples

# Synthetic parks: campaign, borough, recorded name and tree IDs.
RECORDED_PARK_NAMES = [
    (2015, "North", "BELLEFONTAINE, PARC DE", [1, 2, 3, 4]),
    (2016, "North", "Parc de Bellefontaine", [5]),
    (2016, "North", "BELLEFONTAYNE, PARC DE", [6]),
    (2016, None, "BELLEFONTAINE", [4]),
    (2016, "North", "NOUVEAU-MONDE, JARDIN", [1, 2]),
    (2016, "South", "BELLEFONTAINS, PARC DE", [7]),
    (2015, "South", "VIEUX MOULIN", [8, 9]),
    (2016, "South", "GRANDE PRAIRIE", [10]),
    (2016, "South", "MARRONNIER, PARC", [11, 12]),
    (2016, "South", "MARRONNIERS, PARC", [13]),
    (2015, "South", "TILLEUL, PARC", [14, 15]),
    (2015, "South", "TILLEUL, PARC (T2)", [17]),
    (2016, "South", "SAULAIE, PARC", [14, 15]),
    (2016, "South", "N/A", [8, 9, 11, 12]),
    (2015, "South", "12E AVENUE DES PINS, PARC", [18, 19]),
    (2015, "South", "13E AVENUE DES PINS, PARC", [20]),
    (2015, "South", "GLACE, PARC DE LA", [21, 22]),
    (2015, "South", "PLAGE, PARC DE LA", [23]),
    (2016, "South", None, [16]),
]
REGISTER_ROWS = [
    (1, "BELLEFONTAINE, PARC DE", "East"),
    (2, "BELLEFONTAINE, PARC DE", "North"),
    (3, "TILLEUL, PARC", "South"),
    (4, "SAULAIE, PARC", "South"),
    (5, "NEVER TREATED", "South"),
    (6, None, None),
]
LABELLED_PAIRS = [
    (-1, "VIEUX MOULIN", "GRANDE PRAIRIE", True, False),
    (-2, "MARRONNIERS, PARC", "MARRONNIER, PARC", False, False),
    (-3, "VIEUX MOULIN", "MARRONNIER, PARC", True, True),
    (-4, "Parc de Bellefontaine", "NOUVEAU-MONDE, JARDIN", False, False),
]


def test_master_list_applies_each_evidence_type_and_feeds_reports(
    spark, tmp_path, sample_dir
):
    rows = [
        (*fields, tree_id)
        for *fields, tree_ids in RECORDED_PARK_NAMES
        for tree_id in tree_ids
    ]
    schema = "campaign int, borough string, nom_parc string, tree_id bigint"
    treatments = spark.createDataFrame(rows, schema)
    register = spark.createDataFrame(
        REGISTER_ROWS, "park_id bigint, nom_parc string, borough string"
    )
    pairs = read_table(spark, sample_dir, "name_pairs")
    pairs = pairs.union(spark.createDataFrame(LABELLED_PAIRS, pairs.schema))

    master = master_list(treatments, register, pairs)
    actual = collect_tuples(master.select("nom_parc", "status", "park_name", "park_id"))
    alias = ("alias", "BELLEFONTAINE, PARC DE", 2)
    assert {name: tuple(park) for name, *park in actual} == {
        "BELLEFONTAINE, PARC DE": ("official", "BELLEFONTAINE, PARC DE", 2),
        "Parc de Bellefontaine": alias,
        "BELLEFONTAYNE, PARC DE": alias,
        "BELLEFONTAINE": alias,
        "NOUVEAU-MONDE, JARDIN": alias,
        "BELLEFONTAINS, PARC DE": ("unregistered", "BELLEFONTAINS, PARC DE", None),
        "VIEUX MOULIN": ("unregistered", "VIEUX MOULIN", None),
        "GRANDE PRAIRIE": ("unregistered", "VIEUX MOULIN", None),
        "MARRONNIER, PARC": ("unregistered", "MARRONNIER, PARC", None),
        "MARRONNIERS, PARC": ("unregistered", "MARRONNIERS, PARC", None),
        "TILLEUL, PARC": ("official", "TILLEUL, PARC", 3),
        "TILLEUL, PARC (T2)": ("alias", "TILLEUL, PARC", 3),
        "SAULAIE, PARC": ("official", "SAULAIE, PARC", 4),
        "12E AVENUE DES PINS, PARC": (
            "unregistered",
            "12E AVENUE DES PINS, PARC",
            None,
        ),
        "13E AVENUE DES PINS, PARC": (
            "unregistered",
            "13E AVENUE DES PINS, PARC",
            None,
        ),
        "GLACE, PARC DE LA": ("unregistered", "GLACE, PARC DE LA", None),
        "PLAGE, PARC DE LA": ("unregistered", "PLAGE, PARC DE LA", None),
        "N/A": ("stand_in", None, None),
    }

    evidence = dict(collect_tuples(master.select("nom_parc", "evidence")))
    assert evidence["BELLEFONTAINE, PARC DE"] == "likeness, shared trees, spelling"
    assert (evidence["GRANDE PRAIRIE"], evidence["MARRONNIER, PARC"]) == (
        "verdicts",
        None,
    )
    disputed = {
        name
        for (name,) in collect_tuples(master.filter("is_disputed").select("nom_parc"))
    }
    assert disputed == {"Parc de Bellefontaine", "NOUVEAU-MONDE, JARDIN"}

    write_campaign_reports(treatments, str(tmp_path), master)
    reports_dir = tmp_path / "campaign=2016"
    assert (
        read_folder_text(reports_dir / "report=common_parks")
        == "BELLEFONTAINE, PARC DE\nVIEUX MOULIN\n"
    )
    assert read_folder_text(reports_dir / "report=top_parks").startswith(
        "BELLEFONTAINE, PARC DE,5\n"
    )
    assert read_folder_text(reports_dir / "report=tree_count") == "17\n"
    assert read_folder_text(reports_dir / "report=park_tree_count") == "12\n"


def test_entity_resolution_agrees_with_held_out_coordinates(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.register("master", names.park_master_list(spark, sample_dir).toArrow())
    precision, recall = connection.sql("""
        WITH places AS (
            SELECT nom_parc, park_name, median(x) AS x, median(y) AS y
            FROM master JOIN treatments USING (nom_parc) WHERE status <> 'stand_in' GROUP BY ALL
        ),
        pairs AS (
            SELECT a.park_name = b.park_name AS is_merged, abs(a.x - b.x) + abs(a.y - b.y) AS metres
            FROM places a JOIN places b ON a.nom_parc < b.nom_parc
        )
        SELECT avg((metres < 500)::INT) FILTER (is_merged), avg(is_merged::INT) FILTER (metres < 20)
        FROM pairs
        """).fetchall()[0]
    assert precision >= 0.98
    assert recall >= 0.8


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_master_list_has_one_row_per_name_and_preserves_tree_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    master = names.park_master_list(spark, data_dir)
    sql = "SELECT nom_parc, count(*) FROM treatments WHERE nom_parc <> '' GROUP BY 1 ORDER BY 1"
    expected_counts = connect_duckdb(data_dir).sql(sql).fetchall()
    assert (
        sorted(collect_tuples(master.select("nom_parc", "n_trees"))) == expected_counts
    )
    by_park = master.filter("park_name IS NOT NULL").groupBy(
        "park_name", "n_names", "park_trees"
    )
    for _, n_names, park_trees, *recomputed in collect_tuples(
        by_park.agg(F.count("*"), F.sum("n_trees"))
    ):
        assert [n_names, park_trees] == recomputed


def test_resolved_park_reports_reconcile_with_source_counts(spark, awkward_dir):
    reports = defaultdict(list)
    lines = collect_tuples(names.resolved_park_reports(spark, awkward_dir))
    for campaign, report, _, line in sorted(lines):
        reports[campaign, report].append(line)
    sql = (
        "SELECT campaign, count(*), count(DISTINCT nom_parc) FROM treatments GROUP BY 1"
    )
    for campaign, n_trees, n_names in connect_duckdb(awkward_dir).sql(sql).fetchall():
        counts = dict(
            line.rsplit(",", 1) for line in reports[campaign, "trees_per_park"]
        )
        assert reports[campaign, "tree_count"] == [str(n_trees)]
        assert reports[campaign, "park_tree_count"] == [
            str(sum(map(int, counts.values())))
        ]
        assert reports[campaign, "distinct_parks"] == sorted(counts) == list(counts)
        assert 0 < len(counts) < n_names


def test_similar_names_pair_only_when_boroughs_match_or_either_is_null(spark):
    boroughs = {"A": "North", "B": "North", "C": "South", "D": None, "E": None}
    rows = [
        (f"MARRONNIER{name}", (True, name, borough))
        for name, borough in boroughs.items()
    ]
    schema = "core string, leader struct<is_unofficial boolean, nom_parc string, borough string>"
    pairs = collect_tuples(
        _pair_similar_representatives(materialize(spark.createDataFrame(rows, schema)))
    )
    excluded_pairs = {"AC", "CA", "BC", "CB"}
    assert {a + b for a, b in pairs} == {
        a + b for a in boroughs for b in boroughs
    } - excluded_pairs


@pytest.mark.usefixtures("any_size")
def test_resolve_counts_evaluates_input_once_for_any_master_list_size(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    def stringify_and_count(number):
        udf_calls.add(1)
        return str(number)

    name_col = F.udf(stringify_and_count, useArrow=False)("id").alias("nom_parc")
    counts = spark.range(3).select(
        F.lit(2016).alias("campaign"), name_col, F.lit(2).alias("n_trees")
    )
    master = spark.createDataFrame(
        [("0", "A"), ("1", "A")], "nom_parc string, park_name string"
    )
    assert set(collect_tuples(resolve_counts(counts, master))) == {
        (2016, "A", 4),
        (2016, None, 2),
    }
    assert udf_calls.value == 3
