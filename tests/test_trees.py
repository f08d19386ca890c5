"""Test tree-level and park history analyses against hand-computed expected rows."""

from arbortally.plans.archived_reports import build_park_history
from arbortally.plans.trees import find_omitted_park_names, find_trees_due
from tests.support import collect_tuples


def _create_treatments_df(spark, histories):
    rows = [
        (tree_id, *treatment)
        for tree_id, history in histories.items()
        for treatment in history
    ]
    return spark.createDataFrame(rows, "tree_id bigint, campaign int, nom_parc string")


def test_missing_park_name_is_inferred_from_nearest_campaign(spark):
    histories = {
        1: [(2014, "OLD"), (2014, None), (2016, "NEW")],
        2: [(2010, "OLD"), (2014, ""), (2014, None), (2015, "NEW")],
        3: [(2011, "FAR"), (2013, "NEAR"), (2014, None), (2016, "LATE")],
        4: [(2014, None)],
        None: [(2014, None), (2014, "OLD")],
    }
    actual = collect_tuples(
        find_omitted_park_names(_create_treatments_df(spark, histories))
    )
    assert sorted(actual) == [(2014, "NEAR", 0, 1), (2014, "OLD", 2, 3)]


def test_trees_due_are_grouped_by_latest_park(spark):
    histories = {
        1: [(2013, "OLD"), (2015, "NEW"), (2015, "NEW")],
        2: [(2012, "NEW"), (2014, None)],
        3: [(2016, "NEW")],
        4: [(2015, None), (2017, "TOO LATE")],
        5: [(2016, "PROTECTED")],
        None: [(2015, "NEW")],
    }
    actual = collect_tuples(
        find_trees_due(_create_treatments_df(spark, histories), 2017)
    )
    assert set(actual) == {("NEW", 1, 1, 1), (None, 1, 0, 0)}


def test_park_history_sums_editions_and_prefers_records_over_archive(spark):
    lines = [
        (1, 2009, "counts", "A, B,3"),
        (1, 2009, "counts", "A, B,9"),
        (1, 2009, "top", "C,1"),
    ]
    lines += [(2, 2009, "counts", "A, B,4"), (2, 2009, "counts", "C,?")]
    lines += [(3, 2011, "counts", "A, B,8")]
    archive = spark.createDataFrame(
        [(*line, line_no) for line_no, line in enumerate(lines, 1)],
        "edition_id bigint, campaign int, report string, line string, line_no bigint",
    )
    treatments = _create_treatments_df(
        spark, {1: [(2011, "A, B"), (2011, "A, B"), (2012, None)]}
    )
    actual = collect_tuples(build_park_history(archive, treatments))
    assert sorted(actual) == [
        ("A, B", 2009, 7, "archive"),
        ("A, B", 2011, 2, "records"),
    ]
