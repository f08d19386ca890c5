import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from arbortally.operators import ordering
from tests.support import session_settings, collect_tuples

pytestmark = pytest.mark.usefixtures("any_size")

_RNG = random.Random(5)
ROWS = [
    (_RNG.choice(["hot"] * 6 + ["", "é", None]), i, _RNG.randrange(9))
    for i in range(400)
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, "team string, id int, n int").repartition(5)


def _sort_columns():
    return [-F.col("n"), "id"]


def _expected_row_numbers_by_team():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), -row[2], row[1]))
    teams = groupby(sorted_rows, key=lambda row: row[0])
    return {
        (*row, row_number)
        for _, rows in teams
        for row_number, row in enumerate(rows, 1)
    }


def test_with_row_number_returns_numbered_rows_in_sort_order(table):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    numbered = ordering.with_row_number(table, _sort_columns(), "place")
    assert collect_tuples(numbered) == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_running_sums_continue_across_range_partitions(table):
    running_sums = ordering.with_row_number(table, ["id"], "place", {"so_far": "n"})
    expected = list(enumerate(accumulate(n for *_, n in ROWS), 1))
    assert sorted(collect_tuples(running_sums.select("place", "so_far"))) == expected


def test_row_numbers_restart_per_group_including_null_key(table):
    numbered = ordering.with_row_number_per_group(
        table, ["team"], _sort_columns(), "place"
    )
    assert set(collect_tuples(numbered)) == _expected_row_numbers_by_team()


@pytest.mark.parametrize("window_limit", [1000, -1])
def test_top_k_per_group_with_and_without_window_group_limit(
    spark, table, window_limit
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": window_limit}
    ):
        top_rows = collect_tuples(
            ordering.top_k_per_group(table, ["team"], _sort_columns(), 3)
        )
    assert set(top_rows) == {
        row for row in _expected_row_numbers_by_team() if row[-1] <= 3
    }


def test_top_k_handles_fewer_than_k_rows(table):
    assert [
        row[1::2]
        for row in collect_tuples(ordering.top_k(table.filter("id < 2"), ["id"], 10))
    ] == [
        (0, 1),
        (1, 2),
    ]
    assert collect_tuples(ordering.top_k(table.filter("id < 0"), ["id"], 10)) == []
