import random
from collections import Counter

import pytest

from arbortally.operators import counts, profiles
from arbortally.operators.overlap import common_keys, period_overlap
from tests.awkward_data import NAMES
from tests.support import collect_multiset, collect_tuples


def _create_keys_df(spark, keys):
    rows = list(enumerate(keys))
    return spark.createDataFrame(rows, "id int, `park.name` string").repartition(3)


@pytest.mark.parametrize("seed", range(3))
def test_operators_match_python_reference(spark, seed):
    rng = random.Random(seed)
    keys, other_keys = (rng.choices([*NAMES, None, ""], k=size) for size in (120, 25))
    df = _create_keys_df(spark, keys)
    other_df = _create_keys_df(spark, other_keys)
    expected = Counter(filter(None, keys))
    expected_top = sorted(expected.items(), key=lambda entry: (-entry[1], entry[0]))[
        :10
    ]

    assert collect_tuples(counts.row_count(df)) == [(120,)]
    assert collect_tuples(counts.present_count(df, "park.name")) == [
        (expected.total(),)
    ]
    assert collect_multiset(counts.distinct_keys(df, 1)) == Counter(
        (key,) for key in expected
    )
    assert collect_multiset(counts.key_counts(df, 1)) == Counter(expected.items())
    assert collect_tuples(counts.top_keys(df, 1)) == [
        (*entry, i) for i, entry in enumerate(expected_top, 1)
    ]
    expected_common = Counter((key,) for key in expected.keys() & other_keys)
    for method in ("intersect", "join"):
        assert collect_multiset(common_keys(df, other_df, 1, method)) == expected_common
        assert (
            collect_multiset(common_keys(other_df, df, "park.name", method))
            == expected_common
        )


def test_numeric_key_is_missing_only_when_null(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (None,)], "tag int")
    assert collect_tuples(counts.top_keys(df, "tag")) == [
        (0, 1, 1),
        (9, 1, 2),
        (10, 1, 3),
    ]


def test_common_keys_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="method"):
        common_keys(
            _create_keys_df(spark, ["a"]), _create_keys_df(spark, ["a"]), 1, "merge"
        )


def test_top_values_breaks_ties_using_column_type_ordering(spark):
    df = spark.createDataFrame(
        [(9, "9"), (10, "10"), (None, "")], "number int, text string"
    )
    assert sorted(collect_tuples(profiles.top_values(df, ["number", "text"], k=1))) == [
        ("number", 1, "9", 1),
        ("text", 1, "10", 1),
    ]


def test_period_overlap_includes_empty_and_disjoint_periods(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, None), (3, ""), (2, None)]
    overlap_df = period_overlap(
        spark.createDataFrame(rows, "year int, key string"), "year", "key"
    )
    assert sorted(collect_tuples(overlap_df)) == [
        (1, 2, 2, 1, 1),
        (1, 3, 2, 0, 0),
        (2, 3, 1, 0, 0),
    ]
