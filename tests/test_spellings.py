"""Test the edit-distance queries against a brute-force pairwise comparison of names."""

from collections import Counter
from itertools import combinations

import pytest

from arbortally.queries import names
from tests.support import (
    collect_multiset,
    find_connected_components,
    connect_duckdb,
    edit_distance,
    may_be_within_edit_distance,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_duckdb_counts(data_dir, predicate="true"):
    sql = f"SELECT nom_parc, count(*) FROM treatments WHERE nom_parc <> '' AND {predicate} GROUP BY 1"
    return dict(connect_duckdb(data_dir).sql(sql).fetchall())


def test_near_common_parks(spark, data_dir):
    previous_counts = _query_duckdb_counts(data_dir, "campaign = 2015")
    expected = Counter()
    for new_name in (
        _query_duckdb_counts(data_dir, "campaign = 2016").keys()
        - previous_counts.keys()
    ):
        distances = {
            name: edit_distance(new_name, name)
            for name in previous_counts
            if may_be_within_edit_distance(new_name, name, 2)
        }
        expected.update(
            (new_name, name, d, d == min(distances.values()))
            for name, d in distances.items()
        )
    assert collect_multiset(names.near_common_parks(spark, data_dir)) == expected


def test_typo_clusters(spark, data_dir):
    counts = _query_duckdb_counts(data_dir)
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if may_be_within_edit_distance(a, b, 1)
    ]
    expected = Counter()
    for cluster in find_connected_components(counts, edges):
        canonical_name = min(cluster, key=lambda name: (-counts[name], name))
        cluster_summary = (
            canonical_name,
            len(cluster),
            sum(counts[name] for name in cluster),
        )
        expected.update((name, counts[name], *cluster_summary) for name in cluster)
    assert collect_multiset(names.park_typo_clusters(spark, data_dir)) == expected
