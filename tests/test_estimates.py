"""Compare estimates with exact results on edge-case data and data exceeding every sketch's capacity."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arbortally.jobs.distinct_sketches import DistinctSketches
from arbortally.queries import estimates
from arbortally.sources.tables import read_table, table_path
from tests.support import collect_multiset, session_settings, collect_tuples


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng, n_rows = np.random.default_rng(4), 450_000
    names = np.where(
        rng.random(n_rows) < 0.6,
        rng.integers(0, 200_000, n_rows),
        rng.zipf(1.3, n_rows),
    )
    data = {
        "campaign": rng.integers(2014, 2017, n_rows, dtype="int32"),
        "borough": rng.choice(["a", "b"], n_rows),
        "nom_parc": names.astype(str),
        "tree_id": rng.integers(0, 400_000, n_rows),
    }
    folder = str(tmp_path_factory.mktemp("crowded"))
    pq.write_table(
        pa.table(data), table_path(folder, "treatments"), row_group_size=40_000
    )
    return folder


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request, spark, monkeypatch):
    monkeypatch.setattr("arbortally.operators.sketches._PARTITIONS_PER_MERGE", 3)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500_000}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    columns = ["campaign", "borough", "nom_parc", "tree_id"]
    data = pq.read_table(
        table_path(data_dir, "treatments"), columns=columns
    ).to_pydict()
    return list(zip(*data.values(), strict=True))


def _distinct_non_empty(values):
    return set(values) - {None, ""}


def test_distinct_counts(spark, data_dir, rows):
    groups = defaultdict(list, {(0, None, None): rows})
    for row in rows:
        groups[1, row[0], None].append(row)
        groups[2, row[0], row[1]].append(row)
    actual = collect_tuples(estimates.approx_distinct_counts(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for *group_key, est_parks, est_trees in actual:
        for estimate, column_index in ((est_parks, 2), (est_trees, 3)):
            exact = len(
                _distinct_non_empty(
                    row[column_index] for row in groups[tuple(group_key)]
                )
            )
            assert abs(estimate - exact) <= 0.03 * exact


def test_sketches_merge_across_overlapping_batches(spark, tmp_path, awkward_dir):
    treatments_df = read_table(spark, awkward_dir, "treatments")
    sketches = DistinctSketches(spark, str(tmp_path))
    sketches.add(treatments_df.filter("tree_id < 200"))
    sketches.add(treatments_df.filter("tree_id > 100 OR tree_id IS NULL"))
    assert collect_multiset(sketches.estimates()) == collect_multiset(
        estimates.approx_distinct_counts(spark, awkward_dir)
    )


def test_frequent_parks(spark, data_dir, rows):
    exact = Counter(name for _, _, name, _ in rows if name)
    n = exact.total()
    actual = sorted(collect_tuples(estimates.approx_frequent_parks(spark, data_dir)))
    assert [rank for rank, _, _ in actual] == list(range(1, len(actual) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert {name for name in exact if exact[name] >= 0.002 * n} <= {
        name for _, name, _ in actual
    }
    for _, name, estimate in actual:
        assert exact[name] >= 0.001 * n
        assert abs(estimate - exact[name]) <= 0.00025 * n


def test_campaign_overlap(spark, data_dir, rows):
    campaigns = sorted({row[0] for row in rows})
    expected = {}
    for key, column_index in (("nom_parc", 2), ("tree_id", 3)):
        key_sets = {
            c: _distinct_non_empty(row[column_index] for row in rows if row[0] == c)
            for c in campaigns
        }
        for a, b in combinations(campaigns, 2):
            expected[key, a, b] = len(key_sets[a] | key_sets[b]), len(
                key_sets[a] & key_sets[b]
            )
    actual = collect_tuples(estimates.approx_campaign_overlap(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(expected.keys())
    for *pair_key, est_union, est_common in actual:
        exact_union, exact_common = expected[tuple(pair_key)]
        assert (
            max(abs(est_union - exact_union), abs(est_common - exact_common))
            <= 0.03 * exact_union
        )
        assert 0 <= est_common <= est_union


def test_common_parks(spark, data_dir, rows):
    parks_2015 = {name for campaign, _, name, _ in rows if campaign == 2015}
    counts_2016 = Counter(
        name for campaign, _, name, _ in rows if campaign == 2016 and name
    )
    actual = dict(collect_tuples(estimates.approx_common_parks(spark, data_dir)))
    assert actual.items() <= counts_2016.items()
    assert counts_2016.keys() & parks_2015 <= actual.keys()
    assert (
        len(actual.keys() - parks_2015)
        <= 0.002 * len(counts_2016.keys() - parks_2015) + 1
    )


def test_park_size_quantiles(spark, data_dir, rows):
    sizes = defaultdict(list)
    for (campaign, _), n in Counter((row[0], row[2]) for row in rows if row[2]).items():
        sizes[campaign].append(n)
    actual = sorted(
        collect_tuples(estimates.approx_park_size_quantiles(spark, data_dir))
    )
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in actual] == [
        (c, pct) for c in sorted(sizes) for pct in percentiles
    ]
    for campaign, pct, estimate in actual:
        ranked_sizes = enumerate(sorted(sizes[campaign]), 1)
        n = len(sizes[campaign])
        assert estimate in {
            size
            for rank, size in ranked_sizes
            if abs(rank - n * pct / 100) <= n / 1000 + 1
        }
