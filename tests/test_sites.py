import math
import random
from collections import Counter
from itertools import combinations

import pytest

from arbortally import settings
from arbortally.operators.tiles import precluster_points
from arbortally.plans.sites import cluster_treatment_sites
from tests.support import find_connected_components, collect_tuples

SCHEMA = "campaign int, x double, y double, nom_parc string"


def _expected_sites(rows, campaign):
    points = [row[1:] for row in rows if row[0] == campaign]
    points = [
        row
        for row in points
        if all(v is not None and math.isfinite(v) for v in row[:2])
    ]
    deltas = (
        (a, b, points[a][0] - points[b][0], points[a][1] - points[b][1])
        for a, b in combinations(range(len(points)), 2)
    )
    edges = [(a, b) for a, b, dx, dy in deltas if dx * dx + dy * dy <= 900]
    sites = []
    for component in find_connected_components(range(len(points)), edges):
        park_counts = Counter(points[n][2] for n in component if points[n][2])
        main_park = min(
            park_counts, key=lambda name: (-park_counts[name], name), default=None
        )
        sites.append(
            (
                *min(points[n][:2] for n in component),
                len(component),
                park_counts.total(),
                main_park,
            )
        )
    sites.sort(key=lambda site: (-site[2], site[:2]))
    return [(campaign, rank, *site) for rank, site in enumerate(sites, 1)]


def test_sites_match_brute_force_clustering(spark):
    rng = random.Random(5)
    points = [(rng.uniform(-200, 200), rng.uniform(-200, 200)) for _ in range(200)]
    points += points[:20] + [
        (1000.0, 0.0),
        (1018.0, 24.0),
        (1048.000001, 24.0),
        (-0.0, 0.0),
    ]
    points += [
        (1e300, 0.0),
        (1e300, 30.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (None, 1.0),
    ]
    # Two pairs of dense diagonal lines spaced just beyond the radius; one point bridges one pair.
    for start, bridge_points in ((2000, []), (3000, [(3000 + 21.1 + 1, -21.1 + 1)])):
        offsets = [n / 50 for n in range(100)]
        points += [
            (start + d + t, t - d) for t in offsets for d in (0, 21.3)
        ] + bridge_points
    rows = [(2015, *point, rng.choice(["A", "B", "", None])) for point in points]
    rows += [(2016, *point, None) for point in points[:50]]
    actual = collect_tuples(
        cluster_treatment_sites(spark.createDataFrame(rows, SCHEMA))
    )
    assert sorted(actual) == _expected_sites(rows, 2015) + _expected_sites(rows, 2016)


def test_empty_input_returns_no_sites(spark):
    assert cluster_treatment_sites(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("rows_per_task", [1_000_000, 150])
def test_sites_span_tile_boundaries_regardless_of_task_size(spark, rows_per_task):
    rng = random.Random(6)
    points = [(rng.uniform(-250, 250), rng.uniform(-250, 250)) for _ in range(350)]
    points += [
        (2400 + rng.uniform(-150, 150), 2400 + rng.uniform(-150, 150))
        for _ in range(120)
    ]
    points += [(18.0 * n, 2400 - 24.0 * n) for n in range(-20, 200)]
    rows = [
        (2015, *point, rng.choice(["A", "B", None])) for point in points + points[::7]
    ]
    rows += [(2016, *point, "C") for point in points[::2]]
    with settings.overridden(spark, {settings.ROWS_PER_TASK: rows_per_task}):
        actual = collect_tuples(
            cluster_treatment_sites(spark.createDataFrame(rows, SCHEMA))
        )
    assert sorted(actual) == _expected_sites(rows, 2015) + _expected_sites(rows, 2016)


def test_dense_grid_edge_count_scales_with_tiles_not_cells(spark):
    grid = spark.range(90_000).selectExpr(
        "id % 300 * 15D AS x", "(id div 300) * 15D AS y"
    )
    points, edges = precluster_points(grid, [], 30.0, "n")
    assert collect_tuples(points.selectExpr("sum(n)", "count(DISTINCT cell)")) == [
        (90_000, 4)
    ]
    assert edges.toDF("a", "b").filter("a != b").distinct().count() <= 6
