"""Distance-based pre-clustering of points within square tiles, before any join.

Links between cells multiply with point density, but nearly all are local. Each task therefore finds
the connected components within its tiles and collapses each to a representative point. Tiles
overlap by a halo wider than `max_distance`, and only components that meet in a halo need a link.
Tiles too large for one task fall back to `proximity.cell_links`, which distributes the work.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbortally import settings
from arbortally.functions.keys import total
from arbortally.operators.components import local_connected_components
from arbortally.operators.joins import lookup_join
from arbortally.operators.proximity import FORWARD_NEIGHBOURS, cell_links, grid_cell
from arbortally.scratch import materialize

# In cells. Points within `max_distance` are at most one halo width apart along either axis.
_TILE_SIDE = 128
_HALO_WIDTH = 2
# Row stride for cell IDs, large enough that a neighbour's ID never falls in another tile.
_TILE_STRIDE = 8 * _TILE_SIDE
_TILE_COLUMNS = ("_tile_i", "_tile_j")
# Small tiles are processed together, in buckets of about this many rows.
_ROWS_PER_BUCKET = 50_000
# Maximum pair count for comparing two point sets by brute force, and the pairs per batch.
_MAX_BRUTE_FORCE_PAIRS = 4096
_PAIR_BATCH_SIZE = 1 << 18


def precluster_points(
    df: DataFrame, group_cols: Sequence[str], max_distance: float, count_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return representative points and the cell links needed to complete their components.

    Each row's finite `x` and `y` are replaced by a point in the same component that is no greater
    in (`x`, `y`) order. Resulting duplicates may be merged, with their count in `count_col`, and
    each row is assigned its `cell`. Each group in `group_cols` is clustered independently.
    """
    spark = df.sparkSession
    tile_cols = [*group_cols, *_TILE_COLUMNS]
    tiled_df = _assign_tiles(df, max_distance, count_col)
    is_dense = F.col("count") > settings.rows_per_task(spark)
    tile_sizes = materialize(
        tiled_df.groupBy(*tile_cols).count(),
        n_points=total("count"),
        any_crowded=F.some(is_dense),
    )
    dense_df = None
    if tile_sizes.metrics["any_crowded"]:
        dense_tiles = materialize(tile_sizes.frame.filter(is_dense).drop("count"))
        dense_df, tiled_df = (
            lookup_join(tiled_df, dense_tiles, tile_cols, how)
            for how in ("left_semi", "left_anti")
        )

    columns = df.columns
    n_buckets = tile_sizes.metrics["n_points"] // _ROWS_PER_BUCKET + 1
    halo_cols = {
        f"_{axis}": F.when(F.col("_in_seam"), F.col(f"_{axis}")) for axis in "ij"
    }
    schema = (
        tiled_df.withColumns(halo_cols).select(*columns, *halo_cols, count_col).schema
    )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _cluster_bucket(bucket, tile_cols, columns, max_distance, count_col)

    bucketed_df = tiled_df.withColumn(
        "_bundle", F.pmod(F.xxhash64(*tile_cols), F.lit(n_buckets))
    )
    points_df = bucketed_df.groupBy("_bundle").applyInArrow(process_bucket, schema)
    if dense_df is not None:
        deduplicated_df = (
            dense_df.withColumns(halo_cols)
            .groupBy(*columns, *halo_cols)
            .agg(F.sum(count_col).alias(count_col))
        )
        dense_df = materialize(deduplicated_df).frame
        points_df = points_df.unionByName(dense_df)
    points_df = materialize(points_df).frame.withColumn(
        "cell", grid_cell(group_cols, max_distance)
    )
    min_cell = F.min("cell").over(Window.partitionBy(*halo_cols, *group_cols))
    links_df = points_df.filter(F.isnotnull("_i")).select(
        "cell", min_cell.alias("other")
    )
    if dense_df is not None:
        links_df = links_df.union(
            cell_links(
                dense_df.withColumn("cell", grid_cell(group_cols, max_distance)),
                max_distance,
            )
        )
    return points_df.filter(F.col(count_col) > 0).drop(*halo_cols), links_df


def _assign_tiles(df: DataFrame, max_distance: float, count_col: str) -> DataFrame:
    """Assign each row to its primary tile (count 1) and up to three tiles' halos (count 0)."""

    def get_tile_index(cell_index: Column) -> Column:
        # Unlike `floor`, this works beyond the range of a 64-bit integer.
        return F.rint((cell_index - (_TILE_SIDE - 1) / 2) / _TILE_SIDE) + 0.0

    is_primary, in_halo = F.lit(True), F.lit(False)
    for axis, tile_col in zip("ij", _TILE_COLUMNS):
        df = df.withColumn(f"_{axis}", grid_cell([], max_distance)[axis])
        primary = get_tile_index(F.col(f"_{axis}"))
        previous = get_tile_index(F.col(f"_{axis}") - _HALO_WIDTH)
        tiles = F.when(primary == previous, F.array(primary)).otherwise(
            F.array(primary, previous)
        )
        df = df.withColumn(tile_col, F.explode(tiles))
        is_primary = is_primary & (F.col(tile_col) == primary)
        in_halo = in_halo | (primary != previous)
    return df.withColumns({count_col: is_primary.cast("bigint"), "_in_seam": in_halo})


def _cluster_bucket(
    bucket: pa.Table,
    tile_cols: Sequence[str],
    columns: Sequence[str],
    max_distance: float,
    count_col: str,
) -> pa.Table:
    """Collapse rows onto their component's minimum point; halo rows keep their original cell."""
    cell_ids = _factorize(bucket, tile_cols)
    for cell_col, tile_col in zip(("_i", "_j"), _TILE_COLUMNS):
        offsets = bucket[cell_col].to_numpy() - bucket[tile_col].to_numpy() * _TILE_SIDE
        cell_ids = cell_ids * _TILE_STRIDE + offsets.astype(np.int64)
    # Encode points as complex numbers, which sort by x and then y.
    points = (
        np.column_stack([bucket[axis].to_numpy() for axis in "xy"])
        .astype(float)
        .view(complex)
    )
    root_indexes = _find_component_roots(cell_ids, points.ravel(), max_distance)
    output_cols = {name: bucket[name] for name in columns}
    output_cols |= {axis: bucket[axis].take(root_indexes) for axis in "xy"}
    is_interior = ~bucket["_in_seam"].to_numpy()
    output_cols |= {
        name: pa.array(bucket[name].to_numpy(), mask=is_interior)
        for name in ("_i", "_j")
    }
    groups = pa.table({**output_cols, count_col: bucket[count_col]}).group_by(
        list(output_cols), use_threads=False
    )
    return groups.aggregate([(count_col, "sum")]).rename_columns(
        {f"{count_col}_sum": count_col}
    )


def _factorize(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Encode each distinct combination of column values as a 0-based integer ID."""
    group_ids = np.zeros(len(table), np.int64)
    for name in columns:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        combined = pa.array(group_ids * len(table) + codes.to_numpy())
        group_ids = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return group_ids


def _find_component_roots(
    cell_ids: np.ndarray, points: np.ndarray, max_distance: float
) -> np.ndarray:
    """Return, for each point, the index of the minimum point in its connected component."""
    order = np.lexsort((points.imag, points.real, cell_ids))
    points = points[order]
    unique_ids, starts, sizes = np.unique(
        cell_ids[order], return_index=True, return_counts=True
    )
    min_points, pairs = points[starts], []
    for i, j in FORWARD_NEIGHBOURS:
        neighbour_ids = unique_ids + i * _TILE_STRIDE + j
        positions = unique_ids.searchsorted(neighbour_ids)
        matches = np.flatnonzero(
            unique_ids.take(positions, mode="clip") == neighbour_ids
        )
        pairs.append([matches, positions[matches]])
    a, b = np.concatenate(pairs, axis=1)

    # In dense regions, comparing one point per cell finds nearly all connections.
    is_linked = _is_close(min_points[a] - min_points[b], max_distance)
    roots = local_connected_components(len(unique_ids), a[is_linked], b[is_linked])
    is_unresolved = roots[a] != roots[b]
    a, b = a[is_unresolved], b[is_unresolved]
    is_linked = _have_close_pairs(
        points, starts[a], sizes[a], starts[b], sizes[b], max_distance
    )
    roots = local_connected_components(
        len(unique_ids), roots[a[is_linked]], roots[b[is_linked]]
    )[roots]

    cell_order = min_points.argsort()
    min_ranks = np.full(len(unique_ids), len(unique_ids))
    np.minimum.at(min_ranks, roots[cell_order], np.arange(len(unique_ids)))
    root_indexes = np.empty_like(order)
    root_indexes[order] = order[starts[cell_order[min_ranks[roots]]]].repeat(sizes)
    return root_indexes


def _have_close_pairs(
    points: np.ndarray,
    starts_a: np.ndarray,
    n_a: np.ndarray,
    starts_b: np.ndarray,
    n_b: np.ndarray,
    max_distance: float,
) -> np.ndarray:
    """Check each pair of `points` slices, given by start and length, for a close pair of points."""
    n_pairs = n_a * n_b
    is_linked = np.zeros(len(starts_a), bool)
    brute_force_ids = np.flatnonzero(n_pairs <= _MAX_BRUTE_FORCE_PAIRS)
    for batch in np.split(
        brute_force_ids,
        np.flatnonzero(np.diff(n_pairs[brute_force_ids].cumsum() // _PAIR_BATCH_SIZE)),
    ):
        lengths = n_pairs[batch]
        slice_ids = batch.repeat(lengths)
        pair_offsets = np.arange(len(slice_ids)) - (lengths.cumsum() - lengths).repeat(
            lengths
        )
        offsets_a, offsets_b = np.divmod(pair_offsets, n_b[slice_ids])
        is_linked[
            slice_ids[
                _is_close(
                    points[starts_a[slice_ids] + offsets_a]
                    - points[starts_b[slice_ids] + offsets_b],
                    max_distance,
                )
            ]
        ] = True
    for i in np.flatnonzero(n_pairs > _MAX_BRUTE_FORCE_PAIRS):
        is_linked[i] = _has_close_pair_by_bisection(
            points[starts_a[i] :][: n_a[i]],
            points[starts_b[i] :][: n_b[i]],
            max_distance,
        )
    return is_linked


def _has_close_pair_by_bisection(
    points_a: np.ndarray, points_b: np.ndarray, max_distance: float
) -> bool:
    """Bisect the larger set until bounding boxes rule out a close pair or brute force is cheap."""
    stack = [(np.unique(points_a), np.unique(points_b))]
    while stack:
        a, b = sorted(stack.pop(), key=len)
        axes = ((a.real, b.real), (a.imag, b.imag))
        gaps = [max(p.min() - q.max(), q.min() - p.max(), 0) for p, q in axes]
        if not _is_close(complex(*gaps), max_distance):
            continue
        if len(a) * len(b) > _MAX_BRUTE_FORCE_PAIRS:
            split_coords = max(b.real, b.imag, key=np.ptp)
            stack += [
                (a, half) for half in np.array_split(b[split_coords.argsort()], 2)
            ]
        elif _is_close(a[:, None] - b, max_distance).any():
            return True
    return False


def _is_close(
    differences: np.ndarray | complex, max_distance: float
) -> np.ndarray | bool:
    dx, dy = differences.real, differences.imag
    return dx * dx + dy * dy <= max_distance * max_distance
