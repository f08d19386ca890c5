"""Connected components by randomised contraction.

Each pass ranks the nodes with a new hash, assigns each node a top-ranked representative from its
neighbourhood, and merges nodes that share a representative. The graph shrinks by a constant factor
per pass, so even a long path takes a logarithmic number of passes, each cheaper than the last. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.

The final passes would launch many jobs over very little data, so once the measured edge count is
within the per-task row limit, the remaining graph is solved in a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally import settings
from arbortally.operators.joins import lookup_join
from arbortally.scratch import Measured, materialize


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add a component label that two rows share if and only if their nodes are connected.

    `links` is a two-column undirected edge list. The label is one of the component's nodes.
    """
    edges = materialize(_normalize_edges(links))
    mappings_by_pass: list[Measured] = []
    while edges.n_rows > settings.rows_per_task(df.sparkSession):
        mapping = materialize(
            _pick_representatives(edges.frame, seed=len(mappings_by_pass))
        )
        mappings_by_pass.append(mapping)
        contracted = _relabel(_relabel(edges.frame, "a", mapping), "b", mapping)
        edges = materialize(_normalize_edges(contracted.select("a", "b")))
    if edges.n_rows:
        mappings_by_pass.append(materialize(_pick_roots(edges.frame)))

    labelled = df.withColumn(output_col, F.col(node_col))
    if not mappings_by_pass:
        return labelled
    # Compose the mappings in reverse so each join is no larger than its own pass.
    composed = mappings_by_pass.pop()
    for mapping in reversed(mappings_by_pass):
        composed = materialize(_relabel(mapping.frame, "pick", composed))
    return _relabel(labelled, output_col, composed)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each 0-based node id to the smallest id in its component, in memory within one task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _normalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its top-ranked neighbour, taking a second hop if that improves the rank.

    The first hop is unconditional so that a hub and all its leaves contract in a single pass.
    """

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    best_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min_by("neighbour", rank("neighbour")).alias("pick"))
    )
    improves_rank = F.struct(rank("pick"), "pick") < F.struct(rank("node"), "node")
    second_hops = best_neighbours.shrink(lambda df: df.filter(improves_rank))
    return _relabel(best_neighbours.frame, "pick", second_hops)


def _pick_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root (`pick`). The edges must fit in one task."""

    def find_roots(table: pa.Table) -> pa.Table:
        endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
        keys = pa.chunked_array(table["a_key"].chunks + table["b_key"].chunks)
        ranks = pc.rank(keys, tiebreaker="dense").to_numpy()
        _, indices, node_ids = np.unique(ranks, return_index=True, return_inverse=True)
        roots = local_connected_components(len(indices), *np.split(node_ids, 2))
        return pa.table(
            {"node": endpoints.take(indices), "pick": endpoints.take(indices[roots])}
        )

    # Nodes may be structs, which Arrow cannot rank, so rank their JSON representations instead.
    keyed = edges.withColumns(
        {f"{side}_key": F.to_json(F.array(side)) for side in "ab"}
    )
    return (
        keyed.coalesce(1)
        .groupBy()
        .applyInArrow(find_roots, edges.toDF("node", "pick").schema)
    )


def _relabel(df: DataFrame, column: str, mapping: Measured) -> DataFrame:
    joined = lookup_join(
        df, mapping.renamed({"node": column, "pick": "_pick"}), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_pick", column)).select(*df.columns)
