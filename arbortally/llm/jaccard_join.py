"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one node, so any number of exact duplicates costs one row.
2. Nodes are shuffled by band hash. Two nodes that share a bucket form a candidate pair.
3. Nearby candidates are partitioned into cells of bounded size. Two cells that share a bucket form
   a tile, and a text is replicated once to each tile in which it has a candidate match.
4. Each tile verifies its candidate pairs against their full n-gram sets.

Every pair belongs to exactly one tile, so no bucket is capped and no link is counted twice. Pairs
are never materialized as rows: a tile returns one row per text. Counting the links among m near
duplicates takes m * m comparisons, which are distributed evenly across many tasks.

Deduplication needs the similarity classes but not the link counts. In that case, the cells of a
dense cluster (`crowd`) are first compared with their neighbours in a ring, and texts connected by
that pass are not compared again. The classes are the same, but the cost is linear in m.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm.frames import pack_rows, text_key, text_or_empty, unpack_rows
from arbortally.llm.minhash import Banding, PackedSets, ngram_sets, intersection_sizes
from arbortally.llm.text_arrays import (
    iter_blocks,
    list_array,
    map_texts,
    to_python_strings,
    struct_array,
)
from arbortally.operators.components import local_connected_components, with_component
from arbortally.operators.joins import lookup_join, with_group_totals
from arbortally.operators.ordering import top_k_per_group
from arbortally.scratch import (
    Measured,
    materialize,
    minimize_disk_usage,
    steps_of_about,
)

# N-grams per cell slot. Longer texts use more slots, which also bounds a cell's size in bytes.
_NGRAMS_PER_PLACE = 512
# Up to this many cells, an all-pairs comparison costs no more than a ring pass plus a second pass.
_FEW_CELLS = 4
# Sentinel `crowd` for texts not known to be in a dense cluster. Node ids are never negative.
_NO_CROWD = -1


def assign_similarity_classes(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    cell_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates into classes, adding `class_id`, `class_size` and `n_links` to each row.

    Two rows are linked if the n-gram sets of their full texts have a Jaccard similarity of at least
    `threshold`. A class is a connected component, identified by its minimum id. There are no false
    positives. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. `cell_size` is the number of texts on each side of a tile.

    A text shorter than `ngram` words is linked only to texts with the same words, so null, empty
    and blank texts form one class. Duplicate rows are linked to each other. A class with only null
    ids has a null `class_id`. Empty input produces empty output, and existing columns with the
    same names are overwritten.
    """
    texts = _keyed_texts(docs, doc_id, text)
    classes = _classes(texts, ngram, threshold, recall, cell_size, all_links=True)
    packed = pack_rows(docs, text_key=text_key(text), own_id=named(doc_id))
    return unpack_rows(
        lookup_join(packed, classes, ["text_key"], "left"),
        class_id=F.coalesce("class_id", "own_id"),
        class_size=F.coalesce("class_size", F.lit(1)),
        n_links=F.coalesce("n_links", F.lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    cell_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per similarity class (see `assign_similarity_classes`).

    The row with the minimum id is kept; a null id is chosen only if the class has no other. Ties
    are broken by text digest, and only one of any exact duplicate rows is kept.
    """
    texts = _keyed_texts(docs, doc_id, text)
    classes = _classes(texts, ngram, threshold, recall, cell_size, all_links=False)
    packed = pack_rows(docs, text_key=text_key(text), own_id=named(doc_id))
    singletons = lookup_join(packed, classes, ["text_key"], "left_anti")
    min_id_rows = lookup_join(packed, classes, ["text_key"]).filter(
        "own_id <=> class_id"
    )
    representatives = top_k_per_group(min_id_rows, ["component"], ["text_key"], 1)
    return unpack_rows(singletons.select("row").union(representatives.select("row")))


def _keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        text_key(text).alias("text_key"),
        named(doc_id).alias("doc_id"),
        text_or_empty(text).alias("text"),
    )


def _classes(
    texts: DataFrame,
    ngram: int,
    threshold: float,
    recall: float,
    cell_size: int,
    all_links: bool,
) -> Measured:
    """Return the similarity class of each distinct text that has an exact or near duplicate.

    If `all_links` is false, the classes are the same but `n_links` is only a lower bound.
    """
    if min(ngram, cell_size) < 1:
        raise ValueError("ngram and cell_size must be positive")
    banding = Banding.for_recall(threshold, recall)

    def find_links(routes: DataFrame) -> DataFrame:
        return materialize(
            _verified(_replicate_to_tiles(materialize(routes), texts), ngram, threshold)
        ).frame

    with minimize_disk_usage(texts.sparkSession):
        nodes = materialize(_build_nodes(texts, ngram, banding))
    with minimize_disk_usage(texts.sparkSession), steps_of_about(nodes.n_rows):
        candidates = _propagate_anchors(materialize(_find_candidates(nodes.frame)))
        unclustered = candidates.withColumn("crowd", F.lit(_NO_CROWD).cast("bigint"))
        assignments = materialize(
            _assign_cells(unclustered, cell_size), most_cells=F.max("n_cells")
        )
        if all_links or (assignments.metrics["most_cells"] or 0) <= _FEW_CELLS:
            links = find_links(_route_by_bucket(assignments.frame))
        else:
            ring_links = find_links(
                _route_to_adjacent_cells(
                    assignments.frame.filter(F.col("n_cells") > _FEW_CELLS)
                )
            )
            assignments = materialize(
                _assign_cells(
                    _assign_dense_clusters(assignments.frame, ring_links, cell_size),
                    cell_size,
                )
            )
            links = ring_links.union(find_links(_route_by_bucket(assignments.frame)))

        degrees = links.groupBy("node").agg(F.sum("n_near").alias("n_near"))
        n_links = F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))
        linked_nodes = (
            nodes.frame.select("node", "text_key", "first_id", "copies")
            .join(degrees, "node", "left")
            .withColumn("n_links", n_links)
            .filter(F.col("n_links") > 0)
        )
        components = with_component(
            linked_nodes, "node", links.select("node", "root"), "component"
        )
        classes = with_group_totals(
            materialize(components.drop("node", "n_near")).frame,
            ["component"],
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
        )
        return materialize(classes.drop("first_id", "copies"))


def _build_nodes(texts: DataFrame, ngram: int, banding: Banding) -> DataFrame:
    """Return one row per distinct text, with a `node` id, `copies`, `n_ngrams` and LSH `buckets`."""

    def sketch_block(block: list[str]) -> pa.Array:
        sets = ngram_sets(block, ngram)
        offsets = np.arange(len(block) + 1) * banding.bands
        return struct_array(
            n_ngrams=sets.sizes,
            buckets=list_array(offsets, banding.buckets(sets).ravel()),
        )

    sketch_col = map_texts(
        F.col("text"), sketch_block, "n_ngrams bigint, buckets array<bigint>"
    )
    return (
        texts.select("text_key", "doc_id", sketch_col.alias("sketch"))
        .groupBy("text_key", "sketch.n_ngrams", "sketch.buckets")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share `buckets`, with the minimum node id in those as `anchor`."""
    members = nodes.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "first_id"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
        .drop("n_nodes")
    )
    return (
        lookup_join(members, shared_buckets, ["bucket"])
        .groupBy("node", "text_key", "copies", "n_ngrams")
        .agg(F.min("anchor").alias("anchor"), F.collect_list("bucket").alias("buckets"))
    )


def _propagate_anchors(candidates: Measured) -> DataFrame:
    """Follow each `anchor` two more hops so that similar texts tend to share the same anchor."""
    parents = materialize(
        candidates.frame.select("node", "anchor").toDF("anchor", "parent")
    )
    df = candidates.frame
    for _ in range(2):
        df = lookup_join(df, parents, ["anchor"]).drop("anchor")
        df = df.withColumnRenamed("parent", "anchor")
    return df


def _assign_cells(candidates: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each (`anchor`, `crowd`) group into `n_cells` cells and add each text's `cell`.

    Any assignment gives the same links, but co-locating similar texts minimizes shuffle volume.
    """
    n_cells = F.ceil(_count_slots() / cell_size).alias("n_cells")
    return with_group_totals(candidates, ["anchor", "crowd"], n_cells).withColumn(
        "cell", _cell_at_offset()
    )


def _count_slots() -> Column:
    return F.sum(F.ceil(F.col("n_ngrams") / _NGRAMS_PER_PLACE))


def _cell_at_offset(offset: int = 0) -> Column:
    """Return the id of the cell `offset` positions from a text's own, in its ring of `n_cells`."""
    cell_index = F.pmod(
        F.pmod(F.xxhash64("node"), F.col("n_cells")) + offset, F.col("n_cells")
    )
    return F.xxhash64("anchor", "crowd", cell_index)


def _assign_dense_clusters(
    assignments: DataFrame, links: DataFrame, cell_size: int
) -> DataFrame:
    """Assign a `crowd` id to each connected component of `links` large enough to fill a cell."""
    candidates = assignments.drop("n_cells", "cell")
    components = with_component(
        candidates, "node", links.select("node", "root"), "crowd"
    )
    with_sizes = with_group_totals(
        components, ["crowd"], _count_slots().alias("n_places")
    )
    cluster_id = F.when(F.col("n_places") >= cell_size, F.col("crowd")).otherwise(
        _NO_CROWD
    )
    return materialize(
        with_sizes.withColumn("crowd", cluster_id).drop("n_places")
    ).frame


def _route_to_adjacent_cells(assignments: DataFrame) -> DataFrame:
    """Route each text to the two `cells` adjacent to its own in the ring."""
    cells = F.array(_cell_at_offset(-1), _cell_at_offset(1)).alias("cells")
    return assignments.select("text_key", "node", "copies", "cell", "buckets", cells)


def _route_by_bucket(assignments: DataFrame) -> DataFrame:
    """Route each text to the `cells` it shares a bucket with, excluding its own dense cluster."""

    def needs_comparison(other: Column) -> Column:
        return (other["crowd"] != F.col("crowd")) | (other["crowd"] == _NO_CROWD)

    members = assignments.withColumn("bucket", F.explode("buckets")).drop("buckets")
    target_cells = (
        members.groupBy("bucket")
        .agg(F.collect_set(F.struct("crowd", "cell")).alias("held"))
        .withColumn("crowd", F.explode(F.array_distinct("held.crowd")))
        .select(
            "bucket", "crowd", F.filter("held", needs_comparison)["cell"].alias("cells")
        )
        .filter(F.size("cells") > 0)
    )
    return (
        lookup_join(members, target_cells, ["bucket", "crowd"])
        .groupBy("text_key", "node", "copies", "cell")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.array_distinct(F.flatten(F.collect_list("cells"))).alias("cells"),
        )
    )


def _replicate_to_tiles(routes: Measured, texts: DataFrame) -> DataFrame:
    """Join each node to its `text` and emit one row per tile (`low`, `high`) it is routed to."""
    keys = routes.shrink(lambda df: df.select("text_key"))
    routed_texts = lookup_join(
        texts.drop("doc_id"), keys, ["text_key"], "left_semi"
    ).distinct()
    return (
        routes.frame.join(routed_texts.hint("merge"), "text_key")
        .withColumn("other", F.explode("cells"))
        .withColumns(
            {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
        )
        .select("low", "high", "cell", "node", "copies", "buckets", "text")
    )


def _verified(tiles: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked `node`.

    `n_near` counts the node's near-duplicate rows, and `root` identifies its connected component
    within the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell")
        cells, nodes, copies = (
            tile[name].to_numpy() for name in ("cell", "node", "copies")
        )
        left = slice(0, cells.searchsorted(cells[0], "right"))
        right = slice(cells.searchsorted(cells[-1]), len(cells))
        src, dst = np.nonzero(_links_between(tile, left, right, ngram, threshold))
        dst = dst + right.start
        src, dst = src[src < dst], dst[src < dst]
        endpoints = np.concatenate([src, dst])
        neighbours = np.concatenate([dst, src])
        n_near = np.bincount(endpoints, copies[neighbours], len(nodes)).astype(np.int64)
        roots = nodes[local_connected_components(len(nodes), src, dst)]
        is_linked = n_near > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "n_near": n_near[is_linked],
                "root": roots[is_linked],
            }
        )

    schema = "node bigint, n_near bigint, root bigint"
    return tiles.groupBy("low", "high").applyInArrow(verify_tile, schema)


def _links_between(
    tile: pa.Table, left: slice, right: slice, ngram: int, threshold: float
) -> np.ndarray:
    buckets = tile["buckets"].combine_chunks()
    bucket_sets = PackedSets(
        buckets.flatten().to_numpy(), buckets.value_lengths().to_numpy()
    )
    parts = [
        ngram_sets(block, ngram)
        for block in iter_blocks(to_python_strings(tile["text"]))
    ]
    values = np.concatenate([part.values for part in parts])
    ngrams = PackedSets(values, np.concatenate([part.sizes for part in parts]))
    intersections, sizes = intersection_sizes(ngrams, left, right)
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    return (intersection_sizes(bucket_sets, left, right)[0] > 0) & (
        similarity >= threshold
    )
