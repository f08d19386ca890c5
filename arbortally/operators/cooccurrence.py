"""Link keys that have at least two members in common.

Two keys and two shared members form a 4-cycle in the bipartite graph of keys and members.
A self-join on member would be quadratic for a member with many keys, as would a self-join on key
for a hot key. Instead, each cycle is found from its highest-degree vertex by following two-hop
paths through lower-ranked vertices only (Chiba and Nishizeki, "Arboricity and subgraph listing
algorithms", 1985). A hub can start a path but is never its middle vertex, so its cost is linear.
Only a dense block, where many keys share many members, costs more: up to O(n^1.5) for n rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.operators.joins import lookup_join
from arbortally.scratch import materialize


def shared_member_links(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Return pairs (`a`, `b`) of string keys that share at least two distinct members.

    Not every qualifying pair is returned, but each is transitively connected by the returned
    pairs. Rows with a null key or member are ignored, and duplicate rows count once.
    """
    edges = _edges_with_degrees(
        df.select(F.col(key_col).alias("key"), F.col(member_col).alias("member"))
    )
    key_vertex = _vertex_struct("key", is_key=True)
    member_vertex = _vertex_struct("member", is_key=False)
    first_hops = edges.select(
        F.greatest(key_vertex, member_vertex).alias("start"),
        F.least(key_vertex, member_vertex).alias("middle"),
    )
    both_directions = F.array(
        F.struct(key_vertex.alias("middle"), member_vertex.alias("end")),
        F.struct(member_vertex.alias("middle"), key_vertex.alias("end")),
    )
    paths = materialize(
        lookup_join(edges.select(F.inline(both_directions)), first_hops, ["middle"])
        .filter(F.col("end") < F.col("start"))
        .select(
            F.col("start.is_key").alias("between_keys"),
            *[
                F.col(f"{vertex}.label").alias(vertex)
                for vertex in ("start", "middle", "end")
            ],
        )
    ).frame
    endpoint_cols = ["between_keys", "start", "end"]
    cycles = materialize(
        paths.groupBy(*endpoint_cols)
        .agg(F.count("*").alias("n_walks"), F.min("middle").alias("least_middle"))
        .filter(F.col("n_walks") >= 2)
    )
    endpoint_links = cycles.frame.filter("between_keys").select("start", "end")
    midpoint_links = lookup_join(
        paths.filter("NOT between_keys"), cycles, endpoint_cols
    )
    links = endpoint_links.union(midpoint_links.select("middle", "least_middle"))
    return links.toDF("a", "b").filter(F.col("a") != F.col("b"))


def _edges_with_degrees(pairs: DataFrame) -> DataFrame:
    """Deduplicate edges, add degrees and prune degree-one vertices, which cannot be on a cycle."""
    edges = materialize(pairs.dropna().distinct()).frame
    for side in ("member", "key"):
        degree_col = f"{side}_degree"
        degrees = (
            edges.groupBy(side)
            .agg(F.count("*").alias(degree_col))
            .filter(F.col(degree_col) >= 2)
        )
        edges = materialize(lookup_join(edges, degrees, [side])).frame
    return edges


def _vertex_struct(side: str, is_key: bool) -> Column:
    """Build a struct for a key or member vertex that sorts by degree first."""
    return F.struct(
        F.col(f"{side}_degree").alias("degree"),
        F.lit(is_key).alias("is_key"),
        F.col(side).cast("string").alias("label"),
    )
