"""Distance-based connectivity of 2D points, without all-pairs comparisons in dense regions.

Points are assigned to grid cells small enough that all points in a cell are within `max_distance`
of each other, so only neighbouring cells need to be checked for a close pair. Two sparse boxes are
compared by brute force. A dense box is tested with one representative point; if that finds no
match and the bounding boxes do not rule one out, it is split into quadrants and tested again.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.operators.joins import lookup_join, with_group_totals
from arbortally.scratch import materialize

# As a fraction of `max_distance`, chosen so that cell diagonal < `max_distance` < two cell widths.
_CELL_SIDE = 0.625
FORWARD_NEIGHBOURS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]
_DENSE_CELL_THRESHOLD = 64


def grid_cell(group_cols: Sequence[str], max_distance: float) -> Column:
    """Return the grid cell of a row's finite `x` and `y`, with a separate grid for each group."""
    indexes = [F.rint(F.col(axis) / (max_distance * _CELL_SIDE)) + 0.0 for axis in "xy"]
    return F.struct(*group_cols, indexes[0].alias("i"), indexes[1].alias("j"))


def cell_links(points_df: DataFrame, max_distance: float) -> DataFrame:
    """Return cell pairs with points within `max_distance`, given columns `cell`, `x` and `y`."""
    # A box is identified by its cell and a quadtree path, which gains one digit per split.
    box = F.struct("cell", F.lit("0").alias("path"))
    box_points_df = materialize(
        points_df.select(box.alias("box"), "x", "y").distinct()
    ).frame
    candidates_df = _explode_neighbours(box_points_df)
    link_dfs = []
    while True:
        with_extents_df = _with_extents(box_points_df)
        comparisons = materialize(
            _compare_box_pairs(candidates_df, with_extents_df, max_distance),
            any_open=F.some("is_open"),
        )
        linked_df = comparisons.frame.filter("is_linked").select("cell_a", "cell_b")
        link_dfs.append(linked_df)
        if not comparisons.metrics["any_open"]:
            return reduce(DataFrame.union, link_dfs)
        unresolved_df = comparisons.frame.filter("is_open").join(
            linked_df, linked_df.columns, "left_anti"
        )
        candidates_df = materialize(unresolved_df.select("box_a", "box_b")).frame
        box_points_df = materialize(
            _split_into_quadrants(with_extents_df, candidates_df)
        ).frame


def _explode_neighbours(points_df: DataFrame) -> DataFrame:
    box = F.col("box_a")
    neighbours = [
        box.withField("cell.i", box["cell"]["i"] + i).withField(
            "cell.j", box["cell"]["j"] + j
        )
        for i, j in FORWARD_NEIGHBOURS
    ]
    cells_df = points_df.select(_parent_box(F.col("box")).alias("box_a")).distinct()
    return cells_df.withColumn("box_b", F.explode(F.array(*neighbours)))


def _with_extents(points_df: DataFrame) -> DataFrame:
    extent = F.struct(
        F.struct(F.min("x").alias("x"), F.min("y").alias("y")).alias("low"),
        F.struct(F.max("x").alias("x"), F.max("y").alias("y")).alias("high"),
        F.min(F.struct("x", "y")).alias("first"),
        (F.count("*") > _DENSE_CELL_THRESHOLD).alias("is_crowded"),
    )
    return with_group_totals(points_df, ["box"], extent.alias("extent"))


def _compare_box_pairs(
    parent_pairs_df: DataFrame, points_df: DataFrame, max_distance: float
) -> DataFrame:
    """Compare the child boxes of each parent pair, flagging linked and unresolved pairs."""
    point = F.struct("x", "y")
    boxes_df = materialize(
        points_df.filter(~F.col("extent.is_crowded") | (point == F.col("extent.first")))
        .groupBy("box", "extent")
        .agg(F.collect_list(point).alias("points"))
    ).frame
    pairs_df = parent_pairs_df
    for side in "ab":
        children_df = boxes_df.select(
            _parent_box(F.col("box")).alias(f"box_{side}"), F.struct("*").alias(side)
        )
        pairs_df = pairs_df.join(children_df.hint("merge"), f"box_{side}")

    def is_close(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= max_distance * max_distance

    def has_close_point(p: Column) -> Column:
        return F.exists(
            "b.points", lambda q: is_close(p["x"] - q["x"], p["y"] - q["y"])
        )

    a, b = F.col("a.extent"), F.col("b.extent")
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in "xy"
    ]
    return (
        pairs_df.filter(is_close(*gaps))
        .withColumn("is_linked", F.exists("a.points", has_close_point))
        .select(
            *[F.col(f"{side}.box").alias(f"box_{side}") for side in "ab"],
            *[F.col(f"{side}.box.cell").alias(f"cell_{side}") for side in "ab"],
            "is_linked",
            (~F.col("is_linked") & (a["is_crowded"] | b["is_crowded"])).alias(
                "is_open"
            ),
        )
    )


def _split_into_quadrants(points_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Assign the points of unresolved boxes to quadrants. Sparse boxes are not split."""

    def in_upper_half(axis: str) -> Column:
        low = F.col("extent.low")[axis]
        high = F.col("extent.high")[axis]
        return (F.col(axis) - low > high - F.col(axis)).cast("int")

    quadrant = F.when(
        F.col("extent.is_crowded"), 2 * in_upper_half("x") + in_upper_half("y")
    ).otherwise(0)
    child_box = F.col("box").withField(
        "path", F.concat("box.path", quadrant.cast("string"))
    )
    boxes_df = candidates_df.select(
        F.explode(F.array("box_a", "box_b")).alias("box")
    ).distinct()
    return lookup_join(points_df, boxes_df, ["box"], "left_semi").select(
        child_box.alias("box"), "x", "y"
    )


def _parent_box(box: Column) -> Column:
    return box.withField("path", F.left(box["path"], F.length(box["path"]) - 1))
