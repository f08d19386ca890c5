"""Approximate aggregates from mergeable sketches, for when an exact count's shuffle is too costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import is_present, null_if_empty
from arbortally.operators.bloom import BloomFilter
from arbortally.operators.counts import subtotals
from arbortally.operators.overlap import period_pairs
from arbortally.operators.sketches import Sketch, build_sketches, find_frequent_keys
from arbortally.plans.parks import count_park_trees
from arbortally.scratch import materialize

# Sketches have 2 ** 15 entries, for a relative standard error of about 0.6%.
_SKETCH_BITS = 15


def build_borough_sketches(treatments: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of `parks` and `trees` per campaign and borough."""
    sketch_specs = {
        "parks": Sketch(
            F.hll_sketch_agg(null_if_empty("nom_parc"), _SKETCH_BITS), F.hll_union_agg
        ),
        "trees": Sketch(F.hll_sketch_agg("tree_id", _SKETCH_BITS), F.hll_union_agg),
    }
    return build_sketches(treatments, ["campaign", "borough"], sketch_specs)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct parks and trees overall (`level` 0), by campaign (1), then by borough (2).

    Reads only `build_borough_sketches` output, which may be combined from several deliveries.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(f"est_{sketch_col}")
        for sketch_col in ("parks", "trees")
    ]
    return subtotals(sketches, ["campaign", "borough"], *estimates)


def find_frequent_parks(treatments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find parks with an estimated `min_share` or more of all park trees, using fixed memory."""
    frequent_parks = find_frequent_keys(treatments, "nom_parc", min_share, "est_trees")
    return frequent_parks.select("place", "nom_parc", "est_trees")


def estimate_campaign_overlap(treatments: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes for each campaign pair and `key_column`.

    The table is scanned once to build a theta sketch per campaign and key column.
    """
    specs = {
        "nom_parc": _theta_sketch(null_if_empty("nom_parc")),
        "tree_id": _theta_sketch(F.col("tree_id")),
    }
    campaign_sketches = build_sketches(treatments, ["campaign"], specs)
    sketches = materialize(
        campaign_sketches.select("campaign", F.struct(*specs).alias("of"))
    ).frame
    pairs = (
        period_pairs(sketches, "campaign")
        .join(sketches.toDF("a", "of_a"), "a")
        .join(sketches.toDF("b", "of_b"), "b")
    )

    def estimate_overlap(key_col: str) -> Column:
        sketch_a = F.col("of_a")[key_col]
        sketch_b = F.col("of_b")[key_col]
        n_union = F.theta_sketch_estimate(
            F.theta_union(sketch_a, sketch_b, _SKETCH_BITS)
        )
        n_common = F.least(
            F.theta_sketch_estimate(F.theta_intersection(sketch_a, sketch_b)), n_union
        )
        return F.struct(
            F.lit(key_col).alias("key_column"),
            F.col("a").alias("campaign_a"),
            F.col("b").alias("campaign_b"),
            n_union.alias("est_union"),
            n_common.alias("est_common"),
        )

    return pairs.select(F.inline(F.array(*map(estimate_overlap, specs))))


def estimate_common_parks(treatments: DataFrame, earlier: int, later: int) -> DataFrame:
    """Return exact counts for the `later` campaign's parks that pass a Bloom filter of `earlier`.

    There are no false negatives, and the false positive rate is about 8 in 10,000.
    """
    park_rows = treatments.filter(is_present("nom_parc"))
    bloom = BloomFilter.of(park_rows.filter(F.col("campaign") == earlier), "nom_parc")
    return bloom.screen(
        count_park_trees(park_rows.filter(F.col("campaign") == later)), "nom_parc"
    )


def estimate_park_size_quantiles(
    treatments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate each campaign's percentiles of trees per park, with at most 0.01% rank error."""
    quantiles = F.percentile_approx(
        "n_trees", [pct / 100 for pct in percentiles], 10_000
    )
    entries = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "est_trees")
    return (
        count_park_trees(treatments, "campaign")
        .groupBy("campaign")
        .agg(quantiles.alias("est_trees"))
        .select("campaign", F.inline(entries))
    )


def _theta_sketch(key: Column) -> Sketch:
    return Sketch(
        F.theta_sketch_agg(key, _SKETCH_BITS),
        lambda sketch: F.theta_union_agg(sketch, _SKETCH_BITS),
    )
