"""Exact edit-distance joins that avoid a cross join. Distances are measured in code points."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.operators.joins import lookup_join
from arbortally.operators.projection import with_column_once
from arbortally.scratch import materialize

# A bucket is joined directly if one side is small enough to yield few candidates per row and the
# whole bucket fits in one task. Any other bucket is oversized (`is_crowded`).
_DIRECT_SIDE = 32
_DIRECT_BUCKET = 10_000
# Minimum segment length for splitting an oversized bucket again; one character is not selective
# enough. Shorter texts are joined on their deletion variants, about length ** k / k! per text.
_SHORTEST_SEGMENT = 2
# Comparing a prefix of this length is cheaper than shuffling the candidate pair.
_QUICK_LENGTH = 32


def single_edit_links(texts: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return edges between `node_col` values that transitively connect texts one edit apart.

    Two texts are one edit apart if and only if both have the form `prefix + gap + suffix` with a
    gap of at most one character. Texts with the same prefix and suffix are all one edit apart, so
    each is linked only to the group's minimum node. `texts` must be distinct, which bounds the
    group size by the alphabet size. Groups are keyed by a 128-bit hash to avoid shuffling the
    texts.
    """
    length = F.length(text_col)
    gaps = (
        texts.withColumn("_width", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(F.col("_width") <= length)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), length - F.col("_width"))))
    )
    start = F.col("_start")
    remainder = _remove_substring(F.col(text_col), start, F.col("_width"))
    keyed = gaps.select(
        F.col(node_col).alias("a"),
        F.xxhash64(start, remainder).alias("high"),
        F.xxhash64(-start - 1, remainder).alias("low"),
    )
    min_node = F.min("a").over(Window.partitionBy("high", "low"))
    return keyed.select("a", min_node.alias("b")).filter(F.col("a") != F.col("b"))


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int, block: str | None = None
) -> DataFrame:
    """Return all `left`/`right` text pairs within `max_distance` edits, with their `distance`.

    Each input has one text column, whose name is preserved. If `block` names a blocking key in
    both inputs, only texts with the same key are paired; a text may be in several blocks.

    If a right text is split into k + 1 segments, k edits leave at least one intact and near its
    original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012), so texts are bucketed by
    segment. A frequent segment such as ", PARC DU" produces an oversized bucket, which is split
    recursively with that segment removed instead of being joined directly. No matches are lost.
    """
    k = max_distance
    members = _prepare_join_side(left, True, block, k).unionByName(
        _prepare_join_side(right, False, block, k)
    )
    candidates, short_dfs = [], []
    while members is not None:
        small_buckets, members = _split_by_segment(members, k)
        candidates.append(_join_on_bucket(small_buckets))
        if members is None:
            break
        # A run such as "aaaa" has the same segment at several positions, creating duplicates that
        # multiply with each split. Skip deduplicating the first split: it has the most rows and
        # still few duplicates.
        if len(candidates) > 1:
            members = materialize(members.distinct()).frame
        short_df, members = _trim_common_affixes(members, k)
        if short_df is not None:
            short_dfs.append(short_df.select("text", "is_left", "bucket", "rest"))
    if short_dfs:
        candidates.append(
            _join_on_deletion_variants(reduce(DataFrame.union, short_dfs), k)
        )
    # A pair may occur in many buckets. The full distance is expensive for long texts, so prefilter
    # on prefixes before the shuffle and compute it after deduplication. Truncating two texts to
    # the same length at most doubles their distance.
    distance = F.levenshtein("left_text", "right_text", k)
    prefixes = [
        F.substring(text_col, 1, _QUICK_LENGTH)
        for text_col in ("left_text", "right_text")
    ]
    is_long = F.length("left_text") > _QUICK_LENGTH
    may_match = (
        F.when(is_long, F.levenshtein(*prefixes, 2 * k)).otherwise(distance) >= 0
    )
    pairs = reduce(DataFrame.unionByName, candidates).filter(may_match).distinct()
    matches = with_column_once(pairs, "distance", distance).filter(
        F.col("distance") >= 0
    )
    return matches.toDF(left.columns[0], right.columns[0], "distance")


def _prepare_join_side(
    texts: DataFrame, is_left: bool, block: str | None, k: int
) -> DataFrame:
    """Assign texts to one initial bucket per block; `rest` holds the text still to be matched.

    Each left text is exploded to one row per possible length difference (`longer_by`, -k to k).
    The difference is invariant across splits, since both texts of a pair lose the same substrings.
    """
    text = named(texts.columns[0]).alias("text")
    bucket = F.lit(0) if block is None else F.xxhash64(named(block))
    max_length_diff = k if is_left else 0
    return (
        texts.select(text, F.lit(is_left).alias("is_left"), bucket.alias("bucket"))
        .filter(F.col("text").isNotNull())
        .withColumn(
            "longer_by",
            F.explode(F.sequence(F.lit(-max_length_diff), F.lit(max_length_diff))),
        )
        .withColumn("rest", F.col("text"))
    )


def _split_by_segment(members: DataFrame, k: int) -> tuple[DataFrame, DataFrame | None]:
    """Split buckets by segment and return (rows in small buckets, rows in oversized ones or None)."""
    segmented = _segment_buckets(members, k)
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    smaller_side = F.least(n_left, n_right)
    is_oversized = (smaller_side > _DIRECT_SIDE) | (n_left + n_right > _DIRECT_BUCKET)
    flags = segmented.groupBy("bucket").agg(
        F.when(smaller_side > 0, is_oversized).alias("is_crowded")
    )
    buckets = materialize(flags.dropna(), any_crowded=F.bool_or("is_crowded"))
    joinable = materialize(lookup_join(segmented, buckets, ["bucket"])).frame
    oversized = (
        joinable.filter("is_crowded") if buckets.metrics["any_crowded"] else None
    )
    return joinable.filter("NOT is_crowded"), oversized


def _trim_common_affixes(
    members: DataFrame, k: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Strip each bucket's common prefix and suffix, which preserves edit distances.

    Returns the rows of buckets with texts now too short to split, and the remaining rows. Either
    is None if empty.
    """
    rest = F.col("rest")
    min_length = F.min(F.length(rest))
    prefix_length = _shared_prefix_length(rest)
    suffix_length = F.least(
        _shared_prefix_length(F.reverse(rest)), min_length - prefix_length
    )
    is_long = min_length - prefix_length - suffix_length >= _SHORTEST_SEGMENT * (k + 1)
    bucket_aggs = [
        prefix_length.alias("head"),
        suffix_length.alias("tail"),
        is_long.alias("is_long"),
    ]
    metrics = {
        "any_long": F.bool_or("is_long"),
        "any_short": F.bool_or(~F.col("is_long")),
    }
    affixes = materialize(members.groupBy("bucket").agg(*bucket_aggs), **metrics)
    middle = F.substr(
        rest, F.col("head") + 1, F.length(rest) - F.col("head") - F.col("tail")
    )
    trimmed = lookup_join(members, affixes, ["bucket"]).withColumn("rest", middle)
    short_df = trimmed.filter("NOT is_long") if affixes.metrics["any_short"] else None
    long_df = trimmed.filter("is_long") if affixes.metrics["any_long"] else None
    return short_df, long_df


def _shared_prefix_length(text: Column) -> Column:
    """Aggregate a group's common prefix length, which equals that of its min and max texts."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _segment_buckets(members: DataFrame, k: int) -> DataFrame:
    """Emit a row per segment of each right text and per candidate position in each left text.

    If segment i is the intact one, at most i edits precede it and at most k - i follow it.
    This bounds its shift in the left text, measured from either end.
    """
    right_shifts = [(i, 0) for i in range(k + 1)]
    left_shifts = [(i, shift) for i in range(k + 1) for shift in range(-i, i + 1)]
    shifts = F.when(F.col("is_left"), _struct_array_literal(left_shifts)).otherwise(
        _struct_array_literal(right_shifts)
    )
    rest = F.col("rest")
    length = F.col("length")
    i = F.col("i")
    right_length = length - F.col("longer_by")
    right_start = F.floor(right_length * i / (k + 1)).cast("int")
    width = F.floor(right_length * (i + 1) / (k + 1)).cast("int") - right_start
    start = right_start + F.col("shift")
    return (
        members.withColumn("length", F.length(rest))
        .select("*", F.inline(shifts).alias("i", "shift"))
        .filter(F.abs(F.col("longer_by") - F.col("shift")) <= k - i)
        .filter((right_length >= 0) & (start >= 0) & (start + width <= length))
        .select(
            "text",
            "is_left",
            "longer_by",
            F.xxhash64(
                "bucket", right_length, i, F.substr(rest, start + 1, width)
            ).alias("bucket"),
            _remove_substring(rest, start, width).alias("rest"),
        )
    )


def _join_on_deletion_variants(members: DataFrame, k: int) -> DataFrame:
    """Pair texts that share a deletion variant. Variants are numerous, so they carry only text hashes."""
    hashed = materialize(members.distinct().withColumn("id", F.xxhash64("text")))
    variants = _deletion_variants(hashed.frame, k)
    left = variants.filter("is_left").select("bucket", F.col("id").alias("left_id"))
    right = variants.filter("NOT is_left").select(
        "bucket", F.col("id").alias("right_id")
    )
    pairs = lookup_join(left, right, ["bucket"]).drop("bucket").distinct()
    texts = materialize(hashed.frame.select("id", "text").distinct())
    for side in ("left", "right"):
        renames = {"id": f"{side}_id", "text": f"{side}_text"}
        pairs = lookup_join(pairs, texts.renamed(renames), [f"{side}_id"])
    return pairs.select("left_text", "right_text")


def _deletion_variants(members: DataFrame, k: int) -> DataFrame:
    """Emit a bucket per variant with up to k deletions; texts within k edits share at least one."""
    variants = members.withColumn("at", F.lit(0))
    for _ in range(k):
        # Deleting past the last character is a no-op, which yields variants with fewer deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("rest")))
        )
        variants = variants.withColumn(
            "rest", _remove_substring(F.col("rest"), F.col("at"), F.lit(1))
        )
    return variants.select(
        "id", "is_left", F.xxhash64("bucket", "rest").alias("bucket")
    )


def _join_on_bucket(members: DataFrame) -> DataFrame:
    left = members.filter("is_left").select("bucket", F.col("text").alias("left_text"))
    right = members.filter("NOT is_left").select(
        "bucket", F.col("text").alias("right_text")
    )
    # Force a sort-merge join: the planner's size estimate ignores `explode`, so a broadcast is unsafe.
    return left.join(right.hint("merge"), "bucket").drop("bucket")


def _struct_array_literal(values: list[tuple[int, ...]]) -> Column:
    return F.expr("array(" + ", ".join(f"struct{value}" for value in values) + ")")


def _remove_substring(text: Column, start: Column, width: Column) -> Column:
    return F.concat(F.substr(text, F.lit(1), start), F.substr(text, start + width + 1))
