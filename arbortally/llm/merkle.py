"""Merkle tree document fingerprints: equal roots imply equal texts, and subtrees locate edits.

A tree consists of a root, sections, paragraphs and sentences (the leaves). Each level covers the
full text, including whitespace, and each internal node is the SHA-256 of its children's hashes. A
paragraph ends at a line break. A section ends at a blank line, before a Markdown heading, or after
a paragraph selected by its hash (content-defined chunking), so an insertion leaves later sections
unchanged.
"""

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import ColumnOrName, as_column
from arbortally.llm.frames import pack_rows, text_or_empty, unpack_rows
from arbortally.llm.text_arrays import (
    SMALL_BLOCK_SIZE,
    block_slices,
    list_array,
    sizes_to_offsets,
    to_python_strings,
    struct_array,
)

LEVELS = ("sections", "paragraphs", "sentences")

# Each level stores the first 64 bits of each node's hash and the node's end offset in code points.
_TREE_SCHEMA = "root string, " + ", ".join(
    f"{level} struct<hashes: array<bigint>, ends: array<int>>" for level in LEVELS
)
_EDITS_SCHEMA = (
    "array<struct<old_start: int, old_end: int, new_start: int, new_end: int>>"
)
_SENTENCE = re.compile(r"(?s:(?=.))[^.!?。\n]*[.!?。]*[ \t]*[\r\n]*")
_PARAGRAPHS_PER_SECTION = 8
_HASH_BYTES = 32

Edit = tuple[int, int, int, int]


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the Merkle tree of each full, untruncated text as `tree`, and its root as `fingerprint`.

    A null text is treated as empty and yields a root with no children. Each input row yields one
    output row, so duplicates are preserved and empty input yields empty output. Existing columns
    with the same names are overwritten.
    """
    rows = pack_rows(docs, tree=merkle_tree(text))
    return unpack_rows(rows, fingerprint=F.col("tree.root"), tree=F.col("tree"))


def merkle_tree(text: ColumnOrName) -> Column:
    """Return a text's Merkle tree as a struct with a hex `root` and a field for each of LEVELS."""

    def build_batch(texts: pa.Array) -> pa.Array:
        blocks = block_slices(pc.binary_length(texts), SMALL_BLOCK_SIZE)
        return pa.concat_arrays(
            [_build_trees(to_python_strings(texts[block])) for block in blocks]
        )

    return F.arrow_udf(build_batch, _TREE_SCHEMA).asNondeterministic()(
        text_or_empty(text)
    )


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Dice similarity of two trees' node sets: 1 if and only if the texts are equal."""
    left, right = as_column(left), as_column(right)
    left_nodes, right_nodes = (
        F.concat(*[t[level]["hashes"] for level in LEVELS]) for t in (left, right)
    )
    n_shared = F.size(F.array_intersect(left_nodes, right_nodes)) + (
        left["root"] == right["root"]
    ).cast("int")
    return (
        2
        * n_shared
        / (
            F.size(F.array_distinct(left_nodes))
            + F.size(F.array_distinct(right_nodes))
            + 2
        )
    )


def locate_edits(old_tree: ColumnOrName, new_tree: ColumnOrName) -> Column:
    """Return the spans where two texts differ, using only their Merkle trees.

    Each edit replaces the code points in [`old_start`, `old_end`) with those in
    [`new_start`, `new_end`). Only differing subtrees are traversed, down to sentence level. A move
    is reported as a deletion and an insertion. The result is null if either tree is null.
    """

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = ((old.as_py(), new.as_py()) for old, new in zip(old_trees, new_trees))
        fields = [
            (name, pa.int32())
            for name in ("old_start", "old_end", "new_start", "new_end")
        ]
        edits = [old and new and _diff_trees(old, new) for old, new in pairs]
        return pa.array(edits, pa.list_(pa.struct(fields)))

    return F.arrow_udf(diff_batch, _EDITS_SCHEMA)(
        as_column(old_tree), as_column(new_tree)
    )


def _build_trees(texts: list[str]) -> pa.StructArray:
    """Build all trees bottom-up, identifying each node by its range of leaves in the block."""
    sentences_per_text = [_SENTENCE.findall(text) for text in texts]
    leaves = list(chain.from_iterable(sentences_per_text))
    text_bounds = sizes_to_offsets([len(sentences) for sentences in sentences_per_text])
    positions = sizes_to_offsets(list(map(len, leaves)))
    leaf_ends = positions[1:] - np.repeat(
        positions[text_bounds[:-1]], np.diff(text_bounds)
    )

    def with_text_bounds(bounds: Iterable[int]) -> np.ndarray:
        return np.array(sorted({*text_bounds.tolist(), *bounds}))

    def build_level(hashes: bytes, bounds: np.ndarray) -> pa.StructArray:
        offsets = bounds.searchsorted(text_bounds)
        return struct_array(
            hashes=list_array(offsets, _truncate_hashes(hashes)),
            ends=list_array(offsets, leaf_ends[bounds[1:] - 1].astype(np.int32)),
        )

    sentence_hashes = b"".join([sha256(leaf.encode()).digest() for leaf in leaves])
    paragraph_bounds = with_text_bounds(
        [n for n, leaf in enumerate(leaves, 1) if leaf[-1] == "\n"]
    )
    paragraph_hashes = _compute_parent_hashes(sentence_hashes, paragraph_bounds)
    section_bounds = with_text_bounds(
        end
        for end, prefix in zip(
            paragraph_bounds[1:-1].tolist(), _truncate_hashes(paragraph_hashes).tolist()
        )
        if prefix % _PARAGRAPHS_PER_SECTION == 0
        or leaves[end - 1].count("\n") > 1
        or leaves[end][0] == "#"
    )
    section_hashes = _compute_parent_hashes(
        paragraph_hashes, paragraph_bounds.searchsorted(section_bounds)
    )
    root_hashes = _compute_parent_hashes(
        section_hashes, section_bounds.searchsorted(text_bounds)
    )
    return struct_array(
        root=root_hashes.hex(" ", _HASH_BYTES).split(),
        sections=build_level(section_hashes, section_bounds),
        paragraphs=build_level(paragraph_hashes, paragraph_bounds),
        sentences=build_level(sentence_hashes, np.arange(len(leaves) + 1)),
    )


def _compute_parent_hashes(child_hashes: bytes, bounds: np.ndarray) -> bytes:
    # Domain separation: 0xFF never occurs in UTF-8, so a leaf cannot collide with an internal node.
    spans = pairwise((bounds * _HASH_BYTES).tolist())
    return b"".join(
        [sha256(b"\xff" + child_hashes[start:end]).digest() for start, end in spans]
    )


def _truncate_hashes(hashes: bytes) -> np.ndarray:
    return np.frombuffer(hashes, "<i8")[:: _HASH_BYTES // 8].copy()


def _diff_trees(old: dict, new: dict) -> list[Edit]:
    if old["root"] == new["root"]:
        return []
    old_length, new_length = (
        max(tree["sections"]["ends"], default=0) for tree in (old, new)
    )
    edits = [(0, old_length, 0, new_length)]
    for level in LEVELS:
        edits = [
            span
            for edit in edits
            for span in _refine_edit(edit, old[level], new[level])
        ]
    return edits


def _refine_edit(edit: Edit, old_level: dict, new_level: dict) -> list[Edit]:
    """Split an edit into smaller edits by excluding the nodes that match at this level."""
    old_pos, old_end, new_pos, new_end = edit
    old_hashes, old_bounds = _nodes_between(old_level, old_pos, old_end)
    new_hashes, new_bounds = _nodes_between(new_level, new_pos, new_end)
    gaps = []
    for i, j in _align_hashes(old_hashes, new_hashes):
        gaps.append((old_pos, old_bounds[i], new_pos, new_bounds[j]))
        old_pos = old_bounds[i + 1]
        new_pos = new_bounds[j + 1]
    gaps.append((old_pos, old_end, new_pos, new_end))
    return [gap for gap in gaps if gap[0] < gap[1] or gap[2] < gap[3]]


def _nodes_between(level: dict, start: int, end: int) -> tuple[list[int], list[int]]:
    node_slice = slice(
        bisect_left(level["ends"], start + 1), bisect_left(level["ends"], end + 1)
    )
    return level["hashes"][node_slice], [start, *level["ends"][node_slice]]


def _align_hashes(old: Sequence[int], new: Sequence[int]) -> list[tuple[int, int]]:
    """Pair the nth occurrences of each hash; return the longest increasing subsequence of pairs."""
    old_positions: dict[int, deque[int]] = defaultdict(deque)
    for i, node_hash in enumerate(old):
        old_positions[node_hash].append(i)
    # `tails[n]` is the subsequence of n + 1 pairs that ends earliest in `old`, as a linked list.
    tails: list[tuple] = []
    for j, node_hash in enumerate(new):
        if old_positions[node_hash]:
            i = old_positions[node_hash].popleft()
            n = bisect_left(tails, i, key=lambda link: link[0])
            tails[n : n + 1] = [(i, j, tails[n - 1] if n else None)]
    pairs, link = [], tails[-1] if tails else None
    while link:
        i, j, link = link
        pairs.append((i, j))
    return pairs[::-1]
