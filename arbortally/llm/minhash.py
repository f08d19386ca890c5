"""Word n-gram sets, MinHash LSH banding and exact intersection sizes, computed within one task."""

import math
from dataclasses import dataclass

import numpy as np

from arbortally.llm.text_arrays import TextBlock, mix64, sizes_to_offsets, window_hashes

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class PackedSets:
    """Sets of 64-bit values concatenated into one flat array. A set may contain duplicates."""

    values: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> "Banding":
        """Return the most selective banding that achieves `recall` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach that recall")

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: PackedSets) -> np.ndarray:
        """Return one row of band hashes per set. All sets must be non-empty."""
        values = (sets.values >> 32).astype(np.uint32)
        starts = sizes_to_offsets(sets.sizes)[:-1]
        # Values are already hashed, so multiplying by an odd number is a sufficient permutation.
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        signatures = np.array(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ]
        )
        salted = mix64(signatures ^ seeds[:, None]).reshape(self.bands, self.rows, -1)
        return salted.sum(axis=1).T.view(np.int64)


def ngram_sets(texts: list[str], n: int) -> PackedSets:
    """Return each text's hashed word n-grams, after lowercasing and splitting on whitespace.

    A text with fewer than `n` words yields a single n-gram containing all of its words.
    """
    block = TextBlock([text.lower() for text in texts])
    starts, ends = block.words(lambda character: not character.isspace())
    word_bounds = starts.searchsorted(block.bounds)
    padding = np.maximum(n - np.diff(word_bounds), 0)
    word_hashes = np.insert(
        block.hashes(starts, ends), np.repeat(word_bounds[1:], padding), 0
    )
    sizes = np.diff(word_bounds) + padding - n + 1
    ngram_starts = np.arange(sizes.sum()) + np.repeat(
        np.arange(len(texts)) * (n - 1), sizes
    )
    return PackedSets(mix64(window_hashes(word_hashes, n)[ngram_starts]), sizes)


def intersection_sizes(
    sets: PackedSets, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection sizes of left (row) and right (column) sets, and each set's cardinality.

    Multiplies incidence matrices, which is much cheaper for near-duplicates than comparing lists
    pairwise. Values that occur in only one set cannot be in an intersection and get no column.
    """
    n_sets = len(sets.sizes)
    order = sets.values.argsort(kind="stable")
    values = sets.values[order]
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    is_new_value = np.append(True, values[1:] != values[:-1])
    is_distinct = is_new_value | np.append(True, set_ids[1:] != set_ids[:-1])
    set_ids = set_ids[is_distinct]
    is_new_value = is_new_value[is_distinct]
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = ~(is_new_value & np.append(is_new_value[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new_value[is_shared]) - 1
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    chunk_width = math.ceil(_MATRIX_CELLS / n_sets)
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections, sizes
