"""Helpers for processing texts as NumPy arrays within a task, in blocks that bound memory use."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a block's arrays to fit in the CPU cache.
SMALL_BLOCK_SIZE = 1 << 18

# An odd 64-bit hash multiplier, and the two SplitMix64 finaliser multipliers.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def map_texts(
    text: Column,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    block_bytes: int = SMALL_BLOCK_SIZE,
) -> Column:
    """Apply `func` to blocks of whole texts in an Arrow UDF, treating nulls as empty strings."""

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in block_slices(
                pc.binary_length(batch).fill_null(0), block_bytes
            ):
                yield func(to_python_strings(batch[block]))
                # Otherwise the worker retains its peak memory, even while idle in later stages.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on it.
    return F.arrow_udf(over_batches, return_type).asNondeterministic()(
        text.cast("string")
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode("utf-8", "replace") for value in raw]


def block_slices(sizes: ArrayLike, block_size: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds `block_size` by at most one item."""
    block_ids = sizes_to_offsets(sizes)[:-1] // block_size
    boundaries = [
        *np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(),
        len(block_ids),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def iter_blocks(
    texts: list[str], block_size: int = SMALL_BLOCK_SIZE
) -> Iterator[list[str]]:
    return (
        texts[block]
        for block in block_slices([len(text) for text in texts], block_size)
    )


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return each item's start offset when concatenated, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])


def list_array(offsets: np.ndarray, values: ArrayLike) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: ArrayLike) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` 64-bit values, indexed by start position."""
    values = values.view(np.uint64)
    hashes = values[: max(len(values) - window_size + 1, 0)].copy()
    for offset in range(1, window_size):
        hashes *= _BASE
        hashes += values[offset : offset + len(hashes)]
    return hashes


class TextBlock:
    """Texts concatenated into one code point array; text i spans bounds[i] to bounds[i + 1]."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        self.bounds = sizes_to_offsets([len(text) for text in texts])

    def mapped(self, func: Callable[[str], int], dtype: DTypeLike) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup = np.zeros(len(counts), dtype)
        lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
        return lookup.take(self.codes)

    def words(
        self, is_word_character: Callable[[str], bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word. Words never cross text boundaries."""
        in_word = self.mapped(is_word_character, bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each substring, independent of its position and block."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        length = len(self.codes)
        powers = np.cumprod(np.full(length, _BASE, np.uint64))
        prefix_sums = np.zeros(length + 1, np.uint64)
        np.cumsum((self.codes.view(np.uint64) + 1) * powers, out=prefix_sums[1:])
        return prefix_sums, powers[::-1] * pow(_BASE, -length, 1 << 64)
