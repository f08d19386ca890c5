"""A keyed permutation of [0, n) that needs no lookup table, so any task can evaluate it.

A balanced Feistel network permutes values of the smallest even bit width that covers the range. It
is reapplied to results of n or more until they fall in range (cycle-walking; Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002), which takes fewer than four steps on average.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike

from arbortally.llm.text_arrays import mix64


class FeistelPermutation:
    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        self._round_keys = np.frombuffer(
            hashlib.sha512(key.encode()).digest(), "<u8"
        ).tolist()

    def forward(self, indices: ArrayLike) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def backward(self, indices: ArrayLike) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: ArrayLike, round_keys: Sequence[int]) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: Sequence[int]) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        # Undo the final swap so the same network with reversed round keys computes the inverse.
        return (right << self._half_bits) | left
