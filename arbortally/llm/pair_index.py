"""Vectorized BPE merging of many pre-tokens, using an inverted index of pair occurrences.

A standard encoder scans one word at a time for its best pair. This module instead maps every
mergeable pair to its positions across all pre-tokens. Each merge is applied everywhere in one step,
and only the adjacent pairs are reindexed. Independent merges are batched into a wave and applied in
the same step, which yields the same tokens as applying them sequentially in ascending rank order.
"""

import heapq
from collections.abc import Sequence

import numpy as np

# Marks a position that has been merged into its predecessor.
TOMBSTONE = -1

_SLOT_BITS = 19


class MergeTable:
    """A tokenizer's merges as (left, right, merged) token ids; a merge's index is its rank."""

    def __init__(self, merges: Sequence[Sequence[int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        is_ordered = all(
            rank_by_token.get(token, -1) < rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        )
        if not is_ordered or len(rank_by_token) < len(merges):
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.merged = merged.copy()
        self.is_twin = left == right
        self.no_rank = len(merges)
        self.waves = _schedule_merge_waves(merges)
        keys = _pair_keys(left, right)
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks_by_key = np.argsort(self._keys)
        self._sorted_keys = self._keys[self._ranks_by_key]
        # On a hash collision, the slot keeps the lowest rank, which is the most frequent merge.
        slots, min_ranks, counts = np.unique(
            _hash_slots(keys), return_index=True, return_counts=True
        )
        self._rank_in = np.full(
            1 << _SLOT_BITS, self.no_rank, np.min_scalar_type(self.no_rank)
        )
        self._rank_in[slots] = min_ranks
        self._hides_others = np.zeros(self.no_rank + 1, bool)
        self._hides_others[min_ranks] = counts > 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or `no_rank` if the pair is not mergeable."""
        keys = _pair_keys(left, right)
        ranks = self._rank_in.take(_hash_slots(keys)).astype(np.intp)
        misses = (self._keys.take(ranks) != keys).nonzero()[0]
        collisions = misses[self._hides_others.take(ranks.take(misses))]
        ranks[misses] = self.no_rank
        nearest = self._ranks_by_key[self._sorted_keys.searchsorted(keys[collisions])]
        ranks[collisions] = np.where(
            self._keys[nearest] == keys[collisions], nearest, self.no_rank
        )
        return ranks


class PairIndex:
    """Pre-tokens stored as linked lists of symbols, with mergeable pair positions indexed by wave.

    Pre-token i is `symbols[bounds[i]:bounds[i + 1]]` and must be non-empty.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, merges: MergeTable):
        # A shared sentinel position, which never merges, terminates both ends of every pre-token.
        sentinel = len(symbols)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._merges = merges
        self._symbols = np.append(symbols, np.int32(TOMBSTONE))
        self._next = positions + 1
        self._previous = positions - 1
        self._next[bounds[1:] - 1] = self._next[sentinel] = self._previous[
            bounds[:-1]
        ] = sentinel
        self._rank_at = np.full(sentinel + 1, merges.no_rank, np.int32)
        # An occurrence packs a position into the high 32 bits and its pair's rank into the low 32.
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_waves: list[int] = []
        for chunk in np.array_split(positions, 1 + sentinel // 50_000):
            self._file(chunk.astype(np.intp))

    def merge_all(self) -> np.ndarray:
        """Apply all merges; return token ids at their start positions and TOMBSTONE elsewhere."""
        while self._active_waves:
            entries = np.concatenate(
                self._occurrences.pop(heapq.heappop(self._active_waves))
            )
            # An entry is stale if a lower-rank merge has since consumed one of its two symbols.
            entries = entries.compress(
                self._rank_at.take(entries >> 32) == entries & 0xFFFFFFFF
            )
            positions = entries >> 32
            is_self_pair = self._merges.is_twin.take(entries & 0xFFFFFFFF)
            if is_self_pair.any():
                non_overlapping = self._without_overlaps(positions[is_self_pair])
                positions = np.concatenate([positions[~is_self_pair], non_overlapping])
            if len(positions):
                self._merge(positions)
        return self._symbols[:-1]

    def _merge(self, positions: np.ndarray) -> None:
        positions.sort()
        removed = self._next.take(positions).astype(np.intp)
        self._symbols[positions] = self._merges.merged.take(
            self._rank_at.take(positions)
        )
        self._symbols[removed], self._rank_at[removed] = TOMBSTONE, self._merges.no_rank
        self._next[positions] = successors = self._next.take(removed)
        self._previous[successors.astype(np.intp)] = positions
        predecessors = self._previous.take(positions)
        # When two merges are adjacent, avoid reindexing the first one twice.
        is_non_adjacent = predecessors[1:] != positions[:-1]
        self._file(
            np.concatenate(
                [predecessors[:1], predecessors[1:][is_non_adjacent], positions]
            )
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` under their merge waves."""
        right = self._symbols.take(self._next.take(positions))
        self._rank_at[positions] = ranks = self._merges.ranks(
            self._symbols.take(positions), right
        )
        waves = self._merges.waves.take(ranks)
        order = waves.argsort(kind="stable")
        waves = waves.take(order)
        entries = (positions << 32 | ranks).take(order)
        starts = [0, *((waves[1:] != waves[:-1]).nonzero()[0] + 1).tolist()]
        for wave, start, end in zip(
            waves[starts].tolist(), starts, [*starts[1:], None]
        ):
            if wave in self._occurrences:
                self._occurrences[wave].append(entries[start:end])
            elif wave:
                self._occurrences[wave] = [entries[start:end]]
                heapq.heappush(self._active_waves, wave)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping the first, third, etc."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _schedule_merge_waves(merges: Sequence[Sequence[int]]) -> np.ndarray:
    """Return the 1-based wave of each rank, followed by 0 for non-mergeable pairs.

    A merge depends on the merges that produce its two tokens, and on earlier merges that could
    consume either token: those that end with its left token or begin with its right token.
    """
    token_wave = {}
    left_wave = {}
    right_wave = {}
    waves = []
    for left, right, merged in merges:
        input_wave = max(token_wave.get(left, 0), token_wave.get(right, 0))
        token_wave[merged] = wave = 1 + max(
            input_wave, right_wave.get(left, 0), left_wave.get(right, 0)
        )
        left_wave[left] = max(left_wave.get(left, 0), wave)
        right_wave[right] = max(right_wave.get(right, 0), wave)
        waves.append(wave)
    return np.array([*waves, 0], np.min_scalar_type(max(waves, default=0)))


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - _SLOT_BITS)).view(
        np.int64
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
