r"""Pre-tokenization: splitting text into the pre-tokens within which byte-level BPE merges apply.

The boundaries match those of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

They are determined by the classes of adjacent characters, so they are computed for a whole block of
texts at once, without allocating a Python string per pre-token.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from arbortally.llm.text_arrays import TextBlock

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits texts into pre-tokens. Each occurrence of a special token is a single pre-token."""

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        alternatives = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._special = re.compile(f"({alternatives})")
        self._classes: dict[str, int] = {}

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 bytes of all pre-tokens in order, and the pre-token count per text."""
        # Splitting on a capturing group puts the special tokens at odd indices.
        split_texts = [self._special.split(text) for text in texts]
        segments = [segment for parts in split_texts for segment in parts]
        special_mask = [i % 2 for parts in split_texts for i in range(len(parts))]
        block = TextBlock(segments)
        is_boundary = self._cuts_between_classes(block)
        for segment, start, is_special in zip(
            segments, block.bounds.tolist(), special_mask
        ):
            if is_special:
                is_boundary[start + 1 : start + len(segment)] = False
            elif "'" in segment:
                _split_contractions(segment, is_boundary[start:])

        data = np.frombuffer("".join(texts).encode() + b"\0", np.uint8)
        is_byte_boundary = np.zeros(len(data), bool)
        is_byte_boundary[data & 0xC0 != 0x80] = is_boundary
        offsets = np.flatnonzero(is_byte_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        text_ends = np.cumsum([len(text.encode()) for text in texts], dtype=np.int32)
        counts = np.diff(offsets.searchsorted(text_ends), prepend=0)
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers), counts

    def _cuts_between_classes(self, block: TextBlock) -> np.ndarray:
        """Return a mask marking each pre-token's start position and the end of the block."""
        classes = block.mapped(self._class_of, np.uint8)
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[block.bounds] = False
        # Split off the last whitespace character before non-whitespace. If it is a plain space,
        # attach it to the following pre-token.
        is_last_whitespace = (classes == _SPACE) & is_boundary[1:]
        is_boundary[1:] &= block.codes != ord(" ")
        is_boundary[:-1] |= is_last_whitespace
        is_boundary[block.bounds] = True
        return is_boundary

    def _class_of(self, character: str) -> int:
        # Token ids must match the tokenizers library, whose Unicode version may differ from
        # Python's, so classify with its regex engine.
        if character not in self._classes:
            matching_classes = (
                char_class
                for char_class, pattern in _CLASS_PATTERNS.items()
                if not normalizers.Replace(Regex(pattern), "").normalize_str(character)
            )
            self._classes[character] = next(matching_classes, _OTHER)
        return self._classes[character]


def _split_contractions(segment: str, is_boundary: np.ndarray) -> None:
    for match in _CONTRACTION.finditer(segment):
        if is_boundary[match.start()]:
            is_boundary[match.start() + 1], is_boundary[match.end()] = False, True
