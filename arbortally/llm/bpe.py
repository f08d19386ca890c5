"""Byte-level BPE encoding and decoding of documents, with ids matching the tokenizers library.

No shuffle is required. Each task pre-tokenizes its texts into pieces, builds one pair occurrence
index over the distinct pieces, and maps the merged pieces back to their documents.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm.frames import with_struct_fields
from arbortally.llm.pair_index import TOMBSTONE, MergeTable, PairIndex
from arbortally.llm.pieces import PreTokenizer
from arbortally.llm.text_arrays import (
    SMALL_BLOCK_SIZE,
    block_slices,
    iter_blocks,
    list_array,
    map_texts,
    sizes_to_offsets,
    to_python_strings,
    struct_array,
)

# Bytes of a partition's text covered by one pair index. Keeps task memory within about 200 MB.
INDEX_BYTES = 1 << 22


class BytePairTokenizer:
    """A pretrained byte-level BPE tokenizer loaded from a `tokenizer.json` file.

    Special tokens that appear in the text are encoded as such, but none are inserted. No truncation
    or padding is applied. The file only needs to be available on the driver.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocabulary: dict[str, int] = config["model"]["vocab"]
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        alphabet = _byte_alphabet()
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._cutter = PreTokenizer(self.special_ids)
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._merges = MergeTable(
            [[vocabulary[t] for t in (a, b, a + b)] for a, b in pairs]
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special_ids.items()}
        self.n_ids = max(id_to_bytes) + 1
        # Unknown ids map to an extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.n_ids + 1)], pa.binary()
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text in a non-empty batch."""
        pieces, counts = zip(*map(self._cutter.cut, iter_blocks(texts)))
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._merged(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            ids.offsets.to_numpy()[sizes_to_offsets(np.concatenate(counts))], ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for block in block_slices(lengths, SMALL_BLOCK_SIZE):
            ids = token_ids[block].flatten().fill_null(-1).to_numpy()
            lookup_ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
            token_bytes = list_array(
                sizes_to_offsets(lengths[block]), self._spellings.take(lookup_ids)
            )
            texts += to_python_strings(pc.binary_join(token_bytes, b""))
        return pa.array(texts, pa.string())

    def _merged(self, pieces: pa.BinaryArray) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.binary_length(pieces))
        symbols = self._byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        ]
        for token, token_id in self.special_ids.items():
            if (index := pieces.index(token.encode()).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = TOMBSTONE
                symbols[offsets[index]] = token_id
        symbols = PairIndex(symbols, offsets, self._merges).merge_all()
        token_starts = np.flatnonzero(symbols != TOMBSTONE)
        return list_array(token_starts.searchsorted(offsets), symbols[token_starts])


def encode(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding `n_tokens` and `token_ids`.

    If `with_decoded` is set, the ids are also decoded into `decoded` in the same pass. Null or
    empty text produces no tokens. There is one output row per input row, so duplicates are kept
    and empty input produces empty output. Existing columns with the same names are overwritten.
    """

    def encode_block(texts: list[str]) -> pa.Array:
        ids = tokenizer.encode(texts)
        extra_fields = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
        return struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()), token_ids=ids, **extra_fields
        )

    schema = "n_tokens bigint, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        docs, map_texts(named(text), encode_block, schema, INDEX_BYTES)
    )


def decode(
    df: DataFrame, tokenizer: BytePairTokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Add or overwrite `decoded` with the text of each row's token ids, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. Incomplete UTF-8
    sequences decode to U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "string")(named(token_ids))
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else a code point above 255."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normaliser or affixes, is supported"
        )
