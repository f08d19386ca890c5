"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is parsed into
the longest phrases that occur in that reference. Each phrase costs the logarithm of the reference
length, so the total estimates cross-entropy and low-resource languages are compared fairly. The
language with the lowest cost is predicted. Text is normalized by lowercasing letters and collapsing
each run of non-letters into a single space.
"""

import math
import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named
from arbortally.llm.frames import sample_per_label, with_struct_fields
from arbortally.llm.suffix_automaton import build_automaton_edges, count_phrases
from arbortally.llm.text_arrays import (
    TextBlock,
    iter_blocks,
    map_texts,
    sizes_to_offsets,
    to_python_strings,
    struct_array,
)
from arbortally.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorized parsing. Each lane starts a new
# phrase, which penalises all languages equally.
LANE_BYTES = 256
_BLOCK_BYTES = 1 << 23
# Softmax temperature: a margin of this many bits multiplies a language's odds by e. Phrases are not
# independent evidence, so doubling the odds for each bit would be heavily overconfident.
_BITS_PER_LOGIT = 8.0
_PREDICTION = "lang_pred string, score double, bits_per_byte double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    name: str
    bits_per_phrase: float
    edges: np.ndarray


def train_language_models(
    labelled_docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 500,
    reference_bytes: int = 1 << 16,
    max_languages: int = 200,
) -> list[LanguageModel]:
    """Build one suffix automaton per label from a bounded sample of its documents.

    Up to `texts_per_language` distinct texts are sampled into a reference of at most
    `reference_bytes`. Rows with no label or no letters are ignored, and texts are deduplicated.
    Raises ValueError for more than `max_languages` labels, since every task receives all automata
    (at most 36 bytes per byte of reference text).
    """

    def build_automaton(sample: pa.Table) -> pa.Table:
        texts = to_python_strings(sample.sort_by("draw")["text"])
        normalized = [
            doc for block in iter_blocks(texts) for doc in _normalize_texts(block)
        ]
        # Sort long texts last so the truncated reference covers many authors where possible.
        normalized.sort(key=lambda doc: len(doc) > reference_bytes // 16)
        reference = b"".join(normalized)[:reference_bytes]
        return pa.table(
            {
                "name": sample["label"][:1].cast(pa.string()),
                "n_bytes": [len(reference)],
                "edges": [build_automaton_edges(reference).tobytes()],
            }
        )

    valid_docs = labelled_docs.filter(named(text).rlike(r"\p{L}"))
    with scratch_scope():
        automata = materialize(
            sample_per_label(valid_docs, text, lang, texts_per_language)
            .withColumn("text", F.substring("text", 1, reference_bytes))
            .groupBy("label")
            .applyInArrow(build_automaton, "name string, n_bytes bigint, edges binary")
        )
        if automata.n_rows > max_languages:
            raise ValueError(f"{automata.n_rows} labels are more than max_languages")
        # A phrase is encoded as either an offset into the reference or one of 256 literal bytes.
        return [
            LanguageModel(
                name,
                math.log2(n_bytes + 256),
                np.frombuffer(edges, np.int32).reshape(-1, 3),
            )
            for name, n_bytes, edges in sorted(automata.frame.collect())
        ]


def identify_languages(
    docs: DataFrame,
    models: list[LanguageModel],
    text: str = "text",
    max_bits_per_byte: float = 5.5,
) -> DataFrame:
    """Add language prediction columns based on each full, untruncated text, without a shuffle.

    - `lang_pred`: the lowest-cost language, with ties broken by name.
    - `score`: the confidence in that language relative to the others, from 0 to 1.
    - `bits_per_byte`: its cross-entropy, excluding the first phrase.
    - `accepted`: whether the cross-entropy is at most `max_bits_per_byte`. It is higher for unknown
      languages and gibberish, which match only two or three letters at a time.

    Null texts and texts with no letters are labelled `und` with score 0 and are not accepted. If
    `models` is empty, all texts are `und` and those containing a letter are accepted, since there
    is no evidence to reject them. Each input row yields one output row, so duplicates are preserved
    and empty input yields empty output. Existing columns with the same names are overwritten.
    """

    def predict(texts: list[str]) -> pa.Array:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        if not models:
            return _undetermined_predictions(has_letter)
        phrase_counts, n_bytes = cross_parse(texts, models)
        bits_per_phrase = np.array([model.bits_per_phrase for model in models])
        bits = phrase_counts * bits_per_phrase
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        odds = np.exp((min_bits[:, None] - bits) / _BITS_PER_LOGIT)
        entropy = (min_bits - bits_per_phrase[best_idx]) / n_bytes
        names = pa.array([*(model.name for model in models), UNDETERMINED])
        return struct_array(
            lang_pred=names.take(np.where(has_letter, best_idx, len(models))),
            score=has_letter / odds.sum(axis=1),
            bits_per_byte=pa.array(entropy, mask=~has_letter),
            accepted=has_letter & (entropy <= max_bits_per_byte),
        )

    return with_struct_fields(
        docs, map_texts(named(text), predict, _PREDICTION, _BLOCK_BYTES)
    )


def cross_parse(
    texts: list[str], models: list[LanguageModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts by text (row) and language (column), and the bytes parsed per text."""
    normalized = [
        doc for block in iter_blocks(texts) for doc in _normalize_texts(block)
    ]
    n_bytes = np.array([len(doc) for doc in normalized])
    # References never contain a zero byte, so each padding byte counts as exactly one phrase.
    padding = -n_bytes % LANE_BYTES
    padded = b"".join(doc + bytes(n) for doc, n in zip(normalized, padding.tolist()))
    lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
    lane_offsets = sizes_to_offsets((n_bytes + padding) // LANE_BYTES)[:-1]
    phrase_counts = [
        np.add.reduceat(count_phrases(model.edges, lanes), lane_offsets) - padding
        for model in models
    ]
    return np.column_stack(phrase_counts), n_bytes


def _normalize_texts(texts: list[str]) -> list[bytes]:
    """Return each text's words as lowercase UTF-8, separated and surrounded by single spaces."""

    def normalize_char(character: str) -> int:
        return ord(
            character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
        )

    block = TextBlock([f" {text} " for text in texts])
    codes = block.mapped(normalize_char, "<u4")
    keep_mask = codes != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[block.bounds[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    joined = codes.take(indices).tobytes().decode("utf-32-le")
    return [
        joined[start:end].encode()
        for start, end in pairwise(indices.searchsorted(block.bounds))
    ]


def _undetermined_predictions(has_letter: np.ndarray) -> pa.Array:
    return struct_array(
        lang_pred=[UNDETERMINED] * len(has_letter),
        score=np.zeros(len(has_letter)),
        bits_per_byte=pa.nulls(len(has_letter), pa.float64()),
        accepted=has_letter,
    )
