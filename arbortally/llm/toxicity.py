"""A toxicity classifier trained to mitigate identity-term bias.

Abuse often names its target, so a naive classifier learns that words like "muslim" or "gay" are
toxic. Here each labelled sentence with an identity term is paired with counterfactuals that name
other groups, and any score difference is penalised (counterfactual logit pairing; Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is linear. Its binary features indicate that a text contains a word, a word with a given
stem, or two distinct words with that stem. Weights are non-negative, so padding abuse with harmless
text cannot lower its score.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbortally.functions.keys import named, total
from arbortally.llm.frames import sample_per_label, with_struct_fields
from arbortally.llm.paired_logit import PairDifference, fit_weights, sigmoid
from arbortally.llm.text_arrays import (
    TextBlock,
    list_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
)
from arbortally.scratch import materialize, scratch_scope

# English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (3, 5, 7)
# The evidence score at which a feature's L1 penalty is 1. Weaker features are penalised much more.
_FAIR_EVIDENCE = 5.0
_L2 = 0.05
# The logit for every text when there are no labelled training rows; a score of about 5%.
_UNTRAINED_BIAS = -3.0
_WORD = re.compile(r"[^\W_]+")
# Matches a sentence, splitting very long ones into chunks.
_SENTENCE = re.compile(r"[^.!?\n]{1,1000}[^\W_]*")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed word and stem features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_label: int = 5000,
    max_features: int = 4096,
    pairing_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the rows labelled 1 (toxic) or 0.

    Samples up to `texts_per_label` distinct, untruncated texts per label. Spark selects the
    `max_features` words and stems most indicative of toxicity, and only their occurrences are
    collected to the driver for fitting. `pairing_weight` is the penalty per unit of logit change
    when an identity term is swapped; 0 disables counterfactual pairing.

    Other labels, including null, are ignored, and duplicate rows count once. With no labelled rows,
    the model predicts every text as non-toxic.
    """
    df = labelled.select(
        named(text_col).alias("text"), named(label_col).cast("int").alias("toxic")
    )
    with scratch_scope():
        sample_df = sample_per_label(
            df.where("toxic IN (0, 1)"), "text", "toxic", texts_per_label
        )
        sample = materialize(sample_df, n_toxic=total("label"))
        if not sample.n_rows:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _UNTRAINED_BIAS)
        n_toxic = sample.metrics["n_toxic"]
        features, evidence = _select_top_features(
            sample.frame, n_toxic, sample.n_rows, max_features
        )
        examples_by_feature, labels = _occurrences(sample.frame, features)
        swaps = _counterfactual_differences(sample.frame, features, identity_terms)
    differences = [
        PairDifference(old, new, pairing_weight * weight) for old, new, weight in swaps
    ]
    l1 = (_FAIR_EVIDENCE / evidence) ** 3
    weights, bias = fit_weights(examples_by_feature, labels, differences, l1, _L2)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def classify(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are scored without truncation or a shuffle. Null and empty texts get the model's minimum
    score. Returns one row per input row, so duplicates are preserved and empty input gives empty
    output. Existing `score` and `predicted` columns are overwritten.
    """

    def score(texts: list[str]) -> pa.Array:
        text_ids, feature_ids = _extract_known_features(texts, model.features)
        scores = sigmoid(
            model.bias + np.bincount(text_ids, model.weights[feature_ids], len(texts))
        )
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs, map_texts(named(text_col), score, "score double, predicted int")
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, list[str]]]:
    """Yield (sentence, counterfactuals) for each identity term in each sentence."""
    text = text.lower()
    vocab = set(_WORD.findall(text))
    mentions = [
        (term, group) for group in identity_terms for term in group if term in vocab
    ]
    for sentence in _SENTENCE.findall(text) if mentions else ():
        words = _WORD.findall(sentence)
        for term, group in mentions:
            if term in words and (
                others := [other for other in group if other != term]
            ):
                variants = [
                    [other if word == term else word for word in words]
                    for other in others
                ]
                yield " ".join(words), [" ".join(variant) for variant in variants]


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and hashes for each text's distinct features."""

    def is_first_occurrence(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return ~pd.Index(hashes ^ text_ids).duplicated()

    block = TextBlock([text.lower() for text in texts])
    starts, ends = block.words(str.isalnum)
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(block.bounds))
    )
    word_hashes = block.hashes(starts, ends).view(np.int64)
    distinct = np.flatnonzero(is_first_occurrence(text_ids, word_hashes))
    feature_parts = [(text_ids[distinct], word_hashes[distinct])]
    for length in _STEM_LENGTHS:
        candidates = distinct[ends[distinct] - starts[distinct] > length]
        stems = block.hashes(starts[candidates], starts[candidates] + length).view(
            np.int64
        )
        for occurrence in (1, 2):
            is_first = is_first_occurrence(text_ids[candidates], stems)
            feature_parts.append(
                (text_ids[candidates[is_first]], stems[is_first] + occurrence)
            )
            candidates = candidates[~is_first]
            stems = stems[~is_first]
    return tuple(map(np.concatenate, zip(*feature_parts)))


def _extract_known_features(
    texts: list[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, index in `features`) pairs as parallel arrays."""
    text_ids, hashes = _extract_features(texts)
    feature_ids = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    known = np.flatnonzero(feature_ids >= 0)
    return np.divmod(
        np.unique(text_ids[known] * len(features) + feature_ids[known]), len(features)
    )


def _feature_lists(texts: list[str], features: np.ndarray) -> pa.ListArray:
    text_ids, feature_ids = _extract_known_features(texts, features)
    return list_array(
        text_ids.searchsorted(np.arange(len(texts) + 1)), feature_ids.astype(np.int32)
    )


def _select_top_features(
    sample: DataFrame, n_toxic: int, n_texts: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most indicative of toxicity, and their evidence scores.

    Evidence is the log ratio of a feature's smoothed frequency in toxic and non-toxic texts,
    weighted by the square root of the number of toxic texts that contain it.
    """

    def hashes_by_text(texts: list[str]) -> pa.Array:
        text_ids, hashes = _extract_features(texts)
        offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return list_array(offsets, hashes[text_ids.argsort(kind="stable")])

    def smoothed_rate(count: Column, n_labelled: int) -> Column:
        return count / max(n_labelled, 1) + 1 / n_texts

    n_pos = F.sum("label")
    n_neg = F.count_if(F.col("label") == 0)
    log_ratio = F.log(
        smoothed_rate(n_pos, n_toxic) / smoothed_rate(n_neg, n_texts - n_toxic)
    )
    top_features = (
        sample.withColumn(
            "hashes", map_texts(F.col("text"), hashes_by_text, "array<bigint>")
        )
        .select("label", F.explode("hashes").alias("feature"))
        .groupBy("feature")
        .agg(n_pos.alias("n_toxic"), (F.sqrt(n_pos) * log_ratio).alias("evidence"))
        .where((F.col("n_toxic") > 1) & (F.col("evidence") > 0))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _occurrences(
    sample: DataFrame, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return an inverted index from feature to example indices, and the example labels."""
    id_lists = map_texts(
        F.col("text"), lambda texts: _feature_lists(texts, features), "array<int>"
    )
    examples = sample.select("label", "draw", id_lists.alias("places")).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    feature_ids = pc.list_flatten(examples["places"]).to_numpy()
    text_ids = pc.list_parent_indices(examples["places"]).to_numpy()[
        feature_ids.argsort(kind="stable")
    ]
    ends = np.cumsum(np.bincount(feature_ids, minlength=len(features)))
    return np.split(text_ids, ends)[:-1], examples["label"].to_numpy()


def _counterfactual_differences(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> list[tuple[list[int], list[int], float]]:
    """Return the features removed and added by identity-term swaps, weighted by mention count.

    A swap changes only the word and stem features of two terms, so the size of the collected result
    is bounded by the term list.
    """

    def iter_differences(text: str) -> Iterator[tuple[list[int], list[int], float]]:
        for sentence, swapped in generate_counterfactuals(text, identity_terms):
            base, *variants = map(
                set, _feature_lists([sentence, *swapped], features).to_pylist()
            )
            for variant in variants:
                if variant != base:
                    yield sorted(base - variant), sorted(variant - base), 1 / len(
                        variants
                    )

    def process_block(texts: list[str]) -> pa.Array:
        ids_type = pa.list_(pa.int32())
        swap_type = pa.struct(
            [("removed", ids_type), ("added", ids_type), ("share", pa.float64())]
        )
        return pa.array(
            [list(iter_differences(text)) for text in texts], pa.list_(swap_type)
        )

    return_type = "array<struct<removed: array<int>, added: array<int>, share: double>>"
    swaps = (
        sample.select(
            map_texts(F.col("text"), process_block, return_type).alias("swaps")
        )
        .select(F.inline("swaps"))
        .groupBy("removed", "added")
        .agg(F.round(F.sum("share"), 6))
    )
    return sorted(map(tuple, swaps.collect()))
