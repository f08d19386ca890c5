import math
from collections import Counter, defaultdict

import pytest

from arbortally.llm import kneser_ney, quality
from arbortally.llm.kneser_ney import BASE_PROBABILITY, END, FALLBACK_DISCOUNTS, START
from tests.llm.support import collect_sorted_by_id, documents, generate_text

SCHEMA = "doc_id bigint, lang string, text string"
TRUSTED_DOCS = [
    (n, lang, generate_text(n, 12, lang)) for lang in ("aa", "cc") for n in range(12)
]
TRUSTED_DOCS += [TRUSTED_DOCS[0], (None, None, "tiny"), (1, "aa", None), (2, "aa", "")]


def ngrams(text, order):
    padded = START * (order - 1) + text.replace("\0", "�") + END
    return [padded[i : i + order] for i in range(len(text) + 1)]


class ReferenceModel:
    """Textbook recursive Kneser-Ney implementation backed by dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts if text for ngram in ngrams(text, order)
        )
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            discounts = [0, *FALLBACK_DISCOUNTS]
            for k in (1, 2, 3):
                if n[1] and n[k]:
                    estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    discounts[k] = estimate if 0 < estimate < k else discounts[k]
            self.discounts[length] = discounts
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return BASE_PROBABILITY
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram, 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        counts = Counter(ngrams(text, self.order))
        neg_log_likelihood = -sum(
            n * math.log(self.probability(ngram)) for ngram, n in counts.items()
        )
        return math.exp(neg_log_likelihood / counts.total())


def build_reference_model(lang):
    return ReferenceModel(
        [text for _, doc_lang, text in TRUSTED_DOCS if doc_lang == lang], order=5
    )


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(
        documents(spark, TRUSTED_DOCS, "gram", "count", schema=SCHEMA)
    )


@pytest.mark.parametrize("context", ["kalo", "zzka", "zzzz", START * 4])
def test_reference_model_probabilities_sum_to_one(context):
    reference = build_reference_model("aa")
    seen_mass = sum(
        reference.probability(context + char) for char in reference.followers[""]
    )
    n_unseen = 1 / BASE_PROBABILITY - len(reference.followers[""])
    assert seen_mass + n_unseen * reference.probability(context + "?") == pytest.approx(
        1
    )


def test_perplexities_match_reference_model_across_blocks(spark, model, as_if_large):
    texts = [
        (lang, generate_text(n, 30, lang))
        for lang in ("aa", "cc")
        for n in range(8, 20)
    ]
    texts += [
        ("aa", "﻿😀\0"),
        ("aa", "k"),
        (None, "tin"),
        ("aa", generate_text(0, 2000) * 150),
    ]
    docs = documents(
        spark, [(n, *row) for n, row in enumerate(texts)], "block", schema=SCHEMA
    )
    actual = collect_sorted_by_id(
        kneser_ney.compute_perplexities(docs, model, block_bytes=2000)
    )
    expected = [build_reference_model(lang).perplexity(text) for lang, text in texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected)


def test_applies_quantile_threshold_per_language(spark, model):
    rows = [(n, "aa", generate_text(50 + n, 40)) for n in range(8)]
    rows += [(8, "aa", "KA!! LO$$ MI##"), (9, "aa", generate_text(0, 40, "bb"))]
    rows += [(10, "cc", generate_text(0, 40, "bb"))] * 5
    rows += [
        (11, "aa", None),
        (12, "aa", ""),
        (13, "zz", "unknown"),
        (None, None, "tiny"),
    ]
    docs = documents(spark, rows, "keep", "threshold", "position", schema=SCHEMA)
    actual = collect_sorted_by_id(quality.classify(docs, model, quantile=0.8))
    expected = [True] * 8 + [False] * 2 + [True] * 5 + [False, False, None, True]
    assert [row.keep for row in actual] == expected
    assert actual[0].threshold == max(row.perplexity for row in actual[:8])
    assert [row.perplexity for row in actual[-4:-1]] == [None] * 3


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [], schema=SCHEMA)
    assert quality.classify(empty_df, kneser_ney.train(empty_df)).count() == 0
