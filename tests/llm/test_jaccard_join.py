import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from arbortally.llm import jaccard_join
from arbortally.llm.jaccard_join import drop_near_duplicates, assign_similarity_classes
from arbortally.llm.minhash import Banding, ngram_sets
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import collect_multiset, find_connected_components


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def ngrams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(texts):
    shingles = list(map(ngrams, texts))
    return [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= 0.8
    ]


def test_lsh_banding_achieves_target_recall():
    banding = Banding.for_recall(0.8, 0.9)
    assert (
        Banding(banding.bands - 1, banding.rows).recall(0.8)
        < 0.9
        <= banding.recall(0.8)
    )
    full_texts = [generate_text(n, 104) for n in range(1000)]
    prefixes = [" ".join(text.split()[:84]) for text in full_texts]
    full_buckets, prefix_buckets = (
        banding.buckets(ngram_sets(texts, 5)) for texts in (full_texts, prefixes)
    )
    assert np.mean((full_buckets == prefix_buckets).any(axis=1)) == pytest.approx(
        banding.recall(0.8), abs=0.03
    )


def test_similarity_classes_and_degrees_match_brute_force(spark, as_if_large):
    texts = [apply_random_edits(generate_text(1, 120), n % 4, n) for n in range(60)] + [
        generate_text(2, 100)
    ]
    for n in range(12):
        texts.append(apply_random_edits(texts[-1], 2, n))
    texts += [f"{generate_text(3, 60)} {generate_text(n, 12)}" for n in range(10, 30)]
    texts += [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 300, 0),
    ]
    texts += [
        generate_text(5, 14),
        generate_text(5, 12),
        None,
        "",
        " ",
        "Two words",
        "two  WORDS",
        "two",
    ]
    edges = brute_force_similar_pairs(texts)
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(texts)), edges)
    expected = sorted(
        (n, min(component), len(component), degrees[n])
        for component in components
        for n in component
    )
    docs = make_numbered_documents(spark, texts, "n_links", "text_key", "_salt")
    actual = collect_sorted_by_id(assign_similarity_classes(docs, cell_size=8))
    assert [(r.doc_id, r.class_id, r.class_size, r.n_links) for r in actual] == expected


def test_deduplication_keeps_one_row_per_class(spark):
    a, b, c, d = (generate_text(n, 200) for n in range(4))
    rows = [
        (9, a),
        (2, apply_random_edits(a, 1, 0)),
        (None, a),
        *[(5, b)] * 40,
        (None, c),
        (None, c),
    ]
    rows += [(5, d), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "place", "row"))
    expected = [rows[1], (5, b), (None, c), (5, d), (7, None)]
    assert collect_multiset(deduplicated_df) == Counter(
        (*row, "mine", "mine") for row in expected
    )


def test_deduplicates_large_cluster_without_comparing_all_cell_pairs(
    spark, monkeypatch
):
    near_duplicates = [
        apply_random_edits(generate_text(1, 150), 1, n) for n in range(600)
    ]
    outliers = [
        apply_random_edits(near_duplicates[n], 3 + n % 2, 1000 + n) for n in range(12)
    ]
    texts = (
        outliers
        + near_duplicates
        + [
            generate_text(2, 150),
            apply_random_edits(generate_text(2, 150), 1, 0),
            generate_text(3, 150),
        ]
    )
    original_verify = jaccard_join._verified
    row_counts = []

    def count_and_verify(tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    deduplicated_df = drop_near_duplicates(
        make_numbered_documents(spark, texts), cell_size=20
    )
    components = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        map(min, components)
    )
    # Comparing all cell pairs would replicate each text 30 times. After the first (ring) pass,
    # only the outliers remain unresolved.
    first_pass_count, second_pass_count = row_counts
    assert first_pass_count <= 2 * len(texts)
    assert second_pass_count < 30 * len(near_duplicates) / 10


def test_handles_empty_table(spark):
    assert assign_similarity_classes(make_numbered_documents(spark, [])).count() == 0
