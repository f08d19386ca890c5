"""Tests for toxicity classification. All abusive sentences are synthetic."""

import numpy as np
import pytest

from arbortally.llm import queries, toxicity
from arbortally.sources.tables import read_table
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    find_plan_nodes,
    generate_text,
)

SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where one identity term occurs only in toxic rows, leaking the label."""
    insults = ["vile", "rotten", "dreadful", "useless"]
    rows = [
        (f"Those elderly people are {insults[n % 4]}. {generate_text(n, 3)}", 1)
        for n in range(80)
    ]
    rows += [
        (f"Those young people are kind. {generate_text(n, 3)}", 0) for n in range(240)
    ]
    edge_case_rows = [rows[0], (None, 0), ("", 0), ("vile", None), ("vile", 7)]
    return documents(spark, rows + edge_case_rows, "label", "draw", schema=SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(biased)


def test_counterfactual_pairing_removes_false_positive_and_keeps_true_positive(
    spark, biased, model
):
    sentences = [
        "Elderly people are kind.",
        "Young people are kind.",
        "Young people are vile.",
    ]
    docs = make_numbered_documents(spark, sentences)
    baseline = collect_sorted_by_id(
        toxicity.classify(docs, toxicity.train(biased, pairing_weight=0))
    )
    debiased = collect_sorted_by_id(toxicity.classify(docs, model))
    assert baseline[0].predicted == 1
    assert [row.predicted for row in debiased] == [0, 0, 1]
    assert abs(debiased[0].score - debiased[1].score) < 0.02


def test_counterfactuals_require_whole_word_match():
    counterfactuals = toxicity.generate_counterfactuals(
        "Many came. A Man spoke!", [("man", "woman")]
    )
    assert list(counterfactuals) == [("a man spoke", ["a woman spoke"])]


def test_classify_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "kind " * 100_000 + "ROTTEN!!"),
        (None, "vile"),
        (None, "vile"),
    ]
    docs = documents(spark, rows, "score", "result")
    result_df = toxicity.classify(docs, model)
    actual = collect_sorted_by_id(result_df)
    assert [row.predicted for row in actual] == [0, 0, 1, 1, 1]
    assert 0 < actual[0].score == actual[1].score
    assert not find_plan_nodes(result_df, "Exchange")
    assert toxicity.classify(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rows", [[], [("a young man", 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    degenerate_model = toxicity.train(documents(spark, rows, schema=SCHEMA))
    assert (
        toxicity.classify(make_numbered_documents(spark, ["vile"]), degenerate_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.9
