import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arbortally.llm import queries
from arbortally.llm.language_id import identify_languages, train_language_models
from arbortally.llm.suffix_automaton import build_automaton_edges, count_phrases
from arbortally.sources.tables import read_table
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    make_numbered_documents,
    find_plan_nodes,
    generate_text,
)


def make_labelled_documents(spark, rows):
    return documents(spark, rows, "label", "draw", schema="lang string, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_count_phrases_uses_greedy_longest_match(reference, text):
    expected, phrase = 0, None
    for character in text:
        if phrase is not None and phrase + character in reference:
            phrase += character
        else:
            expected, phrase = expected + 1, character
    text_bytes = np.frombuffer(text.encode(), np.uint8).reshape(-1, 1)
    assert count_phrases(build_automaton_edges(reference.encode()), text_bytes) == [
        expected
    ]


def test_identify_languages_handles_edge_case_rows(spark):
    rows = [(lang, generate_text(n, 80, lang)) for lang in SYLLABLES for n in range(30)]
    models = train_language_models(
        make_labelled_documents(spark, [*rows, (None, "x"), ("dd", None), ("ee", "12")])
    )
    assert [model.name for model in models] == list(SYLLABLES)
    cases = [
        (None, "und", False),
        ("", "und", False),
        ("12 + 7 = ?", "und", False),
        (generate_text(99, 12, "cc").upper().replace(" ", "!! | "), "cc", True),
        (
            generate_text(99, 2000, "aa") + " " + generate_text(99, 60_000, "bb"),
            "bb",
            True,
        ),
        *[(generate_text(98, 5), "aa", True)] * 2,
    ]
    texts = [case[0] for case in cases]
    docs = make_numbered_documents(
        spark, [*texts, "why did the quick fox jump by the dozy dog"], "score"
    )
    result_df = identify_languages(docs, models)
    *actual, unseen_language_row = collect_sorted_by_id(result_df)
    assert [(row.text, row.lang_pred, row.accepted) for row in actual] == cases
    assert [round(row.score) for row in actual] == [0, 0, 0, 1, 1, 1, 1]
    assert not unseen_language_row.accepted
    assert not find_plan_nodes(result_df, "Exchange")
    assert identify_languages(docs.limit(0), models).count() == 0


def test_breaks_ties_by_name_and_enforces_max_languages(spark):
    same_text_df = make_labelled_documents(
        spark, [("y", "same text"), ("x", "same text")]
    )
    row = identify_languages(
        documents(spark, [(None, "same")]), train_language_models(same_text_df)
    ).first()
    assert (row.lang_pred, row.score) == ("x", 0.5)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_models(same_text_df, max_languages=1)


def test_predicts_undetermined_without_training_labels(spark):
    actual = collect_sorted_by_id(
        identify_languages(
            make_numbered_documents(spark, ["word", "1"]),
            train_language_models(make_labelled_documents(spark, [])),
        )
    )
    assert [(row.lang_pred, row.accepted) for row in actual] == [
        ("und", True),
        ("und", False),
    ]


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        np.mean(
            [
                row.accepted and row.lang_pred == row.lang
                for row in held_out_df.collect()
            ]
        )
        >= 0.98
    )
