import random

from arbortally.llm.merkle import likeness, locate_edits, merkle_tree, with_fingerprints
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import group_nodes_by_label

LINES = [f"{generate_text(n, 6)}. {generate_text(-n, 4)}!\n" for n in range(1, 200)]


def compare_pairs(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = documents(spark, rows, schema="doc_id int, old string, new string")
    trees_df = pairs_df.withColumns(
        {column: merkle_tree(column) for column in ("old", "new")}
    )
    comparison_columns = {
        "near": likeness("old", "new"),
        "edits": locate_edits("old", "new"),
    }
    return collect_sorted_by_id(trees_df.withColumns(comparison_columns))


def test_root_hashes_match_iff_texts_are_equal(spark):
    long_text = "".join(LINES) * 50
    texts = [
        None,
        "",
        " ",
        "\n",
        "a",
        "a",
        "a\n",
        "a\n\n",
        "a. b.",
        "b. a.",
        long_text,
        "a",
    ]
    texts += [long_text + "x", long_text]
    docs = documents(
        spark, [(None, text) for text in texts], "fingerprint", "tree", "row"
    )
    actual = with_fingerprints(docs).collect()
    assert len(actual) == len(texts)
    assert group_nodes_by_label(
        enumerate(row.fingerprint for row in actual)
    ) == group_nodes_by_label(enumerate(row.text or "" for row in actual))
    assert with_fingerprints(docs.limit(0)).count() == 0


def test_locates_edited_sentence_and_preserves_other_section_hashes(spark):
    prefix = "".join(LINES[:90])
    suffix = "".join(LINES[90:])
    pairs = [
        (prefix + suffix, prefix + "Ünïcode 😀.\n" + suffix),
        (suffix, suffix),
        ("a", "b"),
    ]
    inserted, identical, unrelated = compare_pairs(spark, pairs)
    offset = len(prefix)
    assert list(map(tuple, inserted.edits)) == [(offset, offset, offset, offset + 11)]
    assert len(inserted.old.sections.hashes) > 10
    assert (
        len(set(inserted.old.sections.hashes) - set(inserted.new.sections.hashes)) <= 1
    )
    assert 0.98 < inserted.near < 1
    assert (identical.near, identical.edits, unrelated.near) == (1, [], 0)


def test_applying_edits_reconstructs_new_text(spark):
    rng = random.Random(1)
    fragments = [*LINES[:6], "\n", "# Title\n", "no end", "x. "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(400)]
    pairs = list(zip(texts[::2], texts[1::2]))
    for (old, new), row in zip(pairs, compare_pairs(spark, pairs), strict=True):
        for old_start, old_end, new_start, new_end in reversed(row.edits):
            old = old[:old_start] + new[new_start:new_end] + old[old_end:]
        assert old == new
