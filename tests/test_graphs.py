"""Test connected components, co-occurrence and edit distance against brute-force implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from arbortally.operators.components import local_connected_components, with_component
from arbortally.operators.cooccurrence import shared_member_links
from arbortally.operators.edit_distance import edit_distance_join, single_edit_links
from arbortally.scratch import materialize
from tests.support import (
    find_connected_components,
    edit_distance,
    group_nodes_by_label,
    collect_tuples,
    may_be_within_edit_distance,
)


def _add_typos(rng, text, n_edits, alphabet="abé🌳"):
    """Return `text` with up to `n_edits` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def _assert_join_is_exact(spark, left, right, k):
    dfs = [
        spark.createDataFrame([(text,) for text in [*texts, None]], f"{name} string")
        for name, texts in (("new", left), ("old", right))
    ]
    pairs = [(a, b) for a in set(left) for b in set(right) if abs(len(a) - len(b)) <= k]
    expected = [(a, b, d) for a, b in pairs if (d := edit_distance(a, b)) <= k]
    assert sorted(collect_tuples(edit_distance_join(*dfs, k))) == sorted(expected)


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each DataFrame materialized by an edit distance join."""
    row_counts = []

    def materialize_spy(df, **metrics):
        materialized = materialize(df, **metrics)
        row_counts.append(materialized.n_rows)
        return materialized

    for module in ("edit_distance", "joins"):
        monkeypatch.setattr(
            f"arbortally.operators.{module}.materialize", materialize_spy
        )
    return row_counts


@pytest.mark.usefixtures("any_size")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(i, 200) for i in range(201, 300)]
        + [(300, 300)]
    )
    edges += [(rng.randrange(301, 400), rng.randrange(301, 400)) for _ in range(50)]
    edges_df = spark.createDataFrame(edges + edges[:5], "x bigint, y bigint")
    node_labels = collect_tuples(
        with_component(spark.range(410), "id", edges_df, "label")
    )
    assert len(node_labels) == 410
    assert group_nodes_by_label(node_labels) == find_connected_components(
        range(410), edges
    )


def test_supports_struct_nodes_with_null_fields(spark):
    def build_node_expr(id_expr):
        return f"named_struct('n', {id_expr}, 'tag', nullif({id_expr} % 2, 0))"

    edges_df = (
        spark.range(10)
        .filter("id % 5 != 4")
        .selectExpr(build_node_expr("id"), build_node_expr("(id + 1)"))
    )
    nodes_df = spark.range(11).selectExpr("id", f"{build_node_expr('id')} AS node")
    node_labels = collect_tuples(
        with_component(nodes_df, "node", edges_df, "label").select("id", "label.n")
    )
    assert group_nodes_by_label(node_labels) == group_nodes_by_label(
        [(n, n // 5) for n in range(11)]
    )


def test_local_connected_components_converges_on_long_shuffled_chain():
    chain = np.random.default_rng(0).permutation(200_000)
    assert local_connected_components(200_001, chain[:-1], chain[1:]).tolist() == [
        0
    ] * 200_000 + [200_000]


@pytest.mark.parametrize("seed", range(3))
def test_shared_member_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [str(i) for i in range(70)]
    rows = [(rng.choice(keys), rng.randrange(70)) for _ in range(170)]
    rows += [(key, 0) for key in keys[:25]] + [
        ("69", member) for member in range(0, 70, 4)
    ]
    rows += rows[:30] + [(key, None) for key in keys] + [(None, 1), (None, 2)]
    members = {key: {m for k, m in rows if k == key and m is not None} for key in keys}
    expected = {
        (a, b) for a, b in product(keys, keys) if len(members[a] & members[b]) >= 2
    }

    df = spark.createDataFrame(rows, "name string, tree bigint")
    edges = collect_tuples(shared_member_links(df, "name", "tree"))
    assert set(edges) <= expected
    assert find_connected_components(keys, edges) == find_connected_components(
        keys, expected
    )


def test_edge_count_is_linear_when_all_keys_share_two_members(spark):
    df = spark.range(60_000).selectExpr("string(id div 2) AS name", "id % 2 AS tree")
    assert shared_member_links(df, "name", "tree").count() == 29_999


def test_single_edit_components_match_brute_force(spark):
    rng = random.Random(2)
    base_strings = ["", "ab", "aaaa", "parc du pré", "🌳é" * 6, "x" * 60]
    texts = sorted(
        {
            _add_typos(rng, rng.choice(base_strings), rng.randrange(4))
            for _ in range(250)
        }
    )
    nodes = range(len(texts))
    expected = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if may_be_within_edit_distance(texts[a], texts[b], 1)
    ]

    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    edges = collect_tuples(single_edit_links(df, "id", "text"))
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected
    )


def test_edge_count_is_linear_when_strings_differ_at_one_position(spark):
    rows = [(i, f"PARC {chr(0x4E00 + i)}") for i in range(10_000)]
    df = spark.createDataFrame(rows, "id bigint, text string")
    assert single_edit_links(df, "id", "text").count() == 9_999


@pytest.mark.parametrize("k", [0, 1, 2, 3])
def test_edit_distance_join_on_short_and_typical_strings(spark, k):
    rng = random.Random(k)
    base_strings = ["", "a", "abab", "éé🌳éé", "parc de la montagne"]
    left, right = (
        [
            _add_typos(rng, rng.choice(base_strings), rng.randrange(4))
            for _ in range(300)
        ]
        for _ in "lr"
    )
    _assert_join_is_exact(spark, left, right, k)


@pytest.mark.usefixtures("any_size")
def test_edit_distance_join_on_strings_with_long_common_suffix(spark):
    rng = random.Random(9)
    suffix = "".join(rng.choices("abcdef", k=75))
    base_strings = ["".join(rng.choices("abcdef", k=5)) + suffix for _ in range(60)]
    left, right = (
        [*base_strings, *[_add_typos(rng, text, 2) for text in base_strings[:20]]]
        for _ in "lr"
    )
    _assert_join_is_exact(spark, left, right, 2)


def test_edit_distance_join_on_similar_strings_with_long_common_prefix_and_suffix(
    spark,
):
    infixes = [
        "".join(letters)
        for size in range(5)
        for letters in product("a🌳é", repeat=size)
    ]
    dfs = [
        spark.createDataFrame(
            [("a🌳" * 90 + infix + "é" * 150,) for infix in infixes], f"{name} string"
        )
        for name in ("new", "old")
    ]
    actual = [
        (a[180:-150], b[180:-150], d)
        for a, b, d in collect_tuples(edit_distance_join(*dfs, 2))
    ]
    distances = [(a, b, edit_distance(a, b)) for a, b in product(infixes, infixes)]
    assert sorted(actual) == sorted(pair for pair in distances if pair[2] <= 2)


def test_common_suffix_does_not_cause_cartesian_product(spark):
    names_df = spark.range(20_000).selectExpr(
        "left(md5(string(id)), 16) || ', AIRE DE JEUX DU' AS old"
    )
    misspelled_df = names_df.selectExpr("'X' || substr(old, 2) AS new")
    pairs_df = edit_distance_join(misspelled_df, names_df, 1)
    assert collect_tuples(pairs_df.groupBy("distance").count()) == [(1, 20_000)]


def test_materialized_rows_per_string_are_bounded_with_common_suffix(
    spark, stored_rows
):
    rng = random.Random(3)
    old_names = [
        "".join(rng.choices("ABCDEFGHIJKLMNOP", k=14)) + ", SQUARE" for _ in range(100)
    ]
    _assert_join_is_exact(
        spark, [_add_typos(rng, name, 2) for name in old_names], old_names, 2
    )
    assert sum(stored_rows) < 25 * len(old_names)


def test_edit_distance_join_on_duplicate_empty_and_padded_strings(spark):
    padded = [f"{a}{'-' * 12}{b}" for a, b in product("abcdefg", repeat=2)]
    duplicates = ["", " ", "ORME, PARC"] * 40
    _assert_join_is_exact(
        spark, [*padded, *padded, *duplicates, "ORNE, PARC"], padded + duplicates, 2
    )


def test_long_strings_match_when_edits_shift_the_prefix(spark):
    text = "".join(random.Random(4).choices("abcdefghé🌳", k=60))
    texts = [
        prefix + text[:size]
        for prefix in ("", "X", "XY")
        for size in (30, 31, 32, 33, 60)
    ]
    _assert_join_is_exact(spark, texts, texts, 2)


def test_edit_distance_join_matches_only_within_blocking_key(spark):
    new_rows = [("maple", "north"), ("maple", "east"), ("birch", "south")]
    old_rows = [
        ("mapel", "north"),
        ("mapel", "east"),
        ("maples", "south"),
        ("birches", "south"),
    ]
    dfs = [
        spark.createDataFrame(rows, f"{name} string, area string")
        for name, rows in (("new", new_rows), ("old", old_rows))
    ]
    actual = collect_tuples(edit_distance_join(*dfs, 2, block="area"))
    assert sorted(actual) == [("birch", "birches", 2), ("maple", "mapel", 2)]
