import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arbortally.llm import bpe, queries
from arbortally.llm.pair_index import TOMBSTONE, MergeTable, PairIndex
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    find_plan_nodes,
    generate_text,
)

FRAGMENTS = [
    *"as'tld 1!é\n\t\x1c\x85\xa0\0²😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=30), min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer_and_round_trips(
    tokenizer, library_tokenizer, texts
):
    ids = tokenizer.encode(texts)
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encode_handles_edge_case_rows(spark, tokenizer, library_tokenizer):
    long_text = generate_text(0, 60_000) + "=" * 30_001 + " " * 1001
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (None, "﻿no id"),
    ]
    docs = documents(spark, rows, "token_ids", "row", "a.b")
    encoded_df = bpe.encode(docs, tokenizer, with_decoded=True)
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "n_tokens",
        "token_ids",
        "decoded",
    ]
    assert not find_plan_nodes(encoded_df, "Exchange")
    for (_, text), row in zip(rows, collect_sorted_by_id(encoded_df), strict=True):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids, row.decoded) == (len(ids), ids, text or "")
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_decode_handles_malformed_and_unknown_ids(spark, tokenizer, library_tokenizer):
    id_lists = [[15496, 50256], [47249], [15496, 99_999], [], None, [None, 15496]]
    tokens_df = documents(
        spark, list(enumerate(id_lists)), schema="doc_id int, token_ids array<int>"
    )
    non_null_id_lists = [[i for i in ids or [] if i is not None] for ids in id_lists]
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False)
        for ids in non_null_id_lists
    ]
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(tokens_df, tokenizer))
    ] == expected


def test_rejects_incompatible_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="before any merge"):
        MergeTable([(2, 0, 3), (0, 1, 2)])


def test_round_trip_query_hashes_every_document(spark, sample_dir, library_tokenizer):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library_tokenizer.encode(doc["text"], add_special_tokens=False).ids
        ids_csv = ",".join(map(str, ids))
        expected.add(
            (doc["doc_id"], len(ids), hash_text(ids_csv), hash_text(doc["text"]))
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_independent_merges_are_batched_together():
    table = MergeTable(
        [(0, 1, 4), (2, 3, 5), (0, 3, 6), (1, 2, 7), (4, 5, 8), (8, 0, 9)]
    )
    assert table.waves.tolist() == [1, 1, 1, 2, 2, 3, 0]


def test_batched_merges_match_merging_in_rank_order():
    rng = random.Random(8)
    for _ in range(100):
        merges = {}
        while len(merges) < 30:
            id_limit = rng.randint(3, 3 + len(merges))
            merges.setdefault(
                (rng.randrange(id_limit), rng.randrange(id_limit)), 3 + len(merges)
            )
        pretokens = [rng.choices(range(3), k=rng.randint(1, 40)) for _ in range(30)]
        expected = [bytes(pretoken) for pretoken in pretokens]
        for pair, merged_id in merges.items():
            expected = [
                pretoken.replace(bytes(pair), bytes([merged_id]))
                for pretoken in expected
            ]
        table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
        offsets = np.cumsum([0, *map(len, pretokens)])
        symbols = PairIndex(
            np.concatenate(pretokens).astype(np.int32), offsets, table
        ).merge_all()
        assert symbols[symbols != TOMBSTONE].tolist() == list(b"".join(expected))
