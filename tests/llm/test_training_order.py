import numpy as np
import pytest

from arbortally.llm.permutation import FeistelPermutation
from arbortally.llm.training_order import read_layout, read_shards, write_shards
from tests.llm.support import documents, generate_text

ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice\n"),
    (3, "twice\n"),
    (4, generate_text(4, 3000)),
]
ROWS += [(n, generate_text(n, n)) for n in range(5, 40)]
SIZES = {"sequence_length": 64, "sequences_per_shard": 50}


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("training") / "order"
    write_shards(
        documents(spark, ROWS, "slot", "origin"), tokenizer, str(path), "key", **SIZES
    )
    return path


def read_shard_bytes(output_dir):
    files = sorted(
        output_dir.glob("shards/*/part-*"), key=lambda file: int(file.parent.name[6:])
    )
    return [file.read_bytes() for file in files]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert list(permutation.backward(slots)) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    orderings = [
        indices,
        *(FeistelPermutation(len(indices), key).forward(indices) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_shards_contain_every_token_exactly_once(spark, folder, library_tokenizer):
    layout = read_layout(spark, str(folder))
    shards = read_shard_bytes(folder)
    assert len(shards) == layout.n_shards > 2
    assert {len(shard) for shard in shards[:-1]} == {50 * layout.stride}
    records = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 65)[:, :-1]
    token_stream = (
        records[layout.permutation.forward(np.arange(len(records)))].ravel().tolist()
    )
    expected = [
        i
        for _, text in ROWS
        for i in [*library_tokenizer.encode(text or "").ids, 50256]
    ]
    assert layout.n_tokens == len(expected)
    assert token_stream == expected + [50256] * (-len(expected) % 64)


def test_read_shards_resumes_from_given_slot(spark, folder):
    layout = read_layout(spark, str(folder))
    shards = read_shard_bytes(folder)
    records = sorted(read_shards(spark, str(folder), first_slot=73).collect())
    assert [record.slot for record in records] == list(range(73, layout.n_sequences))
    for slot, shard, offset, sequence, tokens in records:
        assert layout.locate(slot) == (shard, offset)
        assert tokens == shards[shard][offset : offset + 128]
        assert layout.permutation.forward([sequence]) == [slot]


@pytest.mark.usefixtures("as_if_large")
def test_shard_bytes_are_independent_of_partitioning_and_pass_count(
    spark, tokenizer, folder, tmp_path
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    write_shards(docs, tokenizer, str(tmp_path / "again"), "key", passes=1, **SIZES)
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(folder)


def test_writes_no_shards_for_empty_table_and_rejects_overwrite(
    spark, tokenizer, tmp_path
):
    docs = documents(spark, [])
    path = str(tmp_path / "empty")
    assert write_shards(docs, tokenizer, path, "key").n_shards == 0
    assert read_shards(spark, path).count() == 0
    with pytest.raises(FileExistsError):
        write_shards(docs, tokenizer, path, "key")
