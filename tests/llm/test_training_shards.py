"""Tests for the keyed Feistel permutation and the training shards it shuffles."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.subwords import resolve_vocabulary_path
from tallyhouse.llm.training_shards import ShardSet, write_training_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_tiktoken_encoding

RANKS_FILE = "byte_bpe_50k.tiktoken"
TEXTS = [
    "no id",
    *EDGE_CASE_TEXTS,
    *(prose(seed) for seed in range(20)),
    prose(0, 8000),
    "twice",
    "twice",
]
IDS = [None, *range(len(TEXTS) - 3), 900, 900]


def write(docs_df, folder, key="one", waves=2):
    return write_training_shards(
        docs_df, str(folder), resolve_vocabulary_path(RANKS_FILE), key, 64, 100, waves
    )


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(Path(folder).glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.indexes(slots).tolist() == list(range(size))


def test_permutation_depends_on_key_and_is_uncorrelated_with_input_order():
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).slots(np.arange(10_000)) for key in ("a", "b")
    )
    assert (
        np.abs(
            np.corrcoef([np.arange(10_000), slots_a, np.roll(slots_a, 1), slots_b])
            - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(2**62 + 1, "a")
    assert large_permutation.indexes(
        large_permutation.slots(np.array([0, 2**62]))
    ).tolist() == [0, 2**62]


def test_inverting_permutation_recovers_all_tokens(spark, out):
    index_rows = sorted(write(documents(spark, TEXTS, IDS), out).collect())
    shards = ShardSet.open(out)
    encoding = load_tiktoken_encoding(RANKS_FILE)
    expected = [
        token
        for text in TEXTS
        for token in [*encoding.encode_ordinary(text or ""), shards.end_id]
    ]
    records = list(shards.read())
    slots = FeistelPermutation(shards.sequences, "one").slots(
        np.arange(shards.sequences)
    )
    padding = [shards.end_id] * (-len(expected) % 64)
    assert (
        np.concatenate([records[slot] for slot in slots]).tolist() == expected + padding
    )

    assert (
        [row.slot for row in index_rows]
        == [slots[row.sequence_id] for row in index_rows]
        == list(range(len(records)))
    )
    assert sum(row.n_tokens for row in index_rows) == shards.tokens == len(expected)
    assert {doc_id for row in index_rows for doc_id in row.doc_ids} == set(IDS)
    shard_bytes = read_shard_bytes(out)
    assert len(shard_bytes) == shards.count > 2
    assert all(
        zlib.crc32(shard_bytes[row.shard][row.byte_offset :][: shards.stride])
        == row.crc32
        for row in index_rows
    )

    for slot in (1, 100, 157, len(records), len(records) + 5):
        assert [record.tolist() for record in shards.read(slot)] == [
            record.tolist() for record in records[slot:]
        ]


def test_shard_bytes_depend_on_key_but_not_partitioning_or_wave_count(
    spark, tmp_path, settings
):
    docs_df = documents(spark, TEXTS, IDS)
    write(docs_df, tmp_path / "first")
    write(docs_df, tmp_path / "other key", key="two")
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write(docs_df.repartition(7), tmp_path / "again", waves=1)
    assert (
        read_shard_bytes(tmp_path / "first")
        == read_shard_bytes(tmp_path / "again")
        != read_shard_bytes(tmp_path / "other key")
    )


def test_empty_corpus_writes_no_shards_and_overwrite_is_rejected(spark, out):
    assert write(documents(spark, []), out).collect() == []
    assert list(ShardSet.open(out).read()) == []
    with pytest.raises(FileExistsError):
        write(documents(spark, ["text"]), out)
