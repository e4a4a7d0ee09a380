"""Tests for SimHash fingerprints, BK-trees and near-duplicate grouping against brute-force references."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import bk_tree
from tallyhouse.llm.jobs import simhash_groups
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    label_connected_components,
    prose,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    samples = np.random.default_rng(radius).integers(0, 1 << 14, 1200).astype(
        np.uint64
    ) * np.uint64(1 + (1 << 50))
    nodes = np.unique(np.append(samples[:800], ~samples[0]))
    queries = samples[700:]
    actual = np.concatenate(
        list(bk_tree.search(nodes, bk_tree.build_tree(nodes), queries, radius)), axis=1
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ nodes) <= radius)
    assert sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.parametrize(
    "simhash", [SimHashConfig(), SimHashConfig(radius=3, tree_size=4)]
)
def test_groups_match_connected_components_even_with_oversized_shards(spark, simhash):
    words = prose(0, 700).split()
    texts = [
        *(" ".join(words[start : start + 400]) for start in range(0, 300, 3)),
        *map(prose, range(30)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= simhash.radius
    ]
    expected = label_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > simhash.radius
        for doc_id, component_id in expected.items()
    )
    groups_df = find_near_duplicate_groups(documents(spark, texts), simhash)
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == expected


def test_simhash_job_handles_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        prose(1, 70_000),
        "twice",
        "twice",
        "no id",
        "one",
    ]
    ids = [*range(len(texts) - 4), 900, 900, None, None]
    documents(spark, texts, ids).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = [
        (doc_id, f"{fp:016x}", ids[fingerprints.index(fp)])
        for doc_id, fp in zip(ids, fingerprints, strict=True)
    ]
    assert sorted(
        map(tuple, simhash_groups(spark, str(tmp_path)).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    texts = [
        prose(1),
        prose(1).replace(" ", "\n"),
        prose(1),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
    ]
    docs_df = documents(spark, texts, [5, 4, None, 7, 7, 8, 9, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    rows = sorted(
        ((row.doc_id, row.text, row.group) for row in deduplicated_df.collect()),
        key=repr,
    )
    assert rows == [
        (4, texts[1], "extra"),
        (7, texts[3], "extra"),
        (8, None, "extra"),
        (None, texts[7], "extra"),
    ]


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
