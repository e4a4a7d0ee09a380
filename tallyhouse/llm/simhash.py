"""Near-duplicate document detection with SimHash (Charikar, 2002) and sharded BK-trees.

Two fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` bit blocks, so sharding the distinct
fingerprints by each block in turn misses no pair. Each shard is indexed as one tree, or several if it is oversized, and
each tree is replicated to the parts of its shard. Trees are shuffled between executors because a Spark broadcast would
route all fingerprints through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import bk_tree
from tallyhouse.llm.ragged import RaggedArray, iter_column_chunks
from tallyhouse.llm.tables import (
    deduplicate_documents,
    document_join_condition,
    text_hash,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.storage.scratch import spooled, persist_to_scratch
from tallyhouse.workers import ship_library

_HASH_SEED = 42
_HASHES_PER_COUNT = 65535


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size (``shingle_words``), maximum Hamming distance (``radius``) and target nodes per tree (``tree_size``)."""

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed integer) and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, including its own. Null, empty
    and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated, and duplicate
    rows get the same result. Rows with a null id are matched too but never label a component, so a component with only
    null ids has a null ``component_id``.
    """
    grouped = _assign_duplicate_groups(docs, config)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and only one copy of a duplicated row is kept.
    """
    doc_counts = (
        _assign_duplicate_groups(docs, config)
        .groupBy("group", "doc_id", "text_hash")
        .count()
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "count"
    )
    representatives = persist_to_scratch(
        doc_counts.groupBy("group").agg(F.min(sort_key).alias("kept")).select("kept.*")
    )
    retained_docs = docs.join(
        representatives.hint("shuffle_hash"),
        document_join_condition(docs, representatives),
        "semi",
    )
    # Removing exact duplicates shuffles the texts a second time, so skip it when there are none.
    return (
        retained_docs
        if representatives.filter("count > 1").isEmpty()
        else deduplicate_documents(retained_docs)
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's fingerprint and its group, identified by the group's smallest fingerprint."""
    ship_library(docs.sparkSession)
    fingerprint_col = _fingerprint_column(config.shingle_words).alias("fingerprint")
    fingerprints = persist_to_scratch(
        docs.select("doc_id", text_hash().alias("text_hash"), fingerprint_col)
    )
    with spooled(_build_shard_trees(fingerprints, config)) as trees:
        groups = connected_components(
            _find_near_duplicate_edges(trees, config.radius)
        ).toDF("fingerprint", "group")
    return lookup_join(fingerprints, groups, "fingerprint").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def compute_fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_column_chunks(texts):
            yield pa.array(
                [fingerprint(text or b"", shingle_words) for text in chunk.to_pylist()],
                pa.int64(),
            )

    return compute_fingerprints(F.col("text").cast("binary"))


def _build_shard_trees(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build one BK-tree row per ``(shard, part)``, with ``parts`` giving the number of trees in the shard."""

    def build_part_tree(key: tuple, members: pa.Table) -> pa.Table:
        nodes = np.sort(members["fingerprint"].to_numpy()).view(np.uint64)
        columns = [
            [value]
            for value in (*key, nodes.tobytes(), bk_tree.build_tree(nodes).tobytes())
        ]
        return pa.table(columns, ["shard", "part", "parts", "nodes", "parents"])

    num_blocks = config.radius + 1
    shards_per_block = 2 * fingerprints.count() // config.tree_size + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    shard_by_block = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), shards_per_block)
        * num_blocks
        + block
        for block, mask in enumerate(masks.view(np.int64).tolist())
    ]
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("shard", F.explode(F.array(*shard_by_block)))
    )
    part_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / config.tree_size).alias("parts")
    )
    partitioned = lookup_join(members, part_counts, "shard").withColumn(
        "part", F.pmod(F.hash("fingerprint"), F.col("parts"))
    )
    schema = "shard long, part long, parts long, nodes binary, parents binary"
    return partitioned.groupBy("shard", "part", "parts").applyInArrow(
        build_part_tree, schema
    )


def _find_near_duplicate_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Probe each tree with its own nodes and those of its shard's later parts, keeping only spanning forest edges."""

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, probes = (
                RaggedArray.of_binary(batch[name], np.uint64)
                for name in ("nodes", "probes")
            )
            parents = RaggedArray.of_binary(batch["parents"], np.int32)
            for row in range(len(batch)):
                vertices, vertex_indices = np.unique(
                    np.concatenate([probes[row], nodes[row]]).view(np.int64),
                    return_inverse=True,
                )
                roots = np.arange(len(vertices))
                for probe_indices, node_indices in bk_tree.search(
                    nodes[row], parents[row], probes[row], radius
                ):
                    roots = _union_pairs(
                        roots,
                        vertex_indices[probe_indices],
                        vertex_indices[len(probes[row]) + node_indices],
                    )
                non_roots = np.flatnonzero(roots != np.arange(len(vertices)))
                yield pa.record_batch(
                    {"one": vertices[non_roots], "other": vertices[roots[non_roots]]}
                )

    replicated_trees = trees.select(
        "shard",
        F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"),
        "nodes",
        "parents",
    )
    trees_with_probes = replicated_trees.join(
        trees.select("shard", "part", F.col("nodes").alias("probes")), ["shard", "part"]
    )
    return trees_with_probes.select("nodes", "parents", "probes").mapInArrow(
        probe_trees, "one long, other long"
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``(left, right)`` pair and return every element's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
