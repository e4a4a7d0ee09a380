"""Approximate nearest neighbour search with an LSH forest of hash prefix trees (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of 64-bit random-hyperplane hashes, so the vectors that share a prefix with a query form a
contiguous range. A search descends to the longest match in any tree, then shortens the prefix in all trees together.
It stops once a vector as good as the current k-th best would have been found with the target probability (Aumüller et
al., 2019), so easy queries terminate early and the recall guarantee holds for any data distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import concat_ranges
from tallyhouse.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    SearchResult,
    TopK,
    filter_finite_vectors,
    recall,
    scan_shard,
    search_in_blocks,
)

_BITS = 64
_QUERIES_PER_DESCENT = 256
# Masks of the bits after the prefix, indexed by prefix length (0 to 64).
_SUFFIX_MASKS = np.array(
    [(1 << _BITS - length) - 1 for length in range(_BITS + 1)], np.uint64
)


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest settings. More trees reach the target ``recall`` with fewer candidates, at the cost of more hashing."""

    trees: int = 64
    recall: float = 0.95
    seed: int = 0

    def __call__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ) -> Iterator[SearchResult]:
        """Index one shard and search it."""
        # Add a dimension that gives all vectors the same norm, reducing inner product search to angular search.
        norms = np.linalg.norm(vectors, axis=1)
        max_norm = norms.max()
        query_norms = np.linalg.norm(queries, axis=1)
        unit_vectors = np.column_stack(
            [vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        ).astype(np.float32)
        unit_queries = np.column_stack(
            [queries / query_norms[:, None], np.zeros(len(queries))]
        ).astype(np.float32)
        planes = np.random.default_rng(self.seed).standard_normal(
            (self.trees, unit_vectors.shape[1], _BITS), np.float32
        )
        hashes, query_hashes = (
            np.array([_hash_vectors(points, tree_planes) for tree_planes in planes])
            for points in (unit_vectors, unit_queries)
        )
        leaves = np.argsort(hashes, axis=1).astype(np.int32)
        hashes = np.take_along_axis(hashes, leaves, axis=1)
        for query_index, (starts, ends) in enumerate(
            _find_prefix_ranges(hashes, query_hashes)
        ):
            top_k = TopK(vectors, queries[query_index], excluded_rows[query_index], k)
            self._ascend(
                top_k, leaves.ravel(), starts, ends, max_norm * query_norms[query_index]
            )
            yield top_k.rows, top_k.scores

    def _ascend(
        self,
        top_k: TopK,
        leaves: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_score: float,
    ) -> None:
        longest_match = np.flatnonzero((ends > starts).any(axis=1))[-1]
        seen_start = seen_end = starts[longest_match]
        for length in range(longest_match, -1, -1):
            start, end = starts[length], ends[length]
            new_positions = concat_ranges(
                np.concatenate([start, seen_end]),
                np.concatenate([seen_start - start, end - seen_end]),
            )
            seen_start, seen_end = start, end
            if len(new_positions):
                top_k.offer(leaves[new_positions])
            if top_k.is_full:
                bit_collision_prob = (
                    1 - np.arccos(np.clip(top_k.scores[-1] / max_score, -1, 1)) / np.pi
                )
                if (1 - bit_collision_prob**length) ** self.trees <= 1 - self.recall:
                    return


def _find_prefix_ranges(
    hashes: np.ndarray, query_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bounds of each query's matching ranges in the flattened forest, indexed by prefix length and tree."""
    num_trees, tree_size = hashes.shape
    for offset in range(0, query_hashes.shape[1], _QUERIES_PER_DESCENT):
        batch = query_hashes[:, offset : offset + _QUERIES_PER_DESCENT, None]
        starts, ends = np.empty((2, batch.shape[1], _BITS + 1, num_trees), np.int32)
        for tree in range(num_trees):
            starts[:, :, tree] = tree * tree_size + np.searchsorted(
                hashes[tree], batch[tree] & ~_SUFFIX_MASKS, "left"
            )
            ends[:, :, tree] = tree * tree_size + np.searchsorted(
                hashes[tree], batch[tree] | _SUFFIX_MASKS, "right"
            )
        yield from zip(starts, ends, strict=True)


def _hash_vectors(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return np.packbits(points @ planes > 0).view("<u8")


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(F.exists("embedding", lambda x: x != 0))


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    forest: LshForestConfig = LshForestConfig(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id`` and ``embedding`` columns. Every vector is indexed, scores are exact in double precision,
    and ties go to the smaller id. A query never matches its own id, and gets all candidates if there are fewer than
    ``k``. Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite
    component. Duplicate rows count once.
    """
    vectors = _filter_nonzero_vectors(vectors)
    queries = _filter_nonzero_vectors(queries)
    return search_in_blocks(
        vectors, queries, k, forest, shard_rows=shard_rows, block_rows=block_rows
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    forest: LshForestConfig = LshForestConfig(),
) -> float:
    """Return the forest's recall at ``k``, measured against an exact brute-force search."""
    exact = search_in_blocks(
        _filter_nonzero_vectors(vectors),
        _filter_nonzero_vectors(queries),
        k,
        scan_shard,
    )
    return recall(approximate_neighbours(vectors, queries, k, forest), exact)
